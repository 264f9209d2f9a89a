"""Named datasets that pass from session to session through files alone.

A session opens the folder, takes the datasets it works on into a memory cache, applies its writes, saves what is left and
releases the memory. The list of datasets that a session writes last is what the next one finds; a stopped session leaves the list
before it in force. Datasets that a session does not touch stay where an earlier one put them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.cache import log
from cellspark.cache.memory import FOLDER, MemoryCache
from cellspark.tables import empty_table
from cellspark.work import list_children, path_exists

KEYS = "cache_key string, stored_in int, n long, n_found long, n_refused long, touched boolean"
#: Stands for the write that brought a dataset from an earlier session.
FOUND = -1


def _replayed(ops: DataFrame) -> DataFrame:
    """What each op of one session does, and whether its dataset is held in the end. Ops are short rows, so a key's are in one window."""
    key = Window.partitionBy("cache_key")
    order = key.orderBy("op_at", "op_id")
    known = ops.where(F.col("mode").isin(log.MODES)).withColumn("before", F.lag("mode").over(order))
    known = known.withColumn("effect", log.effect_of("before")[1])
    resets = known.withColumn("resets", F.count_if(F.col("effect").isin(log.RESET_EFFECTS)).over(order))
    held = F.col("effect").isin(log.MEMBER_EFFECTS) & (F.col("resets") == F.max("resets").over(key))
    return resets.withColumn("held", held)


class SessionStore:
    """Datasets by name under `root`: `keys/session=<n>` lists them, `data/session=<n>` holds what session n wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def sessions(self) -> list[int]:
        """Sessions that were completed."""
        names = list_children(self.spark, f"{self.root}/keys")
        return sorted(int(n.partition("=")[2]) for n in names if path_exists(self.spark, f"{self.root}/keys/{n}/_SUCCESS"))

    def keys(self, session: int | None = None) -> DataFrame:
        """Datasets listed by a session, the last one if not told: cache_key, stored_in, n rows (null if absent), and its own changes."""
        done = self.sessions()
        return self.spark.read.schema(KEYS).parquet(f"{self.root}/keys/session={session or done[-1]}") if done else empty_table(self.spark, KEYS)

    def rows(self, keys: DataFrame, schema: T.StructType) -> DataFrame:
        """Rows of the listed datasets, with their cache_key."""
        if not self.sessions():
            return empty_table(self.spark, schema)
        every = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("session", T.IntegerType())])).parquet(f"{self.root}/data")
        return every.withColumnRenamed("session", "stored_in").join(keys.select("cache_key", "stored_in"), ["cache_key", "stored_in"], "left_semi").select(*schema.fieldNames())

    def work(self, session: int, ops: DataFrame, rows: DataFrame) -> None:
        """Apply one session's writes (op_id, cache_key, mode, op_at) with their rows (op_id and data), and save the result."""
        known = self.keys().where("n is not null").select("cache_key", "stored_in", "n")
        touched = ops.select("cache_key").distinct()
        found = known.join(touched, "cache_key", "left_semi")
        opening = F.lit(0).cast("timestamp")
        every = ops.select("op_id", "cache_key", "mode", "op_at").unionByName(
            found.select(F.lit(FOUND).cast("long").alias("op_id"), "cache_key", F.lit("overwrite").alias("mode"), opening.alias("op_at"))
        )
        replayed = _replayed(every).persist()
        members = replayed.where("held").select("cache_key", "op_id")
        data = rows.join(members, "op_id")
        kept = found.join(members.where(F.col("op_id") == FOUND), "cache_key", "left_semi")
        data = data.unionByName(self.rows(kept, data.drop("op_id").schema).withColumn("op_id", F.lit(FOUND).cast("long")))
        cache = MemoryCache(self.spark)
        held = cache.append_partitioned(members, data, pos_col="op_id", apart=False)
        cache.all_rows().drop("op_id", FOLDER).write.mode("overwrite").parquet(f"{self.root}/data/session={session}")
        left = held.groupBy("cache_key").agg(F.sum("n").alias("n"))
        refused = replayed.where(F.col("effect") == log.REFUSED).groupBy("cache_key").agg(F.count("*").alias("n_refused"))
        changed = touched.join(left, "cache_key", "left").join(refused, "cache_key", "left").join(found.select("cache_key", F.col("n").alias("n_found")), "cache_key", "left")
        changed = changed.select("cache_key", F.when(F.col("n").isNotNull(), F.lit(session)).alias("stored_in"), "n", "n_found", F.coalesce("n_refused", F.lit(0)).alias("n_refused"), F.lit(True).alias("touched"))
        same = known.join(touched, "cache_key", "left_anti").withColumn("touched", F.lit(False))
        changed.unionByName(same, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/keys/session={session}")
        cache.release_all()
        replayed.unpersist()

    def report(self) -> DataFrame:
        """For every session and dataset it wrote to: rows found and left (null if absent) and refused writes."""
        every = self.spark.read.schema(KEYS + ", session int").parquet(f"{self.root}/keys").where("touched")
        return every.select("session", "cache_key", "n_found", F.col("n").alias("n_left"), "n_refused")
