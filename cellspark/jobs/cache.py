"""Named-dataset cache jobs over the op log (cache_ops) and the rows each op wrote (cache_rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.cache import log, modes
from cellspark.cache.builder import build_cache
from cellspark.cache.days import DayCache
from cellspark.cache.memory import FOLDER, MemoryCache, key_folder
from cellspark.cache.parquet import ParquetCache, pruned_read
from cellspark.cache.sessions import SessionStore
from cellspark.functions.order import epoch_day
from cellspark.operators.ranges import assign_regions
from cellspark.operators.union import union_all
from cellspark.plans import packing, splits
from cellspark.sinks.export import by_folder
from cellspark.tables import read_table
from cellspark.work import delete_owned, fresh_dir

SNAPSHOT_KEY = "daily_snapshot"
ROW_COLUMNS = ["dt", "classifier", "key", "value"]
# Inclusive day range and classifier list of the pruned read of the snapshot.
PRUNED_RANGE = (20240101, 20240331)
PRUNED_CLASSIFIERS = [1, 2, 3, 5, 8]
PARTITION_RANGE = (20230701, 20231030)
IN_SET_CLASSIFIERS = [0, 7, 13, 21, 39]


def _ops(spark, root) -> DataFrame:
    return read_table(spark, root, "cache_ops")


def _rows(spark, root) -> DataFrame:
    return read_table(spark, root, "cache_rows")


def _snapshot_ops(spark, root, mode: str | None = None) -> DataFrame:
    ops = _ops(spark, root).where(F.col("cache_key") == SNAPSHOT_KEY)
    return ops if mode is None else ops.where(F.col("mode") == mode)


def _rows_of(ops: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(ops.select("op_id"), "op_id", "left_semi")


def _list_counts(spark: SparkSession, members: DataFrame, rows: DataFrame) -> DataFrame:
    cache = MemoryCache(spark)
    listed = cache.append_partitioned(members, log.member_rows(members, rows))
    return listed.select("cache_key", "pos", "op_id", F.col("n").cast("bigint"))


def mem_cache_append(spark: SparkSession, root: str) -> DataFrame:
    """Every append op's rows appended as one dataset to its key's list; list elements with row counts."""
    ops = _ops(spark, root).where(F.col("mode") == "append")
    members = log.list_positions(ops.select("cache_key", "op_id", "op_at"))
    return _list_counts(spark, members, _rows(spark, root))


def replayed_cache(spark: SparkSession, ops: DataFrame, rows: DataFrame) -> tuple[MemoryCache, DataFrame]:
    """A memory cache after `ops`: every dataset they write is taken in, and those that later ops replace or drop are released.

    Also returns the datasets still held: cache_key, op_id and n rows.
    """
    cache = MemoryCache(spark)
    members = log.all_members(log.segments(log.classify(ops))).persist()
    listed = {}
    for released in (True, False):
        some = members.where(F.col("released") == released).drop("released")
        listed[released] = cache.append_partitioned(some, rows.join(some, "op_id").select("cache_key", "op_id", *ROW_COLUMNS), pos_col="op_id")
    cache.release_bulk(listed[True])
    members.unpersist()
    return cache, listed[False]


def mem_cache_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Append and overwrite ops replayed per key; the datasets each key's list finally holds."""
    ops = _ops(spark, root).where(F.col("mode").isin("append", "overwrite"))
    held = replayed_cache(spark, ops, _rows(spark, root))[1].select("op_id", "n")
    return log.final_members(ops).join(held, "op_id").select("cache_key", "pos", "op_id", F.col("n").cast("bigint"))


def cache_get_all(spark: SparkSession, root: str) -> DataFrame:
    """Everything the cache holds after replaying all ops: datasets and rows per present key."""
    members = log.final_members(_ops(spark, root))
    cache = MemoryCache(spark)
    cache.append_partitioned(members, log.member_rows(members, _rows(spark, root)))
    return cache.sizes()


def uncache(spark: SparkSession, root: str) -> DataFrame:
    """Every drop op of the replayed log: whether its key was absent, and how many datasets it released."""
    ops = _ops(spark, root)
    replayed_cache(spark, ops, _rows(spark, root))[0].release_all()
    return log.released_by_drops(ops)


def _final_snapshot_rows(spark, root, ops: DataFrame) -> DataFrame:
    members = log.final_members(ops)
    return log.member_rows(members, _rows(spark, root))


def store_and_release(spark: SparkSession, ops: DataFrame, rows: DataFrame) -> DataFrame:
    """Store every dataset that `ops` write as Parquet, then delete those that later ops replace or drop; returns the rows left.

    All datasets go into one folder of this run's own, in sub-folders by whether they are released and by key, so
    one deletion frees all released ones however long the log is.
    """
    members = log.all_members(log.segments(log.classify(ops)))
    data = rows.join(members, "op_id").select("released", "cache_key", "op_id", *ROW_COLUMNS).withColumn(FOLDER, key_folder("cache_key"))
    out = fresh_dir(spark, "datasets")
    by_folder(data, ["released", FOLDER]).write.partitionBy("released", FOLDER).parquet(out)
    delete_owned(spark, f"{out}/released=true")
    return spark.read.schema(data.schema).parquet(out).drop("released", FOLDER)


def drop_cached_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Each key stored under its own path while the log is replayed; which paths are left, with how many rows."""
    ops = _ops(spark, root)
    stored = store_and_release(spark, ops, _rows(spark, root)).groupBy("cache_key").agg(F.count("*").alias("n"))
    present = log.final_members(ops).select("cache_key").distinct().withColumn("exists", F.lit(True))
    left = ops.select("cache_key").distinct().join(present, "cache_key", "left").join(stored, "cache_key", "left")
    return left.select("cache_key", F.coalesce("exists", F.lit(False)).alias("exists"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def cache_log_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all ops; store each key's final dataset as Parquet partitioned by day; rows with multiplicity."""
    seg = log.segments(log.classify(_ops(spark, root))).persist()
    out = fresh_dir(spark, "replayed")
    seg.where(F.col("effect") == log.REFUSED).select("op_id", "cache_key", "op_at").write.parquet(f"{out}/refused")
    members = log.list_positions(log.current_members(seg))
    rows = log.member_rows(members, _rows(spark, root)).select("cache_key", *ROW_COLUMNS).withColumn(FOLDER, key_folder("cache_key"))
    by_folder(rows, [FOLDER, "dt"]).write.partitionBy(FOLDER, "dt").parquet(f"{out}/data")
    seg.unpersist()
    spark.catalog.refreshByPath(f"{out}/data")
    back = spark.read.schema(rows.schema).parquet(f"{out}/data")  # keys stay text: '0042' is not 42
    return back.groupBy("cache_key", F.col("dt").cast("int").alias("dt"), "classifier", "key", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def cache_modes(spark: SparkSession, root: str) -> DataFrame:
    """Each save mode applied to a present and an absent key: rows after and whether it was refused."""
    ops = _snapshot_ops(spark, root)
    rows = _rows(spark, root)
    with_rows = ops.join(rows.select("op_id").distinct(), "op_id", "left_semi")
    first = with_rows.orderBy("op_at", "op_id").select("op_id").first()
    last = with_rows.orderBy(F.col("op_at").desc(), F.col("op_id").desc()).select("op_id").first()
    old = rows.where(F.col("op_id") == first["op_id"]).select(*ROW_COLUMNS)
    new = rows.where(F.col("op_id") == last["op_id"]).select(*ROW_COLUMNS)
    out = []
    for mode in modes.MODES:
        for present in (True, False):
            cache = MemoryCache(spark)
            if present:
                cache.append("k", [old])
            refused = False
            try:
                cache.save("k", [new], mode)
            except modes.AlreadyCached:
                refused = True
            n_after = sum(s.count for s in cache.entries("k") or [])
            out.append((mode, present, n_after, refused))
    return spark.createDataFrame(out, "mode string, present boolean, n_after bigint, refused boolean")


def checkpointed_union(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every snapshot append op, each dataset checkpointed into its own folder, unioned and counted per day."""
    ops = _snapshot_ops(spark, root, "append")
    rows = _rows_of(ops, _rows(spark, root))
    folder = fresh_dir(spark, "checkpointed")
    by_folder(rows, ["op_id"]).write.partitionBy("op_id").parquet(folder)
    datasets = spark.read.schema(rows.schema).parquet(folder)
    return datasets.groupBy(F.col("dt").cast("int").alias("dt")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


CHECKPOINTED_UNION_SQL = """
SELECT r.dt, count(*) AS n FROM cache_rows r JOIN cache_ops o USING (op_id)
WHERE o.cache_key = 'daily_snapshot' AND o.mode = 'append' GROUP BY r.dt
"""


def cache_backend_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's append ops written to the 'memory' and the 'parquet' backend; rows per day in each."""
    ops = _snapshot_ops(spark, root, "append")
    members = log.list_positions(ops.select("cache_key", "op_id", "op_at"))
    rows = log.member_rows(members, _rows(spark, root))
    mem = build_cache(spark, "memory")
    mem.append_partitioned(members, rows)
    pq = build_cache(spark, "parquet", partitionKey="dt")
    pq.append(SNAPSHOT_KEY, [rows.select("op_id", *ROW_COLUMNS)])
    m = union_all(mem.get(SNAPSHOT_KEY)).select(F.lit("memory").alias("backend"), "dt")
    p = pq.get(SNAPSHOT_KEY).select(F.lit("parquet").alias("backend"), "dt")
    return m.unionByName(p).groupBy("backend", F.col("dt").cast("int").alias("dt")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def uncheckpoint(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's append rows cached with a checkpoint, then handed back with their original lineage."""
    rows = _rows_of(_snapshot_ops(spark, root, "append"), _rows(spark, root))
    cache = MemoryCache(spark)
    cache.append(SNAPSHOT_KEY, [rows])
    return cache.uncheckpoint(SNAPSHOT_KEY, 0)


def partition_range_read(spark: SparkSession, root: str) -> DataFrame:
    """All cache rows stored partitioned by day, read back for an inclusive day range (partitions pruned)."""
    cache = ParquetCache(spark, partition_key="dt")
    cache.append("rows", [_rows(spark, root)])
    return cache.load("rows", "dt", *PARTITION_RANGE, values=[]).select("op_id", "dt", "classifier", "key", "value")


PARTITION_RANGE_READ_SQL = """
SELECT op_id, dt, classifier, key, value FROM cache_rows WHERE dt BETWEEN 20230701 AND 20231030
"""


def in_set_read(spark: SparkSession, root: str) -> DataFrame:
    """Cache rows whose classifier is in a value list, the IN filter pushed into the Parquet scan."""
    return pruned_read(_rows(spark, root), data_key="classifier", values=IN_SET_CLASSIFIERS).select(
        "op_id", "dt", "classifier", "key", "value"
    )


IN_SET_READ_SQL = """
SELECT op_id, dt, classifier, key, value FROM cache_rows WHERE classifier IN (0, 7, 13, 21, 39)
"""


def cache_pruned_read(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's final state stored by day, read with an inclusive day range and a classifier list."""
    rows = _final_snapshot_rows(spark, root, _snapshot_ops(spark, root)).select(*ROW_COLUMNS)
    cache = ParquetCache(spark, partition_key="dt")
    cache.overwrite(SNAPSHOT_KEY, [rows])
    return cache.load(SNAPSHOT_KEY, "dt", *PRUNED_RANGE, data_key="classifier", values=PRUNED_CLASSIFIERS).select(
        *ROW_COLUMNS
    )


def cache_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot append datasets in a checkpointed in-memory cache, unioned, reduced to distinct pairs."""
    ops = _snapshot_ops(spark, root, "append")
    members = log.list_positions(ops.select("cache_key", "op_id", "op_at"))
    cache = MemoryCache(spark)
    listed = cache.append_partitioned(members, log.member_rows(members, _rows(spark, root)))
    total = listed.agg(F.sum("n")).first()[0]
    spark.sparkContext.setJobDescription(f"cache_union_distinct: {total} unioned rows")
    return union_all(cache.get(SNAPSHOT_KEY)).select("key", "value").distinct()


CACHE_UNION_DISTINCT_SQL = """
SELECT DISTINCT r.key, r.value FROM cache_rows r JOIN cache_ops o USING (op_id)
WHERE o.cache_key = 'daily_snapshot' AND o.mode = 'append'
"""


def parquet_append(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's append datasets appended to one Parquet path partitioned by day; rows per day read back."""
    rows = _rows_of(_snapshot_ops(spark, root, "append"), _rows(spark, root))
    cache = ParquetCache(spark, partition_key="dt")
    cache.append(SNAPSHOT_KEY, [rows])
    return cache.get(SNAPSHOT_KEY).groupBy(F.col("dt").cast("int").alias("dt")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


PARQUET_APPEND_SQL = CHECKPOINTED_UNION_SQL


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """A path holding the snapshot's earliest dataset, overwritten by its latest; only the latter remains."""
    ops = _snapshot_ops(spark, root)
    rows = _rows(spark, root)
    with_rows = ops.join(rows.select("op_id").distinct(), "op_id", "left_semi")
    first = with_rows.orderBy("op_at", "op_id").select("op_id").first()["op_id"]
    last = with_rows.orderBy(F.col("op_at").desc(), F.col("op_id").desc()).select("op_id").first()["op_id"]
    cache = ParquetCache(spark, partition_key="dt")
    cache.append(SNAPSHOT_KEY, [rows.where(F.col("op_id") == first)])
    cache.overwrite(SNAPSHOT_KEY, [rows.where(F.col("op_id") == last)])
    return cache.get(SNAPSHOT_KEY).groupBy(F.col("dt").cast("int").alias("dt")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def union_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every op on the snapshot, whatever its mode, with the op they came from.

    The row sets lie side by side in one table, so one pass over it is their union.
    """
    return union_all([_rows_of(_snapshot_ops(spark, root), _rows(spark, root)).select("op_id", *ROW_COLUMNS)])


UNION_ALL_SQL = """
SELECT r.op_id, r.dt, r.classifier, r.key, r.value FROM cache_rows r JOIN cache_ops o USING (op_id)
WHERE o.cache_key = 'daily_snapshot'
"""


def cache_across_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The log worked through month by month, each month in a session that knows only the files of earlier ones."""
    work = fresh_dir(spark, "sessions")
    day = epoch_day(F.unix_millis("op_at"))
    ops = _ops(spark, root).withColumn("session", F.year(day) * 100 + F.month(day))
    for (session,) in sorted(ops.select("session").distinct().collect()):
        SessionStore(spark, work).work(session, ops.where(F.col("session") == session), _rows(spark, root).select("op_id", *ROW_COLUMNS))
    return SessionStore(spark, work).report()


def refresh_cached_maps(spark: SparkSession, root: str) -> DataFrame:
    """All tables cached as qualifier maps by day, then brought up to date with later puts; the cache's entries at the end.

    The rows of every key piece that the load is planned in are written beside the cache, and their total by table.
    """
    cells, regions = read_table(spark, root, "cells"), read_table(spark, root, "regions")
    cache = DayCache(spark)
    planned = regions.withColumn("n_pieces", splits.piece_count("size_bytes", packing.DEFAULT_TARGET))
    keys = assign_regions(cells.select("table_name", "row_key").distinct(), regions)
    pieces = splits.scan_pieces(keys, planned).join(regions.select("region_id", "table_name"), "region_id")
    pieces.write.parquet(f"{cache.root}/pieces")
    spark.read.parquet(f"{cache.root}/pieces").groupBy("table_name").agg(F.sum("n_rows").alias("n_rows")).write.parquet(f"{cache.root}/totals")
    cache.build(cells)
    cache.refresh(read_table(spark, root, "mutations"))
    return cache.entries()
