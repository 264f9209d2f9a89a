"""Idempotent micro-batch output: each batch writes its own folder, replaced if the batch is replayed.

foreachBatch may run a batch again after a failure; writing `<out>/batch_id=<n>` with overwrite
makes the replay replace the first attempt, so the union of batch folders holds every batch once.

A table of newest values per key keeps the changes of every batch this way, and now and then a copy of
the whole table, so a read merges the newest copy with the few batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.work import list_children, path_exists

#: Batches after which the whole table is written anew.
COPY_EVERY = 16


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(out, batch_id))


def upsert_batch(batch: DataFrame, out: str, batch_id: int, keys: list[str], every: int = COPY_EVERY) -> None:
    """Put a batch's winners (`keys` and `_w`, a struct that orders them) into the table at `out`."""
    write_batch(batch, f"{out}/changes", batch_id)
    if (batch_id + 1) % every == 0:
        write_batch(read_winners(batch.sparkSession, out, keys, batch_id), f"{out}/whole", batch_id)


def read_winners(spark: SparkSession, out: str, keys: list[str], as_of: int | None = None) -> DataFrame:
    """The greatest `_w` of every key, after all batches or after batch `as_of`."""
    copies = [c for c in list_children(spark, f"{out}/whole") if path_exists(spark, f"{out}/whole/{c}/_SUCCESS")]
    copied = [n for n in (int(c.partition("=")[2]) for c in copies) if as_of is None or n < as_of]
    rows = spark.read.parquet(f"{out}/changes")
    if as_of is not None:
        rows = rows.where(F.col("batch_id") <= as_of)
    rows = rows.where(F.col("batch_id") > max(copied, default=-1)).select(*keys, "_w")
    if copied:
        rows = rows.union(spark.read.parquet(batch_folder(f"{out}/whole", max(copied))).select(*keys, "_w"))
    return rows.groupBy(*keys).agg(F.max("_w").alias("_w"))
