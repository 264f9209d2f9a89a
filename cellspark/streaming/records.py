"""Streams of message records: decode into a table, and keep the newest value per row key and qualifier.

The source is any streaming DataFrame with the record columns (a Kafka topic, or record files
arriving in a folder). State and progress live in the checkpoint folder, so a stopped query
restarts where it left off; each batch's output folder is replaced when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellspark.sources import records as rec
from cellspark.streaming.sinks import read_winners, upsert_batch, write_batch
from cellspark.tables import RECORD_SCHEMA


def record_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Record files (Parquet with the record schema) arriving in `folder`, as a stream."""
    r = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def ingest(stream: DataFrame, out: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Decode a record stream into (topic, partition, offset, row_key, qualifier, value) rows.

    Redelivered records (same topic, partition, offset) are dropped by streaming state, so they are
    decoded once across batches and restarts. Undecodable records go to `quarantine`.
    """
    deduped = stream.dropDuplicates(rec.RECORD_ID)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(rec.decode(batch), out, batch_id)
        write_batch(rec.undecodable(batch), quarantine, batch_id)
        batch.unpersist()

    return (
        deduped.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The ingested table: all batch folders."""
    return spark.read.parquet(out).drop("batch_id")


UPDATE_KEYS = ["row_key", "qualifier"]
UPDATE_ORDER = ["timestamp", "topic", "partition", "offset"]


def latest_upserts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the newest decoded value per (row_key, qualifier) from a record stream.

    The winner is the update with the greatest timestamp, then topic, partition, offset, whatever
    the arrival order. Each micro-batch puts its own winners into the table at `out`, which keeps the
    greatest of every key, so the stream holds no state that grows with the keys.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = rec.decode(batch, keep=UPDATE_ORDER).groupBy(*UPDATE_KEYS).agg(
            F.max(F.struct(*[F.col(c) for c in UPDATE_ORDER], F.col("value"))).alias("_w")
        )
        upsert_batch(latest, out, batch_id, UPDATE_KEYS)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """Current table: the newest value of every key."""
    return read_winners(spark, out, UPDATE_KEYS).select("row_key", "qualifier", F.col("_w.value").alias("value"), F.col("_w.timestamp").alias("timestamp"))
