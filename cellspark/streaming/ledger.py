"""Records taken in once, with a ledger of the offset ranges received of each topic partition.

What is remembered between batches is the ledger: one row per unbroken run of offsets, however many records it has. A batch
looks its offsets up there, keeps the new ones and writes the ledger as of that batch. A repeated batch starts from
the ledger before it and replaces its own files, so stops and restarts neither lose nor double a record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellspark.operators.ordered import as_of, last_seen, previous_row
from cellspark.operators.records import offset_block
from cellspark.sources.records import RECORD_ID
from cellspark.streaming.sinks import batch_folder, write_batch
from cellspark.tables import empty_table
from cellspark.work import delete_owned, list_children, path_exists

LOG = ["topic", "partition"]
LEDGER = "topic string, partition int, first_offset long, last_offset long, n_redelivered long, last_timestamp timestamp"


def read_ledger(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Ranges received so far, or before a batch: topic, partition, first_offset, last_offset, n_redelivered, last_timestamp."""
    names = [c for c in list_children(spark, f"{out}/ledger") if path_exists(spark, f"{out}/ledger/{c}/_SUCCESS")]
    batches = [n for n in (int(c.partition("=")[2]) for c in names) if before is None or n < before]
    return spark.read.schema(LEDGER).parquet(batch_folder(f"{out}/ledger", max(batches))) if batches else empty_table(spark, LEDGER)


def mark_known(offsets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `range`, the ledger's range that holds the row's offset, null for an offset not received before."""
    ranges = ledger.withColumn("offset", F.col("first_offset"))
    found = as_of(offsets, ranges, LOG, "offset", [], offset_block(), "range")
    return found.withColumn("range", F.when(F.col("range.last_offset") >= F.col("offset"), F.col("range")))


def merged(ledger: DataFrame, marked: DataFrame) -> DataFrame:
    """The ledger with more offsets, one row per range; `marked` has the offset, n deliveries, timestamp and known range."""
    offset = F.col("offset")
    first, last = (F.coalesce(f"range.{end}_offset", offset).alias(f"{end}_offset") for end in ("first", "last"))
    again = (F.col("n") - F.col("range").isNull().cast("long")).alias("n_redelivered")
    pieces = ledger.unionByName(marked.select(*LOG, first, last, again, F.col("timestamp").alias("last_timestamp")))
    pieces = pieces.groupBy(*LOG, "first_offset", "last_offset").agg(F.sum("n_redelivered").alias("n_redelivered"), F.max("last_timestamp").alias("last_timestamp"))
    block = offset_block("first_offset")
    pieces = previous_row(pieces, LOG, ["first_offset"], block, ["last_offset"])
    begins = F.when(F.col("prev_last_offset").isNull() | (F.col("first_offset") > F.col("prev_last_offset") + 1), F.col("first_offset"))
    pieces = last_seen(pieces.withColumn("begins", begins), LOG, ["first_offset"], block, "begins", "begin")
    return pieces.groupBy(*LOG, F.col("begin").alias("first_offset")).agg(F.max("last_offset").alias("last_offset"), F.sum("n_redelivered").alias("n_redelivered"), F.max("last_timestamp").alias("last_timestamp"))


def take_in(stream: DataFrame, out: str, checkpoint: str, convert: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write every record of the stream once to `out`, after `convert` if given, and keep the ledger there."""
    written: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = read_ledger(spark, out, batch_id)
        once = batch.groupBy(*RECORD_ID).agg(F.first(F.struct("key", "value", "timestamp", "timestampType")).alias("record"), F.count("*").alias("n"))
        marked = mark_known(once.select(*RECORD_ID, "record", "n", "record.timestamp"), ledger).persist()
        new = marked.where("range is null").select("record.key", "record.value", *RECORD_ID, "timestamp", "record.timestampType")
        write_batch(convert(new) if convert else new, f"{out}/records", batch_id)
        write_batch(merged(ledger, marked), f"{out}/ledger", batch_id)
        marked.unpersist()
        written.append(batch_id)
        if len(written) > 2:  # a repeated batch needs the ledger before it, older ones are of no use
            delete_owned(spark, batch_folder(f"{out}/ledger", written.pop(0)))

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_taken_in(spark: SparkSession, out: str) -> DataFrame:
    """All records written so far, as converted."""
    return spark.read.parquet(f"{out}/records").drop("batch_id")
