"""Checks on a record log: redeliveries, offset gaps and out-of-order timestamps.

A topic has few partitions, so one window per partition would put a partition's whole log in one
task. Offsets are cut into fixed ranges (blocks) and handled by `cellspark.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.operators.ordered import previous_row, running_max_before
from cellspark.sources.records import RECORD_ID

# Offsets per block of the blocked windows.
OFFSET_BLOCK = 1 << 16


def offset_block(offset: str = "offset"):
    """Number of the block that an offset lies in."""
    return F.floor(F.col(offset) / F.lit(OFFSET_BLOCK)).cast("bigint")


def dedup(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies carry equal content."""
    return records.dropDuplicates(RECORD_ID)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive seen offsets of each topic partition."""
    offs = records.select("topic", "partition", "offset")
    prev = previous_row(offs, ["topic", "partition"], ["offset"], offset_block(), ["offset"])
    gaps = prev.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing")
    ).dropDuplicates(["topic", "partition", "first_missing"])


def late_records(records: DataFrame) -> DataFrame:
    """Records older than some record at a smaller offset of the same partition, with the lateness."""
    r = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("_us"))
    m = running_max_before(r, ["topic", "partition"], "offset", offset_block(), "_us")
    late = m.where(F.col("max_before") > F.col("_us"))
    return late.select(
        "topic", "partition", "offset", F.expr("max_before div 1000 - _us div 1000").alias("lateness_ms")
    ).dropDuplicates(RECORD_ID)
