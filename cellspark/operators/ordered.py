"""Order-dependent computations (ranks, previous row, running maximum) without one task per group.

A plain window partitioned by a few keys (a table, a topic partition, a cache key) sends every row
of a key to one task. Here the order is cut into blocks by a column that never decreases along the
order (a key prefix, an offset range, a day). Each block is handled by its own window; a small
per-block summary, one row per block, carries what earlier blocks contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.operators.joins import join_same_keys


def _join_blocks(d: DataFrame, blocks: DataFrame, part: list[str]) -> DataFrame:
    """Join per-block summaries back onto the rows, sharing the rows' plan (see join_same_keys)."""
    return join_same_keys(d, blocks, [*part, "_blk"])


def weighted_rank(
    df: DataFrame, part: list[str], key: str, weight: str, block, out: str = "before"
) -> DataFrame:
    """Add `out` = sum of `weight` over the rows of the same `part` with a smaller `key`.

    Rows must be unique in (part, key); `key` may be a struct column (compared field by field).
    `block` is a Column non-decreasing in `key` order, for instance the first characters of a
    string key; each block gets its own window, and one row per block carries the earlier sum.
    """
    d = df.withColumn("_blk", block)
    blocks = d.groupBy(*part, "_blk").agg(F.sum(weight).alias("_bw"))
    bw = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_blk", F.coalesce(F.sum("_bw").over(bw), F.lit(0)).alias("_boff"))
    iw = Window.partitionBy(*part, "_blk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inb", F.coalesce(F.sum(weight).over(iw), F.lit(0)))
    return (
        _join_blocks(d, blocks, part)
        .withColumn(out, (F.col("_boff") + F.col("_inb")).cast("bigint"))
        .drop("_blk", "_boff", "_inb")
    )


def previous_row(
    df: DataFrame, part: list[str], order: list[str], block, carry: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add prev_<c> for each column c of `carry`: its value on the previous row of `part` in `order`.

    `block` is a Column non-decreasing in `order`. The first row of a part gets nulls.
    """
    d = df.withColumn("_blk", block)
    iw = Window.partitionBy(*part, "_blk").orderBy(*order)
    d = d.withColumn("_first", F.row_number().over(iw) == 1)
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(iw))
    last = d.groupBy(*part, "_blk").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    bw = Window.partitionBy(*part).orderBy("_blk")
    last = last.select(*part, "_blk", F.lag("_last").over(bw).alias("_pblk"))
    d = _join_blocks(d, last, part)
    for c in carry:
        d = d.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col("_pblk").getField(c)).otherwise(F.col(f"_lag_{c}"))
        )
    return d.drop("_blk", "_first", "_pblk", *[f"_lag_{c}" for c in carry])


def running_max_before(
    df: DataFrame, part: list[str], order: str, block, value: str, out: str = "max_before"
) -> DataFrame:
    """Add `out` = greatest `value` over rows of `part` whose numeric `order` is strictly smaller.

    Rows with an equal `order` value are not counted (a RANGE frame), so repeated rows do not see
    each other.
    """
    d = df.withColumn("_blk", block)
    iw = Window.partitionBy(*part, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inb", F.max(value).over(iw))
    blocks = d.groupBy(*part, "_blk").agg(F.max(value).alias("_bmax"))
    bw = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_blk", F.max("_bmax").over(bw).alias("_pmax"))
    d = _join_blocks(d, blocks, part)
    # greatest() skips nulls, so a missing side does not hide the other.
    return d.withColumn(out, F.greatest("_inb", "_pmax")).drop("_blk", "_inb", "_pmax")


def last_seen(df: DataFrame, part: list[str], order: list[str], block, value: str, out: str = "last_seen") -> DataFrame:
    """Add `out` = the last non-null `value` at or before each row of `part` in `order`.

    `block` is a Column non-decreasing in `order`. A block without any non-null value takes the
    last one of the blocks before it.
    """
    d = df.withColumn("_blk", block)
    iw = Window.partitionBy(*part, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_inb", F.last(value, ignorenulls=True).over(iw))
    seen = F.col(value).isNotNull()
    blocks = d.groupBy(*part, "_blk").agg(
        F.max_by(F.col(value), F.when(seen, F.struct(*[F.col(c) for c in order]))).alias("_bl")
    )
    bw = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_blk", F.last("_bl", ignorenulls=True).over(bw).alias("_pl"))
    d = _join_blocks(d, blocks, part)
    return d.withColumn(out, F.coalesce("_inb", "_pl")).drop("_blk", "_inb", "_pl")


def greatest_before(df: DataFrame, part: list[str], order: list[str], block, value: str, out: str = "before") -> DataFrame:
    """Add `out` = greatest `value` (any comparable column) over the rows before each row of `part` in `order`.

    Rows must be unique in (part, order); `block` is a Column non-decreasing in `order`.
    """
    d = df.withColumn("_blk", block)
    iw = Window.partitionBy(*part, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inb", F.max(value).over(iw))
    blocks = d.groupBy(*part, "_blk").agg(F.max(value).alias("_bmax"))
    bw = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_blk", F.max("_bmax").over(bw).alias("_pmax"))
    return _join_blocks(d, blocks, part).withColumn(out, F.greatest("_inb", "_pmax")).drop("_blk", "_inb", "_pmax")


def as_of(left: DataFrame, right: DataFrame, on: list[str], at: str, ties: list[str], block, out: str = "found") -> DataFrame:
    """Add `out` = the newest row of `right` with equal `on` columns whose `at` is not later than the left row's.

    `out` is a struct of right's other columns with `at`, null if there is none. Of rows with equal `at` the greatest in `ties` counts.
    Columns in `on` are not null. Both sides run through one ordered pass, cut at `block`, a Column non-decreasing in `at`, so a key
    that holds a large share of either side is worked on by many tasks, and no row meets more than one other.
    """
    rest = [c for c in right.columns if c not in on]
    payload = [c for c in left.columns if c not in [*on, at]]
    order = F.struct(F.col(at), F.lit(0).alias("side"), *(F.col(c) for c in ties))
    later = F.struct(F.col(at), F.lit(1).alias("side"), *(F.lit(None).cast(right.schema[c].dataType).alias(c) for c in ties))
    rows = left.select(*on, at, later.alias("_order"), F.struct(F.lit(True).alias("_is_left"), *payload).alias("_left"))
    seen = right.select(*on, at, order.alias("_order"), F.struct(*rest).alias("_right"))
    both = rows.unionByName(seen, allowMissingColumns=True)
    both = last_seen(both, on, ["_order"], block, "_right", out)
    return both.where("_left is not null").select(*on, at, *(F.col("_left").getField(c).alias(c) for c in payload), out)
