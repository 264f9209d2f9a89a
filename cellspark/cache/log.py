"""Replaying a log of named-dataset writes (append, overwrite, errorifexists, ignore, drop) in bulk.

Ops of one key apply in (op_at, op_id) order. Instead of calling the cache once per op from the
driver, the effect of every op is derived with DataFrame operations:

* `classify`: whether the key is present before the op (the previous op of the key exists and is
  not a drop) and so what the op does: add, replace, refused, skip, drop or drop of an absent key;
* `segments`: resets (replace or drop) cut each key's ops into segments; a key's datasets at any
  moment are the add/replace ops of its current segment;
* `final_members`: the datasets each key holds at the end, numbered 1, 2, ... in op order.

Ranks and previous ops come from blocked windows (one block per day of op_at), so a key that
holds a large share of the log does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.operators.joins import join_same_keys
from cellspark.operators.ordered import previous_row, weighted_rank

MODES = ["append", "overwrite", "errorifexists", "ignore", "drop"]
ADD, REPLACE, REFUSED, SKIP, DROP, DROP_ABSENT = (
    "add",
    "replace",
    "refused",
    "skip",
    "drop",
    "drop_absent",
)
MEMBER_EFFECTS = [ADD, REPLACE]
RESET_EFFECTS = [REPLACE, DROP, DROP_ABSENT]


def _day():
    return F.floor(F.unix_seconds("op_at") / F.lit(86400)).cast("bigint")


def _order():
    return F.struct("op_at", "op_id")


def effect_of(prev_mode: str):
    """Whether the key is present before an op, by the mode of the op before it, and what the op then does."""
    present = F.coalesce(F.col(prev_mode) != "drop", F.lit(False))
    m = F.col("mode")
    effect = (
        F.when(m == "append", F.lit(ADD))
        .when(m == "overwrite", F.lit(REPLACE))
        .when(m == "errorifexists", F.when(present, F.lit(REFUSED)).otherwise(F.lit(REPLACE)))
        .when(m == "ignore", F.when(present, F.lit(SKIP)).otherwise(F.lit(REPLACE)))
        .otherwise(F.when(present, F.lit(DROP)).otherwise(F.lit(DROP_ABSENT)))
    )
    return present, effect


def classify(ops: DataFrame) -> DataFrame:
    """Ops of known modes with prev_mode, present_before and effect; others change nothing and are left out."""
    base = ops.where(F.col("mode").isin(MODES)).select("op_id", "cache_key", "mode", "op_at")
    p = previous_row(base, ["cache_key"], ["op_at", "op_id"], _day(), ["mode"])
    present, effect = effect_of("prev_mode")
    return p.withColumn("present_before", present).withColumn("effect", effect)


def segments(classified: DataFrame) -> DataFrame:
    """Add `seg`: number of resets up to and including the op, and `resets_before` (excluding it)."""
    c = classified.withColumn("_o", _order()).withColumn("_r", F.col("effect").isin(RESET_EFFECTS).cast("bigint"))
    r = weighted_rank(c, ["cache_key"], "_o", "_r", _day(), out="resets_before")
    return r.withColumn("seg", F.col("resets_before") + F.col("_r")).drop("_r")


def current_members(segmented: DataFrame) -> DataFrame:
    """Add/replace ops of each key's last segment: the datasets the key holds at the end."""
    last = segmented.groupBy("cache_key").agg(F.max("seg").alias("_last"))
    m = join_same_keys(segmented, last, ["cache_key"]).where(
        (F.col("seg") == F.col("_last")) & F.col("effect").isin(MEMBER_EFFECTS)
    )
    return m.select("cache_key", "op_id", "op_at")


def all_members(segmented: DataFrame) -> DataFrame:
    """Every dataset that a key ever held: cache_key, op_id and whether a later op released it."""
    last = segmented.groupBy("cache_key").agg(F.max("seg").alias("_last"))
    m = join_same_keys(segmented, last, ["cache_key"]).where(F.col("effect").isin(MEMBER_EFFECTS))
    return m.select("cache_key", "op_id", (F.col("seg") < F.col("_last")).alias("released"))


def final_members(ops: DataFrame) -> DataFrame:
    """Datasets each key holds at the end: cache_key, pos (1-based, op order), op_id, op_at."""
    return list_positions(current_members(segments(classify(ops))))


def list_positions(members: DataFrame) -> DataFrame:
    """Number each key's datasets 1, 2, ... in (op_at, op_id) order."""
    m = members.withColumn("_o", _order()).withColumn("_one", F.lit(1).cast("bigint"))
    r = weighted_rank(m, ["cache_key"], "_o", "_one", _day(), out="_before")
    return r.select("cache_key", (F.col("_before") + 1).cast("int").alias("pos"), "op_id", "op_at")


def released_by_drops(ops: DataFrame) -> DataFrame:
    """For every drop op: whether the key was absent (failed) and how many datasets it released."""
    s = segments(classify(ops))
    sizes = (
        s.where(F.col("effect").isin(MEMBER_EFFECTS)).groupBy("cache_key", "seg").agg(F.count(F.lit(1)).alias("_n"))
    )
    drops = s.where(F.col("mode") == "drop").select("op_id", "cache_key", F.col("resets_before").alias("seg"))
    j = join_same_keys(drops, sizes, ["cache_key", "seg"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return j.select("op_id", "cache_key", (F.col("_n") == 0).alias("failed"), F.col("_n").cast("int").alias("n_released"))


def member_rows(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the member datasets, tagged with cache_key and pos."""
    return rows.join(members.select("op_id", "cache_key", "pos"), "op_id")
