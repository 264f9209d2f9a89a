"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_same_keys(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on equal `on` columns (null-safe), keeping one copy of them.

    With a null-safe condition the optimizer adds no not-null filter to one branch only, so when
    `right` is an aggregate of `left`'s own input both branches keep the same plan and Spark
    shares their scan and shuffle instead of computing them twice.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


#: Bits of the map by which rows are sorted out before a semi-join: 8 MB, however many keys there are.
MAP_BITS = 1 << 26


def likely_rows(rows: DataFrame, keys: DataFrame, columns: list[str], wanted: bool = True) -> DataFrame:
    """`rows` whose `columns` may be among `keys`: all that are, and few others. Not `wanted`: the other rows, none of which is.

    Each key sets one bit of a map of fixed size, which is sent to every task, so no row is shuffled. With very many keys more
    rows count as likely.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(MAP_BITS)) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("_part"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, at % 8) == 1
    found = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_part", "inner" if wanted else "left")
    return found.where(is_set if wanted else ~F.coalesce(is_set, F.lit(False))).select(*rows.columns)


def rows_of_keys(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """`rows` whose `columns` are among the rows of `keys`: a semi-join for wide rows of which few are wanted.

    Most unwanted rows go before the shuffle. The join that follows is exact. It is an inner join with distinct keys, since the
    optimizer would move a semi-join, and with it the shuffle, below the map.
    """
    keys = keys.toDF(*columns).distinct()
    return likely_rows(rows, keys, list(columns)).join(keys, list(columns)).select(*rows.columns)
