"""Version order of cells and time conversions.

A cell version is newer when its ts is greater, then its seq (write sequence) is greater.
`newest(...)` keeps the whole winning row through a partial (map-side) aggregation, so a hot
coordinate collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(*cols: str) -> Column:
    """Struct of the ordering columns; comparing these structs compares versions."""
    return F.struct(*[F.col(c) for c in cols])


def newest(payload: list[str], order: list[str], alias: str = "_win") -> Column:
    """Aggregate: the payload of the row greatest in `order` (fields compared left to right)."""
    return F.max_by(F.struct(*[F.col(c) for c in payload]), version_key(*order)).alias(alias)


def epoch_ms_ntz(ts) -> Column:
    """Milliseconds since 1970-01-01 of a timestamp without time zone, read as UTC and rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("bigint")


def epoch_day(ms) -> Column:
    """UTC date of epoch milliseconds, whatever the session's time zone."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / 86_400_000).cast("int"))
