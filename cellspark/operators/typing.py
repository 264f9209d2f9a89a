"""Types for untyped cell values: what the values of a qualifier share, and the values in that type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.functions import codec

QUALIFIER = ["table_name", "family", "qualifier"]
#: Hundredths of a qualifier's non-empty values that must be of a type.
SHARE = 99


def as_number(value: str) -> Column:
    """A decimal integer of 64 signed bits, written in the only way that gives the same bytes back; else null."""
    text = codec.utf8_or_null(value)
    return F.when(text.rlike(r"\A(0|-?[1-9][0-9]{0,18})\z"), text.try_cast("bigint"))


def as_text(value: str) -> Column:
    """Valid UTF-8 without U+0000; else null."""
    text = codec.utf8_or_null(value)
    return F.when(~F.contains(text, F.lit("\0")), text)


#: Types in the order in which they are tried, with the value in that type (null if it is not of the type).
TYPES = {"number": as_number, "text": as_text, "counter": codec.be_int64}


def qualifier_types(current: DataFrame) -> DataFrame:
    """Per table, family and qualifier: its type, and how many values it has, are empty or are not of the type."""
    full = F.octet_length("value") > 0
    fits = [F.count_if(full & read("value").isNotNull()).alias(f"n_{name}") for name, read in TYPES.items()]
    counts = current.groupBy(*QUALIFIER).agg(F.count_if(full).alias("n_values"), F.count_if(~full).alias("n_empty"), *fits)
    kind, misfits = F.when(F.col("n_values") > 0, "binary"), F.lit(0).cast("long")
    for name in reversed(TYPES):
        enough = (F.col("n_values") > 0) & (100 * F.col(f"n_{name}") >= SHARE * F.col("n_values"))
        kind, misfits = F.when(enough, name).otherwise(kind), F.when(enough, F.col("n_values") - F.col(f"n_{name}")).otherwise(misfits)
    return counts.select(*QUALIFIER, kind.alias("type"), "n_values", "n_empty", misfits.alias("n_misfits"))


def typed_cells(current: DataFrame, types: DataFrame) -> DataFrame:
    """Every cell with its value in its qualifier's type: in `number` (numbers and counters), `text` or `raw`.

    `stored_as` is the type, 'misfit' for values that are not of it (kept in `raw`), or 'empty'.
    """
    kind = F.col("type")
    number = F.when(kind == "number", as_number("value")).when(kind == "counter", codec.be_int64("value"))
    cells = current.join(types.select(*QUALIFIER, "type"), QUALIFIER)
    cells = cells.withColumns({"number": number, "text": F.when(kind == "text", as_text("value"))})
    fits = (kind == "binary") | F.col("number").isNotNull() | F.col("text").isNotNull()
    stored = F.when(F.octet_length("value") == 0, "empty").when(fits, kind).otherwise("misfit")
    cells = cells.withColumn("stored_as", stored)
    raw = F.when(F.col("stored_as").isin("binary", "misfit"), F.col("value"))
    text = F.when(F.col("stored_as") == "text", F.col("text"))
    return cells.select("table_name", "row_key", "family", "qualifier", "ts", "number", text.alias("text"), raw.alias("raw"), "stored_as")
