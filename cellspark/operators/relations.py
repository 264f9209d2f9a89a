"""What rows have in common: shared contact data, shared qualifiers and index entries that name rows."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.functions import codec
from cellspark.operators.components import connected_components

#: Parts that the rows of one shared value are dealt over, so that a value held by very many rows is no hot key.
SPREAD = 64


def email_key(value: str | Column) -> Column:
    """An e-mail address as it is compared: without spaces at its ends, A-Z as a-z; null if not UTF-8."""
    return F.translate(F.trim(codec.utf8_or_null(value)), ascii_uppercase, ascii_lowercase)


def phone_key(value: str | Column) -> Column:
    """A phone number as it is compared: its ASCII digits in order; null if not UTF-8."""
    return F.regexp_replace(codec.utf8_or_null(value), "[^0-9]", "")


def linked_rows(held: DataFrame) -> DataFrame:
    """Groups of rows that share values, directly or through other rows, from `held` (row_key, kind, shared).

    One row per member of a group of two or more: row_key, group_key (its smallest row_key) and n_rows. Values are equal
    only within a kind; null and empty ones link nothing. Rows and values are the nodes of one graph, in which all rows
    sort before all values, so the smallest node of a component is its smallest row and rows are never paired.
    """
    held = held.where("shared <> ''")
    row = F.concat(F.lit("0"), "row_key")
    value = F.concat(F.lit("2"), "kind", F.lit(":"), "shared")
    part = F.concat(F.lit("1"), F.pmod(F.xxhash64("row_key"), F.lit(SPREAD)).cast("string"), F.lit(":"), "kind", F.lit(":"), "shared")
    links = held.select(F.inline(F.array(F.struct(row.alias("a"), part.alias("b")), F.struct(part.alias("a"), value.alias("b")))))
    found = connected_components(links).where(F.col("id").startswith("0"))
    found = found.select(F.substring("id", 2, 2**31 - 1).alias("row_key"), F.substring("component", 2, 2**31 - 1).alias("group_key"))
    groups = found.groupBy("group_key").agg((F.count("*") + 1).alias("n_rows"))
    return found.join(groups, "group_key").select("row_key", "group_key", "n_rows").union(groups.select("group_key", "group_key", "n_rows"))


def shared_counts(held: DataFrame) -> DataFrame:
    """For every two items that some owner has both of: how many owners have both, and how many have each.

    `held` has distinct rows (owner, item) and is read from files, so Spark splits an owner of very many items over tasks.
    Counts are summed up in the tasks before they are shuffled.
    """
    a = held.select("owner", F.col("item").alias("item_a"))
    b = held.select("owner", F.col("item").alias("item_b"))
    both = a.join(b, "owner").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("n_both"))
    owners = held.groupBy("item").agg(F.count("*").alias("n"))
    both = both.join(owners.toDF("item_a", "n_a"), "item_a").join(owners.toDF("item_b", "n_b"), "item_b")
    return both.select("item_a", "item_b", "n_both", "n_a", "n_b")


def named_rows(current: DataFrame, family: str) -> DataFrame:
    """Each index entry (a cell of `family`) with every current cell of the row that its value names.

    Entries that are not valid UTF-8, or name no row, give nothing.
    """
    entries = current.where(F.col("family") == family)
    entries = entries.select(F.col("row_key").alias("index_row"), F.col("qualifier").alias("index_qualifier"), codec.utf8_or_null("value").alias("row_key"))
    cells = current.select("row_key", "family", "qualifier", "ts", "value")
    return entries.where("row_key <> ''").join(cells, "row_key").select("index_row", "index_qualifier", *cells.columns)
