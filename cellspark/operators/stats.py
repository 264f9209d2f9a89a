"""Measurements over cells: counts, per-family summaries, version histograms, hot rows and sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions import codec, keys
from cellspark.tables import COORDINATE


def declared_flag(pairs: DataFrame, families: DataFrame, out: str = "declared") -> DataFrame:
    """Add `out`: whether (table_name, family) is declared (exact text). The family list is small and fixed."""
    fam = families.select("table_name", "family").distinct().withColumn(out, F.lit(True))
    return pairs.join(fam, ["table_name", "family"], "left").withColumn(out, F.coalesce(out, F.lit(False)))


def family_stats(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Per (table_name, family) of distinct cells: cells, rows, qualifiers, value bytes, most versions of one cell."""
    # Rows equal in coordinate, ts and seq are copies: dedupe on those and carry only the value length,
    # so the shuffle moves lengths instead of values.
    d = cells.groupBy(*COORDINATE, "ts", "seq").agg(F.max(F.octet_length("value")).alias("_len"))
    per_coord = d.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("_v"), F.sum("_len").alias("_b"))
    per_row = per_coord.groupBy("table_name", "family", "row_key").agg(
        F.sum("_v").alias("_v"), F.sum("_b").alias("_b"), F.max("_v").alias("_mv")
    )
    s = per_row.groupBy("table_name", "family").agg(
        F.sum("_v").cast("bigint").alias("n_cells"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("_b").cast("bigint").alias("value_bytes"),
        F.max("_mv").cast("bigint").alias("max_versions_seen"),
    )
    quals = per_coord.select("table_name", "family", "qualifier").distinct().groupBy("table_name", "family").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_qualifiers")
    )
    return declared_flag(s.join(quals, ["table_name", "family"]), families)


def undeclared_families(cells: DataFrame, families: DataFrame) -> DataFrame:
    """(table_name, family) pairs of cells never declared, with cells (repeats included) and distinct rows."""
    per_row = cells.groupBy("table_name", "family", "row_key").agg(F.count(F.lit(1)).alias("_n"))
    fam = families.select("table_name", "family").distinct()
    und = per_row.join(fam, ["table_name", "family"], "left_anti")
    return und.groupBy("table_name", "family").agg(
        F.sum("_n").cast("bigint").alias("n_cells"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def version_histogram(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Per (table_name, family, n): coordinates carrying n distinct versions, and whether n exceeds max_versions."""
    versions = cells.select(*COORDINATE, "ts", "seq").distinct()
    per = versions.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("n"))
    h = per.groupBy("table_name", "family", "n").agg(F.count(F.lit(1)).cast("bigint").alias("n_cells"))
    fam = families.select("table_name", "family", "max_versions").dropDuplicates(["table_name", "family"])
    h = h.join(fam, ["table_name", "family"], "left")
    return h.select(
        "table_name", "family", F.col("n").cast("bigint"), "n_cells",
        F.coalesce(F.col("n") > F.col("max_versions"), F.lit(False)).alias("over_limit"),
    )


def cells_per_key(cells: DataFrame) -> DataFrame:
    """Stored cells (repeats included) per (table_name, row_key)."""
    return cells.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("n_cells"))


def top_rows(cells: DataFrame, k: int) -> DataFrame:
    """The k row keys with most cells (ties by table_name, row_key), with rank and share of all cells.

    The top-k is a per-task top-k merged once (no global sort); the total is a scalar subquery.
    """
    total = cells.select(F.count(F.lit(1)).alias("t"))
    top = cells_per_key(cells).orderBy(F.col("n_cells").desc(), "table_name", "row_key").limit(k)
    w = Window.orderBy(F.col("n_cells").desc(), "table_name", "row_key")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "table_name",
        "row_key",
        F.col("n_cells").cast("bigint"),
        (F.col("n_cells") / total.scalar()).alias("share"),
    )


#: Rows that are counted at once.
COUNTED_ROWS = 1 << 18


def _misra_gries(k: int, cols: list[str]):
    """Per task: Misra-Gries summary of the keys `cols` with at most k counters (error <= n / (k + 1))."""

    def reduce(counts: pa.Table) -> pa.Table:
        if counts.num_rows <= k:
            return counts
        n = counts["n"].to_numpy()
        left = n - np.partition(n, len(n) - k - 1)[len(n) - k - 1]
        return counts.select(cols).append_column("n", pa.array(left)).filter(pa.array(left > 0))

    def add(parts: list[pa.Table]) -> pa.Table:
        counts = pa.concat_tables(parts).group_by(cols, use_threads=False).aggregate([("n", "sum")])
        return counts.select([*cols, "n_sum"]).rename_columns([*cols, "n"])

    def run(batches):
        parts, rows = [], 0
        for batch in batches:
            ones = pa.array(np.ones(batch.num_rows, np.int64))
            parts.append(pa.Table.from_batches([batch]).append_column("n", ones))
            rows += batch.num_rows
            if rows >= COUNTED_ROWS:
                parts, rows = [reduce(add(parts))], 0
        if parts:  # a task without rows has no summary
            yield from reduce(add(parts)).to_batches()

    return run


def heavy_hitters(cells: DataFrame, cols: list[str], k: int = 2000) -> DataFrame:
    """Approximate cell counts of frequent keys in one pass: a Misra-Gries summary per task, summed.

    Each estimate undercounts by at most N / (k + 1) for N cells, however the cells are split
    into tasks; keys that are rare in every task are dropped from the summary.
    """
    schema = cells.select(*cols).schema.add("n", "long")
    summaries = cells.select(*cols).mapInArrow(_misra_gries(k, cols), schema=schema)
    return summaries.groupBy(*cols).agg(F.sum("n").alias("est_n"))


def key_parts(rows: DataFrame) -> DataFrame:
    """Layout parts of each key: ok, prefix, bucket, rest (nulls when the key breaks the layout)."""
    ok = F.coalesce(keys.follows_layout("row_key"), F.lit(False))
    return rows.select(
        "row_key",
        ok.alias("ok"),
        F.when(ok, keys.key_prefix("row_key")).alias("prefix"),
        F.when(ok, keys.key_bucket("row_key")).alias("bucket"),
        F.when(ok, keys.key_rest("row_key")).alias("rest"),
    )


def value_codec(values: DataFrame) -> DataFrame:
    """Per value: byte length, UTF-8 validity, decoded text and whether encoding it back restores the bytes."""
    valid = codec.is_utf8("value")
    text = F.when(valid, F.col("value").cast("string"))
    return values.select(
        "value",
        F.octet_length("value").cast("int").alias("n_bytes"),
        valid.alias("valid"),
        text.alias("text"),
        F.coalesce(codec.utf8_bytes(text) == F.col("value"), F.lit(False)).alias("roundtrip"),
    )
