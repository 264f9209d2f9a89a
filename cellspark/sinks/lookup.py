"""Cells stored so that single rows are cheap to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.sinks.export import sorted_by_cells

#: Bytes of a row group: the least that is read for one row key.
ROW_GROUP_BYTES = 8 << 20


def write_for_lookup(cells: DataFrame, out: str) -> str:
    """Write `cells` to the new folder `out` in cell order, with a Bloom filter of the row keys in every row group.

    A lookup skips files, row groups and pages by their key ranges, and by the filters those whose range holds a key that
    is not there.
    """
    options = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true", "parquet.block.size": ROW_GROUP_BYTES}
    sorted_by_cells(cells, []).write.mode("errorifexists").options(**options).parquet(out)
    return out


def fetch_rows(spark: SparkSession, path: str, row_keys: list[str]) -> DataFrame:
    """The stored cells of a few rows; the keys are pushed into the scan."""
    return spark.read.parquet(path).where(F.col("row_key").isin(row_keys))
