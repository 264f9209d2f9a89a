"""Scanning a wide-column table kept as a cell dataset.

Every option becomes a predicate on the DataFrame, so Catalyst pushes it into the Parquet scan
(row-group min/max pruning on row_key when files are key-sorted) and prunes columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators.versions import newest_n


def _names(v) -> list[str] | None:
    if v is None:
        return None
    if isinstance(v, str):
        return [x for x in v.split(",") if x != ""] if v != "" else None
    return list(v)


def scan(
    cells: DataFrame,
    table: str | None = None,
    start: str = "",
    stop: str = "",
    families=None,
    qualifiers=None,
    versions: int | None = None,
) -> DataFrame:
    """Cells of `table` with start <= row_key < stop ('' = unbounded), of the given families and qualifiers.

    Names match exactly (case, spaces and Unicode form count). With `versions`, copies of a row
    count once and only the newest `versions` versions of each cell by (ts, seq) are kept.
    """
    df = cells
    if table is not None:
        df = df.where(F.col("table_name") == table)
    if start:
        df = df.where(F.col("row_key") >= start)
    if stop:
        df = df.where(F.col("row_key") < stop)
    fams = _names(families)
    if fams:
        df = df.where(F.col("family").isin(fams))
    quals = _names(qualifiers)
    if quals:
        df = df.where(F.col("qualifier").isin(quals))
    if versions is not None:
        df = newest_n(df, int(versions)).drop("version_no")
    return df


def scan_with_options(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Scan given as string options: path, table, start, stop, families, qualifiers, versions."""
    cells = spark.read.parquet(options["path"])
    v = options.get("versions")
    return scan(
        cells,
        table=options.get("table"),
        start=options.get("start", ""),
        stop=options.get("stop", ""),
        families=options.get("families"),
        qualifiers=options.get("qualifiers"),
        versions=int(v) if v not in (None, "") else None,
    )
