"""Union of any number of DataFrames by column position, keeping every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union all of `dfs` matched by position; an empty list is an error."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)
