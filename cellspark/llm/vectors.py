"""Vectors as rows of numbers: which ones count, and their packed form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite components, as doubles."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return rows.withColumn(column, x).where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix; components that shorter ones lack count as 0."""
    one = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) and column.num_chunks else column
    out = np.zeros((len(one), width))
    if len(one):
        size = one.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = one.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(one)), size)
        out[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out
