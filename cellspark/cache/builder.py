"""Choosing a cache backend by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellspark.cache.memory import MemoryCache
from cellspark.cache.parquet import ParquetCache

# Backend names: the in-memory cache is also known as 'rdd'.
BACKENDS = {"memory": "memory", "rdd": "memory", "parquet": "parquet"}


def build_cache(spark: SparkSession, name: str, **options):
    """A cache backend by name: 'memory' (or 'rdd') or 'parquet' (options: path, partitionKey)."""
    kind = BACKENDS.get(name.lower())
    if kind == "memory":
        return MemoryCache(spark, folder=options.get("path"), checkpoint=options.get("checkpoint", True))
    if kind == "parquet":
        return ParquetCache(spark, root=options.get("path"), partition_key=options.get("partitionKey", ""))
    raise LookupError(f"no cache backend named {name!r}; known: {', '.join(sorted(BACKENDS))}")
