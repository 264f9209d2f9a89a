"""Named dataset cache: a key holds a list of datasets, in memory or as Parquet."""

from cellspark.cache.builder import build_cache
from cellspark.cache.memory import MemoryCache
from cellspark.cache.parquet import ParquetCache

__all__ = ["MemoryCache", "ParquetCache", "build_cache"]
