"""cellspark: wide-column (row key, family, qualifier, version, value) data work on Spark DataFrames.

Cells are kept as a flat table. Every job here is a Spark DataFrame plan: scans and key-range
reads, version resolution, folding cells into maps, measuring key ranges and planning evenly
sized splits, packing and compacting, exports and bulk loads, a named dataset cache in memory
or Parquet, and record/mutation streams.
"""

__version__ = "0.1.0"
