"""Ready-made jobs: each takes (spark, root) where root is the folder holding the tables
(`cells.parquet`, `regions.parquet`, ...) and returns a DataFrame.

Constants named `*_SQL` state the same result in SQL over the tables (registered as views under
their names); the tests compare each job with its SQL.
"""
