"""Jobs on what rows have in common, and on the types that their values share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import relations, typing, versions
from cellspark.sinks.lookup import write_for_lookup
from cellspark.sources.cells import scan
from cellspark.tables import read_table
from cellspark.work import fresh_dir, written


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an e-mail address or phone number after later puts, directly or through others."""
    wanted = (F.col("table_name") == "acct:profile") & (F.col("family") == "info") & F.col("qualifier").isin("email", "phone")
    current = versions.merge_puts(*(read_table(spark, root, t).where(wanted) for t in ("cells", "mutations")))
    shared = F.when(F.col("qualifier") == "email", relations.email_key("value")).otherwise(relations.phone_key("value"))
    return relations.linked_rows(current.select("row_key", F.col("qualifier").alias("kind"), shared.alias("shared")))


def page_covisits(spark: SparkSession, root: str) -> DataFrame:
    """For every two pages that a visitor has both of: visitors of both and of each, to relate pages to each other."""
    wanted = (F.col("table_name") == "web:visits") & (F.col("family") == "v")
    stored, later = (read_table(spark, root, t).where(wanted).select(F.col("row_key").alias("owner"), F.col("qualifier").alias("item")) for t in ("cells", "mutations"))
    visits = written(stored.union(later).distinct(), "visits")
    return relations.shared_counts(visits).toDF("page_a", "page_b", "n_both", "n_a", "n_b")


PAGE_COVISITS_SQL = """
WITH v AS (
  SELECT row_key, qualifier FROM cells WHERE table_name = 'web:visits' AND family = 'v'
  UNION SELECT row_key, qualifier FROM mutations WHERE table_name = 'web:visits' AND family = 'v'),
n AS (SELECT qualifier, count(*) AS n FROM v GROUP BY ALL),
p AS (SELECT a.qualifier AS page_a, b.qualifier AS page_b, count(*) AS n_both
      FROM v a JOIN v b ON a.row_key = b.row_key AND a.qualifier < b.qualifier GROUP BY ALL)
SELECT page_a, page_b, n_both, x.n AS n_a, y.n AS n_b
FROM p JOIN n x ON x.qualifier = page_a JOIN n y ON y.qualifier = page_b
"""


def index_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Profiles stored for lookups by row key, and for each index entry the current cells of the row that it names."""
    current = versions.latest(scan(read_table(spark, root, "cells"), table="acct:profile"))
    stored = write_for_lookup(current, fresh_dir(spark, "profiles"))
    return relations.named_rows(spark.read.parquet(stored), "idx")


def typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The type that each qualifier's newest values share; the values are written in it, misfits apart as raw bytes."""
    current = written(versions.latest(read_table(spark, root, "cells")), "newest")
    types = written(typing.qualifier_types(current), "types")
    typing.typed_cells(current, types).write.partitionBy("stored_as").parquet(fresh_dir(spark, "typed"))
    return types
