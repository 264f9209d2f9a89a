"""Conversion jobs: row form, tab lines, rekeying, qualifier folds, pivots, flat tables, codecs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.functions import codec
from cellspark.operators import convert, versions
from cellspark.sources.cells import scan
from cellspark.tables import read_table

# Qualifiers of acct:profile family info that become columns of the flat profile table.
PROFILE_COLUMNS = ["name", "email", "city", "phone", "birth_year"]
REKEY_PREFIX = "2017"


def row_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """ops:counters (without its hot row) grouped into row form and expanded back, with positions."""
    c = scan(read_table(spark, root, "cells"), table="ops:counters").where(F.col("row_key") != "202301000_all")
    rows = convert.to_row_form(c)
    return convert.from_row_form(rows).select("row_key", "pos", "family", "qualifier", "ts", "value")


ROW_TO_CELLS_SQL = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, ts, seq, value FROM cells
           WHERE table_name = 'ops:counters' AND row_key <> '202301000_all')
SELECT row_key, CAST(row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, ts DESC, seq DESC) AS INT) AS pos,
       family, qualifier, ts, value FROM d
"""


def row_to_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Each acct:profile row as one line of its newest cell values, tab-joined in family, qualifier order."""
    return convert.row_lines(scan(read_table(spark, root, "cells"), table="acct:profile"))


def rekey_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with row_key prefixed by '2017'; other columns unchanged."""
    return convert.rekey(read_table(spark, root, "cells"), REKEY_PREFIX).select(
        "table_name", "row_key", "family", "qualifier", "ts", "seq", "value"
    )


REKEY_PREFIX_SQL = """
SELECT table_name, '2017' || row_key AS row_key, family, qualifier, ts, seq, value FROM cells
"""


def fold_latest_by_qualifier(spark: SparkSession, root: str) -> DataFrame:
    """web:visits folded per key-prefix group into one qualifier map, last cell in cell order winning."""
    return convert.fold_latest_by_group(scan(read_table(spark, root, "cells"), table="web:visits"))


FOLD_LATEST_BY_QUALIFIER_SQL = """
SELECT substr(row_key, 1, 6) AS grp, qualifier,
       arg_max(value, struct_pack(r := row_key, f := family, t := -ts, s := -seq)) AS value
FROM cells WHERE table_name = 'web:visits' GROUP BY ALL
"""


def cells_pivot(spark: SparkSession, root: str) -> DataFrame:
    """acct:profile family info as a flat table, one text column per known qualifier."""
    c = scan(read_table(spark, root, "cells"), table="acct:profile", families=["info"])
    return convert.pivot_family(c, PROFILE_COLUMNS)


def flat_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Orders as wide-column cells with layout row keys."""
    return convert.orders_to_cells(read_table(spark, root, "orders"))


FLAT_TO_CELLS_SQL = """
WITH o AS (
  SELECT *, strftime(o_orderdate, '%Y%m') || lpad(CAST(o_orderkey % 1000 AS VARCHAR), 3, '0') || '_' || CAST(o_orderkey AS VARCHAR) AS row_key,
         epoch_ms(o_orderdate) AS ts FROM orders WHERE o_orderdate IS NOT NULL
)
SELECT row_key, 'cf' AS family, 'o_custkey' AS qualifier, ts, encode(CAST(o_custkey AS VARCHAR)) AS value FROM o WHERE o_custkey IS NOT NULL
UNION ALL
SELECT row_key, 'cf', 'o_orderstatus', ts, encode(o_orderstatus) FROM o WHERE o_orderstatus IS NOT NULL
UNION ALL
SELECT row_key, 'index', 'o_orderpriority', ts, encode(o_orderpriority) FROM o WHERE o_orderpriority IS NOT NULL
"""


def value_codec_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct value: byte length, UTF-8 validity, decoded text and round-trip check."""
    from cellspark.operators.stats import value_codec

    return value_codec(read_table(spark, root, "cells").select("value").distinct())


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Newest 8-byte counter cells of ops:counters family m decoded and totalled per qualifier."""
    c = scan(read_table(spark, root, "cells"), table="ops:counters", families=["m"])
    newest = versions.latest(c, coord=["row_key", "qualifier"], payload=["ts", "seq", "value"])
    n = newest.withColumn("_n", codec.be_int64("value"))
    return n.groupBy("qualifier").agg(
        F.sum(F.col("_n").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count("_n").cast("bigint").alias("n_rows"),
        F.count_if(F.col("_n").isNull()).cast("bigint").alias("n_bad"),
    )


def index_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Index entries (acct:profile family idx) whose target row key is empty, not UTF-8 or missing."""
    cells = scan(read_table(spark, root, "cells"), table="acct:profile")
    entries = versions.latest(
        cells.where(F.col("family") == "idx"), coord=["row_key", "qualifier"], payload=["ts", "seq", "value"]
    )
    entries = entries.select("row_key", "qualifier", codec.utf8_or_null("value").alias("target"))
    present = cells.select(F.col("row_key").alias("target")).distinct().withColumn("_hit", F.lit(True))
    j = entries.join(present, "target", "left")
    dangling = F.col("target").isNull() | (F.col("target") == "") | F.col("_hit").isNull()
    return j.where(dangling).select("row_key", "qualifier", "target")
