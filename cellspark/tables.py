"""Reading the stored tables and the schemas they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "ts", "seq", "value"]
COORDINATE = ["table_name", "row_key", "family", "qualifier"]

CELL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a data folder `root` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` of the data folder `root`."""
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table without rows, which needs no Python workers (as `createDataFrame` of an empty list does)."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
