"""Decoded record updates with the value that was stored at the time of the record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.operators.joins import rows_of_keys
from cellspark.operators.ordered import as_of
from cellspark.sources.records import RECORD_ID, decode


def with_stored_values(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Decode records and add stored_ts and stored_value: the version of the same row and qualifier that was newest then.

    Cells of any table and family count. Of versions with equal ts the greatest seq wins, then table_name, then family. An update
    without such a version is kept with nulls. Each record comes once. Updates and the cells they may need are held until Spark
    finds them out of use, so records are decoded and cells read only once.
    """
    updates = decode(records, keep=[*RECORD_ID, "timestamp"]).withColumn("ts", F.unix_millis("timestamp")).drop("timestamp").localCheckpoint()
    key = ["row_key", "qualifier"]
    wanted = rows_of_keys(cells, updates.select(*key), *key).select(*key, "ts", "seq", "table_name", "family", F.col("value").alias("stored_value")).localCheckpoint()
    month = F.floor(F.col("ts") / (30 * 86_400_000))
    found = as_of(updates, wanted, key, "ts", ["seq", "table_name", "family"], month, "stored")
    return found.select(*RECORD_ID, "qualifier", "row_key", "value", F.col("stored.ts").alias("stored_ts"), "stored.stored_value")
