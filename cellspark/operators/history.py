"""How stored values came about: a feed of changes, growth by month, and counters by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.codec import be_int64
from cellspark.functions.order import epoch_day
from cellspark.operators.ordered import greatest_before, weighted_rank
from cellspark.operators.versions import latest
from cellspark.tables import COORDINATE


def change_feed(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Every put that changed the value readers saw, numbered by coordinate in the order of arrival.

    A put replaces the current version if it is newer: greater ts, then a put before a stored cell, then the greater mutation_id. So the
    current version is the greatest one so far, whatever came between. Arrivals are worked on in blocks of a day, since one
    coordinate may take a large share of all puts.
    """
    version = F.struct("ts", F.lit(1).alias("is_put"), "mutation_id", "value")
    puts = mutations.dropDuplicates(["mutation_id"]).select(*COORDINATE, "received_at", "mutation_id", version.alias("put"))
    stored = latest(cells.join(puts.select(*COORDINATE).distinct(), COORDINATE, "left_semi"))
    stored = stored.select(*COORDINATE, F.struct("ts", F.lit(0).alias("is_put"), F.lit(0).cast("long").alias("mutation_id"), "value").alias("stored"))
    day = F.floor(F.unix_seconds("received_at") / 86400)
    seen = greatest_before(puts, COORDINATE, ["received_at", "mutation_id"], day, "put").join(stored, COORDINATE, "left")
    seen = seen.withColumn("old", F.greatest("before", "stored"))
    changed = seen.where("old is null or (put > old and put.value != old.value)")
    changed = changed.withColumn("arrival", F.struct("received_at", "mutation_id")).withColumn("one", F.lit(1).cast("long"))
    numbered = weighted_rank(changed, COORDINATE, "arrival", "one", day, "earlier")
    return numbered.select("mutation_id", *COORDINATE, (F.col("earlier") + 1).alias("change_no"), "put.ts", F.col("old.value").alias("old_value"), F.col("put.value").alias("new_value"))


def growth(cells: DataFrame) -> DataFrame:
    """Rows, cells and value bytes of every table and family at the end of each month that has versions.

    Only the newest version of a cell in each month matters. It adds its size and takes away that of the month before it, so
    sums over the months give every month's state in one pass.
    """
    day = epoch_day("ts")
    month = (F.year(day) * 100 + F.month(day)).alias("month")
    newest = cells.groupBy(*COORDINATE, month).agg(F.max(F.struct("ts", "seq", F.octet_length("value").alias("bytes"))).alias("v"))
    before = F.lag("v.bytes").over(Window.partitionBy(*COORDINATE).orderBy("month"))
    added = newest.select(*COORDINATE, "month", before.isNull().cast("long").alias("cell"), (F.col("v.bytes") - F.coalesce(before, F.lit(0))).alias("bytes"))
    family = ["table_name", "family"]
    rows = added.groupBy(*family, "row_key").agg(F.min("month").alias("month")).groupBy(*family, "month").agg(F.count("*").alias("new_rows"))
    steps = added.groupBy(*family, "month").agg(F.sum("cell").alias("new_cells"), F.sum("bytes").alias("new_bytes")).join(rows, [*family, "month"], "left")
    so_far = Window.partitionBy(*family).orderBy("month")
    sums = (F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(out) for c, out in (("new_rows", "n_rows"), ("new_cells", "n_cells"), ("new_bytes", "value_bytes")))
    return steps.select(*family, "month", *sums)


def daily_counters(cells: DataFrame) -> DataFrame:
    """Counter versions of each row, qualifier and day: good and bad ones, and least, greatest, total and last value.

    Of versions with an equal ts the one with the greatest seq counts. A good value has exactly 8 bytes.
    """
    keys = ["row_key", "qualifier"]
    newest = cells.groupBy(*keys, "ts").agg(F.max_by("value", "seq").alias("value"))
    day = epoch_day("ts")
    found = newest.select(*keys, (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).alias("day"), "ts", be_int64("value").alias("v"))
    return found.groupBy(*keys, "day").agg(
        F.count("v").alias("n"),
        F.count_if(F.col("v").isNull()).alias("n_bad"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.sum(F.col("v").cast("decimal(28,0)")).alias("total"),
        F.max_by("v", F.when(F.col("v").isNotNull(), F.col("ts"))).alias("last_value"),
    )
