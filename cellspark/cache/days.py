"""Rows of wide-column tables cached as qualifier maps by day, and brought up to date with later puts.

A row lies under the UTC day of its newest version. Its map holds, for every qualifier, the newest version of the family that is greatest in
byte order, together with what decides about later puts. A refresh merges puts into the rows they touch, and writes anew
only the days that gain, lose or change a row; the folders of all other days stay in use. Which folder holds a day is
written in a state file, which switches all days at once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.functions.order import epoch_day
from cellspark.operators.joins import likely_rows
from cellspark.operators.union import union_all
from cellspark.sinks.export import by_folder
from cellspark.tables import empty_table
from cellspark.work import fresh_dir, list_children, read_state, write_state, written

ROW = ["table_name", "row_key"]
VERSION = "family string, ts long, is_put int, write_id long, value binary"
SCHEMA = f"table_name string, row_key string, newest long, cells map<string, struct<{VERSION}>>, dt int"


def _entries(source: DataFrame, is_put: int, write_id: str) -> DataFrame:
    version = F.struct("family", "ts", F.lit(is_put).alias("is_put"), F.col(write_id).alias("write_id"), "value")
    return source.select(*ROW, F.col("ts").alias("newest"), "qualifier", version.alias("version"))


def _day(ts: str) -> Column:
    day = epoch_day(ts)
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def _maps(entries: DataFrame) -> DataFrame:
    """One row per table row: its newest ts, the greatest version of each qualifier, and its day."""
    best = entries.groupBy(*ROW, "qualifier").agg(F.max("newest").alias("newest"), F.max("version").alias("version"))
    pairs = F.sort_array(F.collect_list(F.struct("qualifier", "version")))
    maps = best.groupBy(*ROW).agg(F.max("newest").alias("newest"), F.map_from_entries(pairs).alias("cells"))
    return maps.withColumn("dt", _day("newest"))


class DayCache:
    """Qualifier maps under `root`, one folder per day."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or fresh_dir(spark, "maps-by-day")

    def _days(self) -> tuple[int, dict[int, str]]:
        number, text = read_state(self.spark, self.root)
        return number, {int(day): folder for day, folder in json.loads(text or "{}").items()}

    def _replace(self, rows: DataFrame, days: list[int] | None) -> None:
        """Put `rows` in place of all that the given days hold (None: all days)."""
        number, known = self._days()
        batch = f"data-{uuid.uuid4().hex}"
        by_folder(rows.withColumn("day", F.col("dt")), ["day"]).write.partitionBy("day").parquet(f"{self.root}/{batch}")
        written = {int(n.partition("=")[2]): f"{batch}/{n}" for n in list_children(self.spark, f"{self.root}/{batch}") if n.startswith("day=")}
        left = {} if days is None else {d: f for d, f in known.items() if d not in set(days)}
        write_state(self.spark, self.root, number, json.dumps(left | written))

    def build(self, cells: DataFrame) -> None:
        """Cache all rows of `cells` anew."""
        self._replace(_maps(_entries(cells, 0, "seq")), None)

    def read(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Cached rows of the days from `start` to `end` (yyyyMMdd, both inclusive; None: unbounded); only their folders are opened."""
        days = self._days()[1].items()
        paths = [f"{self.root}/{f}" for d, f in sorted(days) if (start is None or d >= start) and (end is None or d <= end)]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else empty_table(self.spark, SCHEMA)

    def refresh(self, mutations: DataFrame) -> list[int]:
        """Merge later puts into the cache; returns the days that were written anew.

        On equal ts a put beats a stored cell and a later put an earlier one. A row whose newest version moves leaves its old day.
        """
        puts = written(_maps(_entries(mutations, 1, "mutation_id")).drop("dt"), "puts")
        old = likely_rows(self.read(), puts, ROW).select(*ROW, *(F.col(c).alias(f"old_{c}") for c in ("newest", "cells", "dt")))
        both = puts.join(old, ROW, "left").withColumn("newest", F.greatest("old_newest", "newest"))
        merged = F.map_zip_with(F.coalesce("old_cells", F.create_map().cast(puts.schema["cells"].dataType)), "cells", lambda _, a, b: F.greatest(a, b))
        new = both.withColumn("cells", F.map_from_entries(F.sort_array(F.map_entries(merged)))).withColumn("dt", _day("newest"))
        same = F.map_entries("old_cells").eqNullSafe(F.map_entries("cells")) & F.col("old_dt").eqNullSafe(F.col("dt"))
        changed = written(new.where(~same).select(*ROW, "newest", "cells", "dt", "old_dt"), "changed")
        days = [r["d"] for r in changed.select(F.explode(F.array("dt", "old_dt")).alias("d")).where("d is not null").distinct().collect()]
        if days:
            stored = self.read().where(F.col("dt").isin(days))
            gone = changed.select(*ROW, F.lit(True).alias("gone"))
            kept = likely_rows(stored, gone, ROW).join(gone, ROW, "left").where("gone is null").drop("gone")
            self._replace(union_all([likely_rows(stored, gone, ROW, wanted=False), kept.select(*stored.columns), changed.select(*stored.columns)]), days)
        return sorted(days)

    def entries(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """One row per map entry: table_name, dt, row_key, qualifier, value."""
        exploded = self.read(start, end).select("table_name", "dt", "row_key", F.explode("cells").alias("qualifier", "version"))
        return exploded.select("table_name", "dt", "row_key", "qualifier", "version.value")
