"""Cell versions: newest per coordinate, newest N, merging later puts, diffs and expiry.

Every resolution is a max_by aggregation keyed by the cell coordinate (table_name, row_key, family,
qualifier): Spark aggregates map-side first, so a hot coordinate or row is reduced inside each
task before the shuffle. Version order is (ts, seq); among later puts a mutation beats a stored
cell at equal ts, then the greater mutation_id, then the greater seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.operators.joins import likely_rows
from cellspark.tables import COORDINATE


def latest(cells: DataFrame, coord: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """The newest version of every coordinate by (ts, seq); copies of a row count once."""
    coord = coord or COORDINATE
    payload = payload or ["ts", "seq", "value"]
    agg = cells.groupBy(*coord).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct("ts", "seq")).alias("_w")
    )
    return agg.select(*coord, *[F.col("_w").getField(c).alias(c) for c in payload])


def latest_of_rows(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Newest version of every cell of the requested rows (`rows`: table_name, row_key; repeats allowed).

    A bit map of the requested rows sorts out most other cells. Versions are resolved before the exact join, so a hot row's
    cells are reduced where they are read and its versions never meet in one task.
    """
    keys = ["table_name", "row_key"]
    wanted = rows.select(*keys).distinct()
    newest = latest(likely_rows(cells, wanted, keys))
    return newest.join(wanted, keys).select(*newest.columns)


def newest_n(cells: DataFrame, n: int, coord: list[str] | None = None) -> DataFrame:
    """Keep the newest `n` distinct versions (ts, seq) of each coordinate, numbered from 1 = newest.

    dense_rank makes copies of one version share a number; the rank filter lets Spark insert a
    partial per-group limit before the shuffle, so each task ships at most `n` versions per
    coordinate however hot it is. The first copy of a version is the row whose row number equals
    its rank, so copies are dropped inside the same window without another sort.
    """
    coord = coord or COORDINATE
    w = Window.partitionBy(*coord).orderBy(F.col("ts").desc(), F.col("seq").desc())
    ranked = (
        cells.withColumn("version_no", F.dense_rank().over(w))
        .withColumn("_rk", F.rank().over(w))
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("version_no") <= n) & (F.col("_rn") == F.col("_rk")))
    )
    return ranked.drop("_rk", "_rn").withColumn("version_no", F.col("version_no").cast("int"))


def candidates(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Stored cells and later puts as one table of candidates with a common priority.

    Each mutation_id counts once: copies of a mutation are equal rows, so they tie as one candidate
    and need no separate de-duplication shuffle. Priority struct: (ts, is_mutation, mutation_id, seq).
    """
    snap = cells.select(
        *COORDINATE,
        "ts",
        "value",
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("mutation_id"),
        "seq",
    )
    muts = mutations.select(
        *COORDINATE,
        "ts",
        "value",
        F.lit(1).alias("_src"),
        "mutation_id",
        F.lit(None).cast("bigint").alias("seq"),
    )
    return snap.unionByName(muts)


def resolve(cands: DataFrame) -> DataFrame:
    """Winner per coordinate among candidates: greatest (ts, is_mutation, mutation_id, seq)."""
    win = cands.groupBy(*COORDINATE).agg(
        F.max_by(
            F.struct("ts", "value", "_src", "mutation_id", "seq"), F.struct("ts", "_src", "mutation_id", "seq")
        ).alias("_w")
    )
    return win.select(
        *COORDINATE,
        F.col("_w.ts").alias("ts"),
        F.col("_w.value").alias("value"),
        F.when(F.col("_w._src") == 1, F.lit("mutation")).otherwise(F.lit("snapshot")).alias("source"),
        F.col("_w.mutation_id").alias("mutation_id"),
        F.col("_w.seq").alias("seq"),
    )


def merge_puts(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Snapshot after applying later puts: one row per coordinate with winning ts, value and source."""
    return resolve(candidates(cells, mutations))


def changes(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Coordinates that later puts add, or whose value bytes they change, with old and new value.

    One aggregation finds the winner of all candidates and the winner of the stored ones.
    """
    stored = F.col("_src") == 0
    both = candidates(cells, mutations).groupBy(*COORDINATE).agg(
        F.max_by(F.struct("value"), F.struct("ts", "_src", "mutation_id", "seq")).alias("_new"),
        F.max_by(F.when(stored, F.struct("value")), F.when(stored, F.struct("ts", "seq"))).alias("_old"),
    )
    old, new = F.col("_old.value"), F.col("_new.value")
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(~old.eqNullSafe(new), F.lit("changed"))
    return both.select(*COORDINATE, change.alias("change"), old.alias("old_value"), new.alias("new_value")).where("change is not null")


def stale_puts(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Later puts older than the newest stored version of the same cell, with the arrival delay."""
    newest = cells.groupBy(*COORDINATE).agg(F.max("ts").alias("newest_ts"))
    m = mutations.dropDuplicates(["mutation_id"])
    return (
        m.join(newest, COORDINATE)
        .where(F.col("newest_ts") > F.col("ts"))
        .select(
            "mutation_id",
            "ts",
            "newest_ts",
            (F.unix_millis("received_at") - F.col("ts")).alias("delay_ms"),
        )
    )


def expiry_mark(cells: DataFrame, families: DataFrame, as_of_ms: int) -> DataFrame:
    """Add `expired`: ts < as_of - ttl_seconds x 1000 for declared families with a ttl; else false.

    The declared-family list is small and fixed by the schema, so it is broadcast.
    """
    fam = families.select("table_name", "family", "ttl_seconds").dropDuplicates(["table_name", "family"])
    c = cells.join(fam, ["table_name", "family"], "left")
    expired = F.coalesce(F.col("ts") < F.lit(as_of_ms) - F.col("ttl_seconds") * 1000, F.lit(False))
    return c.withColumn("expired", expired).drop("ttl_seconds")
