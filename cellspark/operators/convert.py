"""Converting between cell form, row form, qualifier maps, text lines and flat tables.

Cell form (one row per cell) is the canonical layout. Row form is one row per row key with the
ordered array of its cells; it holds a whole row in one record, so it suits rows of bounded width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions import codec, keys
from cellspark.functions.order import epoch_ms_ntz
from cellspark.operators.versions import latest


def to_row_form(cells: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per row key with `cells`: its distinct cells ordered by family, qualifier, ts desc, seq desc."""
    key = key or ["row_key"]
    item = F.struct(
        F.col("family"),
        F.col("qualifier"),
        (-F.col("ts")).alias("_nts"),
        (-F.col("seq")).alias("_nseq"),
        F.col("ts"),
        F.col("seq"),
        F.col("value"),
    )
    return cells.select(*key, item.alias("_c")).distinct().groupBy(*key).agg(F.sort_array(F.collect_list("_c")).alias("cells"))


def from_row_form(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Expand row form back into cells, with pos = 1-based position in the row's list."""
    key = key or ["row_key"]
    e = rows.select(*key, F.posexplode("cells").alias("_pos", "_c"))
    return e.select(
        *key,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_c.family").alias("family"),
        F.col("_c.qualifier").alias("qualifier"),
        F.col("_c.ts").alias("ts"),
        F.col("_c.seq").alias("seq"),
        F.col("_c.value").alias("value"),
    )


def row_maps(cells: DataFrame) -> DataFrame:
    """Each row as a qualifier -> value map of its newest versions.

    Per (row_key, family, qualifier) the newest version by (ts, seq); when a qualifier occurs in
    several families of a row, the family greatest in byte order wins.
    """
    newest = latest(cells, coord=["row_key", "family", "qualifier"], payload=["ts", "seq", "value"])
    per_q = newest.groupBy("row_key", "qualifier").agg(F.max_by("value", "family").alias("value"))
    return per_q.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def map_entries(maps: DataFrame, key: str = "row_key") -> DataFrame:
    """One row per map entry of the `cells` map column."""
    return maps.select(key, F.explode("cells").alias("qualifier", "value"))


def fold_latest_by_group(cells: DataFrame) -> DataFrame:
    """Per (key group, qualifier) the value of the last cell in cell order.

    Group = first six characters of the key. Cell order is row_key, family, qualifier ascending,
    then ts and seq descending, so the last cell has the greatest row_key, then family, then the
    smallest ts, then the smallest seq.
    """
    last = F.struct(F.col("row_key"), F.col("family"), (-F.col("ts")).alias("t"), (-F.col("seq")).alias("s"))
    return cells.groupBy(keys.split_group("row_key").alias("grp"), "qualifier").agg(
        F.max_by("value", last).alias("value")
    )


def row_lines(cells: DataFrame) -> DataFrame:
    """Each row as one line: newest value of each (family, qualifier) as UTF-8, in that order, tab-joined."""
    newest = latest(cells, coord=["row_key", "family", "qualifier"], payload=["ts", "seq", "value"])
    parts = newest.select("row_key", F.struct("family", "qualifier", codec.utf8_text("value").alias("t")).alias("p"))
    return parts.groupBy("row_key").agg(
        F.concat_ws("\t", F.transform(F.sort_array(F.collect_list("p")), lambda x: x["t"])).alias("line")
    )


def pivot_family(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key, one text column per qualifier: the newest value, null when absent."""
    aggs = [
        F.max(F.when(F.col("qualifier") == q, F.struct("ts", "seq", "value"))).alias(f"_{i}")
        for i, q in enumerate(qualifiers)
    ]
    g = cells.groupBy("row_key").agg(*aggs)
    return g.select(
        "row_key", *[codec.utf8_text(F.col(f"_{i}").getField("value")).alias(q) for i, q in enumerate(qualifiers)]
    )


def rekey(cells: DataFrame, prefix: str) -> DataFrame:
    """Prefix every row key by a constant, other columns unchanged."""
    return cells.withColumn("row_key", F.concat(F.lit(prefix), F.col("row_key")))


def flat_to_cells(
    flat: DataFrame, row_key, ts, columns: dict[str, list[str]]
) -> DataFrame:
    """Unpivot a flat table into cells: one cell per non-null value of the listed columns.

    `columns` maps a family to its columns; qualifier = column name, value = UTF-8 of the value's
    text. Rows whose key or version is null give no cells.
    """
    items = [
        F.struct(F.lit(fam).alias("family"), F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("v"))
        for fam, cs in columns.items()
        for c in cs
    ]
    f = flat.select(row_key.alias("row_key"), ts.alias("ts"), F.explode(F.array(*items)).alias("_c"))
    f = f.where(F.col("row_key").isNotNull() & F.col("ts").isNotNull() & F.col("_c.v").isNotNull())
    return f.select(
        "row_key", F.col("_c.family").alias("family"), F.col("_c.qualifier").alias("qualifier"), "ts",
        codec.utf8_bytes(F.col("_c.v")).alias("value"),
    )


def orders_to_cells(orders: DataFrame) -> DataFrame:
    """Orders as cells: layout key from order month and key, families cf and index."""
    key = keys.layout_row_key(F.date_format("o_orderdate", "yyyyMM"), F.col("o_orderkey"))
    return flat_to_cells(
        orders.where(F.col("o_orderdate").isNotNull() & F.col("o_orderkey").isNotNull()),
        key,
        epoch_ms_ntz("o_orderdate"),
        {"cf": ["o_custkey", "o_orderstatus"], "index": ["o_orderpriority"]},
    )


def events_to_cells(events: DataFrame) -> DataFrame:
    """Events as versioned cells: row = 8-digit user id, family cf, qualifier = event type, one version per event.

    The version tie-break is event_id; the value is the text of member k of the JSON props, null if they are no JSON object.
    """
    e = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull())
    return e.select(
        F.format_string("%08d", F.col("user_id")).alias("row_key"),
        F.lit("cf").alias("family"),
        F.col("event_type").alias("qualifier"),
        epoch_ms_ntz("ts").alias("ts"),
        F.col("event_id"),
        F.get_json_object(codec.one_json_object("props"), "$.k").alias("value"),
    )
