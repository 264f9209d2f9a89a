"""Split planning: size-targeted pieces from estimates, cut-key interpolation and measured chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions import keys
from cellspark.operators.joins import join_same_keys
from cellspark.operators.ordered import previous_row, weighted_rank
from cellspark.operators.ranges import assign_regions
from cellspark.plans.packing import DEFAULT_TARGET


def piece_count(size, target: int) -> F.Column:
    """Pieces of a region: 1 when size <= 1.2 x target, else size div target, at least 2."""
    q = F.expr(f"{size} div {target}")
    size = F.col(size)
    return F.when(size * 10 <= F.lit(target).cast("bigint") * 12, F.lit(1)).when(q > 1, q).otherwise(F.lit(2)).cast("bigint")


def plan_pieces(regions: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """One row per (region_id, piece_no): pieces 1..num-1 of `target` bytes, the last holds the rest.

    Regions estimated at 0 bytes keep one piece of 0; no piece is dropped, and the estimates of a
    region's pieces sum to its size.
    """
    num = piece_count("size_bytes", target)
    return (
        regions.withColumn("num", num)
        .withColumn("piece_no", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("num"))))
        .withColumn(
            "est_bytes",
            F.when(F.col("piece_no") < F.col("num"), F.lit(target).cast("bigint")).otherwise(
                F.col("size_bytes") - F.lit(target) * (F.col("num") - 1)
            ),
        )
        .select("region_id", F.col("piece_no").cast("int"), F.col("num").cast("int"), F.col("est_bytes").cast("bigint"))
    )


def scan_pieces(keys: DataFrame, planned: DataFrame) -> DataFrame:
    """Key range and rows of every piece that holds any: region_id, piece_no (from 1), first_key, last_key, n_rows.

    `keys` are distinct row keys with their region_id, `planned` the regions with n_pieces. A region's
    keys are cut, in order, into n_pieces runs of equal length.
    """
    ranked = weighted_rank(keys.withColumn("_one", F.lit(1).cast("bigint")), ["region_id"], "row_key", "_one", F.substring("row_key", 1, 9), out="_before")
    size = keys.groupBy("region_id").agg(F.count("*").alias("_n")).join(planned.select("region_id", "n_pieces"), "region_id")
    piece = F.expr("cast(_before * n_pieces div _n + 1 as int)")
    return ranked.join(size, "region_id").groupBy("region_id", piece.alias("piece_no")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count("*").alias("n_rows")
    )


def _nine_digits(c: str) -> F.Column:
    return F.col(c).rlike(r"^[0-9]{9}")


def interpolated_keys(regions: DataFrame, num: int) -> DataFrame:
    """Cut keys inside each region by float interpolation over the three-digit bucket.

    start = sp + sb, end = ep + eb (month prefix and bucket); an empty end means ep = sp, eb = 999.
    span = eb - sb within one prefix, else eb + 1000 - sb. Key i = sb + f * i truncated, in 32-bit
    float with f = span / num; past 999 the key wraps into the end prefix.
    """
    r = regions.where(_nine_digits("start_key") & ((F.col("end_key") == "") | _nine_digits("end_key")))
    sp, sb = keys.key_prefix("start_key"), keys.key_bucket("start_key").cast("int")
    empty_end = F.col("end_key") == ""
    ep = F.when(empty_end, sp).otherwise(keys.key_prefix("end_key"))
    eb = F.when(empty_end, F.lit(999)).otherwise(keys.key_bucket("end_key").cast("int"))
    r = r.select("region_id", sp.alias("sp"), sb.alias("sb"), ep.alias("ep"), eb.alias("eb"))
    span = F.when(F.col("ep") == F.col("sp"), F.col("eb") - F.col("sb")).otherwise(F.col("eb") + 1000 - F.col("sb"))
    f = (span.cast("float") / F.lit(num).cast("float")).cast("float")
    r = r.withColumn("_f", f).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(num - 1))))
    x = (F.col("sb").cast("float") + F.col("_f") * F.col("i").cast("float")).cast("float").cast("int")
    r = r.withColumn("_x", x)
    key = F.when(F.col("_x") < 1000, F.concat("sp", F.lpad(F.col("_x").cast("string"), 3, "0"))).otherwise(
        F.concat("ep", F.lpad((F.col("_x") - 1000).cast("string"), 3, "0"))
    )
    return r.select("region_id", F.col("i").cast("int"), key.alias("split_key"))


def even_keys(regions: DataFrame, num: int) -> DataFrame:
    """Evenly stepped interior keys: step = (eb - sb) div (num + 1), eb 000 read as 1000, no padding."""
    r = regions.where(_nine_digits("start_key") & _nine_digits("end_key"))
    sb = keys.key_bucket("start_key").cast("int")
    eb0 = keys.key_bucket("end_key").cast("int")
    eb = F.when(eb0 == 0, F.lit(1000)).otherwise(eb0)
    r = r.select("region_id", keys.key_prefix("start_key").alias("sp"), sb.alias("sb"), eb.alias("eb"))
    step = F.expr(f"(eb - sb) div {num + 1}")
    r = r.withColumn("_step", step).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(num))))
    key = F.concat("sp", (F.col("sb") + F.col("_step") * F.col("i")).cast("string"))
    return r.select("region_id", F.col("i").cast("int"), key.alias("split_key"))


def cell_bytes() -> F.Column:
    """Stored size of a cell: bytes of key, family, qualifier and value plus 16 of fixed fields."""
    return (
        F.octet_length("row_key") + F.octet_length("family") + F.octet_length("qualifier") + F.octet_length("value") + 16
    ).cast("bigint")


def bucket_histogram(cells: DataFrame, size=None) -> DataFrame:
    """Per (table_name, prefix, bucket) of layout keys: n_cells and summed size (value bytes by default)."""
    size = F.octet_length("value") if size is None else size
    return (
        cells.where(keys.follows_layout("row_key"))
        .groupBy("table_name", keys.key_prefix("row_key").alias("prefix"), keys.key_bucket("row_key").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum(size).cast("bigint").alias("bytes"))
    )


def histogram_chunks(hist: DataFrame, chunk_bytes: int) -> DataFrame:
    """Walk each prefix's buckets in order; chunk = bytes of earlier buckets of the prefix div chunk_bytes.

    The window runs over the bucket histogram (at most 1,000 rows per prefix), not over cells.
    """
    w = Window.partitionBy("table_name", "prefix").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("_cum", F.coalesce(F.sum("bytes").over(w), F.lit(0)).cast("bigint"))
    h = h.withColumn("chunk", F.expr(f"_cum div {chunk_bytes}").cast("bigint"))
    return h.groupBy("table_name", "prefix", "chunk").agg(
        F.min("bucket").alias("lo_bucket"),
        F.max("bucket").alias("hi_bucket"),
        F.sum("n_cells").cast("bigint").alias("n_cells"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def quantile_keys(cells: DataFrame, parts: int) -> DataFrame:
    """Cut keys dividing each table's cells (repeats counted) into `parts` parts in key order.

    Key i is the key whose cell run covers rank N x i / parts. Ranks are computed per distinct key
    with blocked windows (blocks = first nine key characters), so no task holds a whole table.
    """
    per_key = cells.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("n"))
    ranked = weighted_rank(per_key, ["table_name"], "row_key", "n", F.substring("row_key", 1, 9))
    totals = per_key.groupBy("table_name").agg(F.sum("n").alias("_total"))
    r = join_same_keys(ranked, totals, ["table_name"])
    # key spans target i when before <= N*i/parts < before + n, i.e. parts*before <= N*i < parts*(before+n)
    # ceil(a / b) for non-negative integers is (a + b - 1) div b; all in exact integer arithmetic
    i_lo = F.expr(f"cast((before * {parts} + _total - 1) div _total as int)")
    i_hi = F.expr(f"cast(((before + n) * {parts} + _total - 1) div _total as int) - 1")
    r = r.withColumn("_lo", F.greatest(i_lo, F.lit(1))).withColumn("_hi", F.least(i_hi, F.lit(parts - 1)))
    r = r.where(F.col("_lo") <= F.col("_hi"))
    return r.select("table_name", F.explode(F.sequence("_lo", "_hi")).alias("i"), F.col("row_key").alias("split_key"))


# Cut reasons of hot_region_cuts, in priority order when one key has several.
CUT_REASONS = ["hot_row", "after_hot_row", "balance"]


def hot_region_cuts(cells: DataFrame, regions: DataFrame, parts: int) -> DataFrame:
    """Cut keys inside regions from measured value bytes, isolating rows too large for one piece.

    The piece size of a table is its value bytes divided by `parts`, rounded up. Per region, keys
    in order carry `bytes_before` (value bytes of the region's smaller keys). A key is a cut when
    it is the first key of a new piece (bytes_before div piece grows), when it is a hot row (its
    own bytes fill a piece, and it is not the region's first key), or when it directly follows a
    hot row, so a hot row ends up alone between two cuts. Ranks and the previous key come from
    blocked windows (blocks = first nine key characters).
    Columns: region_id, table_name, cut_key, piece_bytes, bytes_before, reason.
    """
    per_key = cells.groupBy("table_name", "row_key").agg(F.sum(F.octet_length("value")).cast("bigint").alias("b"))
    piece = per_key.groupBy("table_name").agg(
        F.expr(f"cast((sum(b) + {parts - 1}) div {parts} as bigint)").alias("piece_bytes")
    )
    placed = assign_regions(per_key, regions).where(F.col("region_id").isNotNull())
    block = F.substring("row_key", 1, 9)
    ranked = weighted_rank(placed, ["region_id"], "row_key", "b", block, out="bytes_before")
    ranked = previous_row(ranked, ["region_id"], ["row_key"], block, ["b"])
    ranked = join_same_keys(ranked, piece, ["table_name"]).where(F.col("piece_bytes") > 0)
    size, before, prev = F.col("piece_bytes"), F.col("bytes_before"), F.col("prev_b")
    piece_no = F.expr("bytes_before div piece_bytes")
    # keys are in order, so a key opens a piece when the previous key started in an earlier one
    opens_piece = (piece_no > 0) & (F.expr("(bytes_before - prev_b) div piece_bytes") < piece_no)
    prio = (
        F.when((F.col("b") >= size) & (before > 0), F.lit(0))
        .when(prev >= size, F.lit(1))
        .when(opens_piece, F.lit(2))
    )
    reason = F.element_at(F.array(*[F.lit(r) for r in CUT_REASONS]), prio + 1)
    return ranked.where(prio.isNotNull()).select(
        "region_id", "table_name", F.col("row_key").alias("cut_key"), "piece_bytes", "bytes_before", reason.alias("reason")
    )
