"""Layout jobs: range clipping, split plans, cut keys, packing, region assignment and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import ranges
from cellspark.plans import compaction, packing, splits
from cellspark.sinks import regions as region_files
from cellspark.sinks.export import write_with_files
from cellspark.sources.cells import scan
from cellspark.tables import read_table
from cellspark.work import fresh_dir

TARGET = packing.DEFAULT_TARGET
SCAN_RANGE = ("202303500", "202311250")
HISTOGRAM_CHUNK_BYTES = 1_000_000
HOT_PIECES = 32
SPLIT_PARTS = 16
ROUND_ROBIN_GROUPS = 7
OUTPUT_FILES = 4
# Explicit cut keys: the first month of every quarter of 2023 and 2024, and 2025.
QUARTER_CUTS = ["202304", "202307", "202310", "202401", "202404", "202407", "202410", "202501"]


def range_intersect(spark: SparkSession, root: str) -> DataFrame:
    """acct:profile regions overlapping the scan range, clipped to it."""
    reg = read_table(spark, root, "regions").where(F.col("table_name") == "acct:profile")
    return ranges.intersect_ranges(reg, *SCAN_RANGE)


RANGE_INTERSECT_SQL = """
SELECT region_id, greatest(start_key, '202303500') AS start_key,
       CASE WHEN end_key = '' THEN '202311250' ELSE least(end_key, '202311250') END AS stop_key, size_bytes
FROM regions WHERE table_name = 'acct:profile' AND (end_key = '' OR '202303500' < end_key) AND start_key < '202311250'
"""


def plan_splits(spark: SparkSession, root: str) -> DataFrame:
    """Size-targeted scan pieces of every region (target 1.8 GB); estimates sum to the region size."""
    return splits.plan_pieces(read_table(spark, root, "regions"), TARGET)


PLAN_SPLITS_SQL = """
WITH r AS (
  SELECT region_id, size_bytes,
         CASE WHEN size_bytes * 10 <= 21600000000 THEN 1
              WHEN size_bytes // 1800000000 > 1 THEN size_bytes // 1800000000 ELSE 2 END AS num FROM regions
)
SELECT region_id, CAST(p AS INT) AS piece_no, CAST(num AS INT) AS num,
       CAST(CASE WHEN p < num THEN 1800000000 ELSE size_bytes - 1800000000 * (num - 1) END AS BIGINT) AS est_bytes
FROM r, range(1, num + 1) t(p)
"""


def plan_splits_by_histogram(spark: SparkSession, root: str) -> DataFrame:
    """web:visits chunks of about 1 MB cut from the measured per-bucket cell sizes of each month prefix."""
    c = scan(read_table(spark, root, "cells"), table="web:visits")
    hist = splits.bucket_histogram(c, splits.cell_bytes())
    return splits.histogram_chunks(hist, HISTOGRAM_CHUNK_BYTES).select(
        "prefix", "chunk", "lo_bucket", "hi_bucket", "n_cells", "bytes"
    )


PLAN_SPLITS_BY_HISTOGRAM_SQL = """
WITH h AS (
  SELECT substr(row_key, 1, 6) AS prefix, substr(row_key, 7, 3) AS bucket, count(*) AS n_cells,
         sum(octet_length(encode(row_key)) + octet_length(encode(family)) + octet_length(encode(qualifier)) + octet_length(value) + 16) AS bytes
  FROM cells WHERE table_name = 'web:visits' AND regexp_matches(row_key, '^[0-9]{9}') GROUP BY ALL
), c AS (
  SELECT *, CAST(coalesce(sum(bytes) OVER (PARTITION BY prefix ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 1000000 AS BIGINT) AS chunk FROM h
)
SELECT prefix, chunk, min(bucket) AS lo_bucket, max(bucket) AS hi_bucket, CAST(sum(n_cells) AS BIGINT) AS n_cells, CAST(sum(bytes) AS BIGINT) AS bytes
FROM c GROUP BY ALL
"""


def split_keys(spark: SparkSession, root: str) -> DataFrame:
    """Three cut keys per region by 32-bit float interpolation over the bucket, wrapping prefixes."""
    return splits.interpolated_keys(read_table(spark, root, "regions"), 4)


def split_keys_even(spark: SparkSession, root: str) -> DataFrame:
    """Three evenly stepped cut keys per region with an integer step, unpadded."""
    return splits.even_keys(read_table(spark, root, "regions"), 3)


def approx_split_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cut keys dividing each table's cells into 16 nearly equal parts in key order."""
    return splits.quantile_keys(read_table(spark, root, "cells"), SPLIT_PARTS).select("table_name", "i", "split_key")


def pack_splits(spark: SparkSession, root: str) -> DataFrame:
    """Regions of each table packed into size-balanced groups by the two-pointer rule."""
    g = compaction.region_groups(read_table(spark, root, "regions"), TARGET)
    return g.select(F.col("table_name").alias("domain"), "region_id", "size_bytes", "group_no")


def round_robin_groups(spark: SparkSession, root: str) -> DataFrame:
    """Regions dealt to 7 groups round-robin in key order; regions and bytes per group."""
    g = packing.round_robin_groups(read_table(spark, root, "regions"), ROUND_ROBIN_GROUPS)
    return g.groupBy("table_name", "group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_splits"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


ROUND_ROBIN_GROUPS_SQL = """
WITH r AS (SELECT table_name, size_bytes, CAST((row_number() OVER (PARTITION BY table_name ORDER BY start_key, region_id) - 1) % 7 AS INT) AS group_id FROM regions)
SELECT table_name, group_id, count(*) AS n_splits, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM r GROUP BY ALL
"""


def assign_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct row key with the region of its table containing it and its cell count."""
    per_key = read_table(spark, root, "cells").groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells")
    )
    return ranges.assign_regions(per_key, read_table(spark, root, "regions")).select(
        "table_name", "row_key", "region_id", "n_cells"
    )


ASSIGN_REGIONS_SQL = """
WITH k AS (SELECT table_name, row_key, count(*) AS n_cells FROM cells GROUP BY ALL)
SELECT k.table_name, k.row_key, r.region_id, k.n_cells FROM k JOIN regions r
  ON r.table_name = k.table_name AND (r.start_key = '' OR k.row_key >= r.start_key) AND (r.end_key = '' OR k.row_key < r.end_key)
"""


def region_size_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each region's size estimate next to the value bytes and cells actually stored in its range."""
    t = ranges.region_totals(read_table(spark, root, "cells"), read_table(spark, root, "regions"))
    return t.select("region_id", "table_name", "size_bytes", "measured_bytes", "n_cells")


REGION_SIZE_DRIFT_SQL = """
SELECT r.region_id, r.table_name, r.size_bytes, CAST(coalesce(sum(octet_length(c.value)), 0) AS BIGINT) AS measured_bytes,
       count(c.row_key) AS n_cells
FROM regions r LEFT JOIN cells c
  ON c.table_name = r.table_name AND (r.start_key = '' OR c.row_key >= r.start_key) AND (r.end_key = '' OR c.row_key < r.end_key)
GROUP BY ALL
"""


def range_split_scan(spark: SparkSession, root: str) -> DataFrame:
    """web:visits regions cut into pieces of 1.8 GB; distinct rows scanned per piece and summed per region."""
    regions = read_table(spark, root, "regions").where(F.col("table_name") == "web:visits")
    planned = regions.withColumn("n_pieces", splits.piece_count("size_bytes", TARGET))
    keys = scan(read_table(spark, root, "cells"), table="web:visits").select("table_name", "row_key").distinct()
    out = fresh_dir(spark, "split-scan")
    splits.scan_pieces(ranges.assign_regions(keys, regions), planned).write.parquet(out)
    rows = spark.read.parquet(out).groupBy("region_id").agg(F.sum("n_rows").alias("n_rows"))
    return planned.join(rows, "region_id", "left").select("region_id", "start_key", "end_key", "n_pieces", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


RANGE_SPLIT_SCAN_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cells WHERE table_name = 'web:visits'),
r AS (SELECT * FROM regions WHERE table_name = 'web:visits')
SELECT r.region_id, r.start_key, r.end_key,
       CAST(CASE WHEN r.size_bytes * 10 <= 21600000000 THEN 1 ELSE greatest(2, r.size_bytes // 1800000000) END AS BIGINT) AS n_pieces,
       count(k.row_key) AS n_rows
FROM r LEFT JOIN k ON (r.start_key = '' OR k.row_key >= r.start_key) AND (r.end_key = '' OR k.row_key < r.end_key)
GROUP BY ALL
"""


def balanced_group_scan(spark: SparkSession, root: str) -> DataFrame:
    """acct:profile regions packed into read groups; each group read by one task and its cells counted."""
    regions = read_table(spark, root, "regions").where(F.col("table_name") == "acct:profile")
    cells = scan(read_table(spark, root, "cells"), table="acct:profile")
    groups = compaction.region_groups(regions, TARGET).persist()
    meta = groups.groupBy("group_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_regions"), F.sum("size_bytes").cast("bigint").alias("est_bytes")
    )
    n_groups = meta.count()
    tagged = compaction.cells_with_groups(cells.select("table_name", "row_key"), regions, groups)
    counted = compaction.read_groups(tagged, n_groups).groupBy("table_name", "group_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells")
    )
    return meta.join(counted.drop("table_name"), "group_no", "left").select(
        F.col("group_no").cast("int"), "n_regions", "est_bytes", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells")
    )


def compact_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Cells rewritten into one folder per packed region group; rows per group counted from the rewrite."""
    out = fresh_dir(spark, "compacted")
    back = compaction.compact_by_group(spark, read_table(spark, root, "cells"), read_table(spark, root, "regions"), out, TARGET)
    return back.groupBy("table_name", F.col("group_no").cast("int").alias("group_no")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells")
    )


def store_file_compaction_plan(spark: SparkSession, root: str) -> DataFrame:
    """Store files of each region and family packed into merge groups by the two-pointer rule."""
    return compaction.file_compaction_plan(read_table(spark, root, "store_files"), TARGET).select(
        "file_id", "region_id", "family", "size_bytes", "group_no"
    )


def small_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per region and family: store files, small ones (< 128 MB) and their bytes, total bytes, cells."""
    return compaction.small_file_report(read_table(spark, root, "store_files")).select(
        "region_id", "family", "n_files", "n_small", "small_bytes", "total_bytes", "cells"
    )


SMALL_FILE_REPORT_SQL = """
WITH f AS (SELECT * FROM store_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1)
SELECT region_id, family, count(*) AS n_files, count(*) FILTER (WHERE size_bytes < 128000000) AS n_small,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 128000000), 0) AS BIGINT) AS small_bytes,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       CAST(CASE WHEN count(*) FILTER (WHERE cell_count IS NULL) > 0 THEN NULL ELSE sum(cell_count) END AS BIGINT) AS cells
FROM f GROUP BY ALL
"""


def coalesce_output(spark: SparkSession, root: str) -> DataFrame:
    """All cells written as exactly 4 evenly filled output files and read back; rows unchanged."""
    out = fresh_dir(spark, "four-files")
    write_with_files(read_table(spark, root, "cells"), out, OUTPUT_FILES)
    return spark.read.parquet(out)


def region_midpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per region holding cells: the row key at the middle of its cells in key order (where to cut it in two).

    mid_key is the key whose run of cells covers rank n_cells / 2; cells_before counts the region's
    cells with smaller keys. Ranks come from blocked windows per region, so a large region is not
    ranked in one task.
    """
    from cellspark.operators.joins import join_same_keys
    from cellspark.operators.ordered import weighted_rank

    per_key = read_table(spark, root, "cells").groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("n"))
    placed = ranges.assign_regions(per_key, read_table(spark, root, "regions")).where(F.col("region_id").isNotNull())
    ranked = weighted_rank(placed, ["region_id"], "row_key", "n", F.substring("row_key", 1, 9))
    totals = placed.groupBy("region_id").agg(F.sum("n").alias("n_cells"))
    r = join_same_keys(ranked, totals, ["region_id"])
    # key covers the middle when 2 * before <= n_cells < 2 * (before + n)
    mid = r.where((F.col("before") * 2 <= F.col("n_cells")) & (F.col("n_cells") < (F.col("before") + F.col("n")) * 2))
    return mid.select(
        "region_id", "table_name", F.col("row_key").alias("mid_key"), F.col("n_cells").cast("bigint"),
        F.col("before").cast("bigint").alias("cells_before"),
    )


REGION_MIDPOINTS_SQL = """
WITH k AS (SELECT table_name, row_key, count(*) AS n FROM cells GROUP BY ALL),
p AS (
  SELECT r.region_id, k.table_name, k.row_key, k.n FROM k JOIN regions r
    ON r.table_name = k.table_name AND (r.start_key = '' OR k.row_key >= r.start_key) AND (r.end_key = '' OR k.row_key < r.end_key)
),
c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY region_id ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(n) OVER (PARTITION BY region_id) AS n_cells FROM p
)
SELECT region_id, table_name, row_key AS mid_key, CAST(n_cells AS BIGINT) AS n_cells, CAST(before AS BIGINT) AS cells_before
FROM c WHERE 2 * before <= n_cells AND n_cells < 2 * (before + n)
"""


def bucket_by_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Rows and cells of every table in each range cut at explicit keys (quarter starts); empty ranges kept.

    Per-key counts come from a partial aggregation, the range number from one expression over the
    cut list, and the few (table, range) sums are joined onto every table's list of ranges.
    """
    per_key = read_table(spark, root, "cells").groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("n"))
    sums = per_key.groupBy("table_name", ranges.range_number("row_key", QUARTER_CUTS).alias("range_no")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n").alias("n_cells")
    )
    every = per_key.select("table_name").distinct().select(
        "table_name", F.explode(ranges.cut_ranges(QUARTER_CUTS)).alias("_r")
    ).select("table_name", "_r.*")
    return every.join(sums, ["table_name", "range_no"], "left").select(
        "table_name", F.col("range_no").cast("int"), "start_key", "end_key",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
    )


_QUARTER_COUNT = " + ".join(f"CAST(row_key >= '{c}' AS INT)" for c in QUARTER_CUTS)
_QUARTER_BOUNDS = ["", *QUARTER_CUTS]
_QUARTER_ROWS = ", ".join(
    f"({i}, '{s}', '{e}')" for i, (s, e) in enumerate(zip(_QUARTER_BOUNDS, [*QUARTER_CUTS, ""]))
)
BUCKET_BY_BOUNDARIES_SQL = f"""
WITH k AS (SELECT table_name, row_key, count(*) AS n FROM cells GROUP BY ALL),
s AS (SELECT table_name, CAST({_QUARTER_COUNT} AS INT) AS range_no,
             count(*) AS n_rows, sum(n) AS n_cells FROM k GROUP BY ALL),
r AS (SELECT * FROM (VALUES {_QUARTER_ROWS}) v(range_no, start_key, end_key))
SELECT t.table_name, CAST(r.range_no AS INT) AS range_no, r.start_key, r.end_key,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(s.n_cells, 0) AS BIGINT) AS n_cells
FROM (SELECT DISTINCT table_name FROM k) t CROSS JOIN r LEFT JOIN s ON s.table_name = t.table_name AND s.range_no = r.range_no
"""


def region_hotspot_split(spark: SparkSession, root: str) -> DataFrame:
    """Cut keys inside regions so pieces hold about 1/32 of their table's value bytes, a hot row isolated.

    A key is cut 'balance' when it opens a new piece, 'hot_row' when its own bytes fill a piece,
    'after_hot_row' when it follows such a row; a region smaller than one piece gets no cuts.
    """
    return splits.hot_region_cuts(read_table(spark, root, "cells"), read_table(spark, root, "regions"), HOT_PIECES)


REGION_HOTSPOT_SPLIT_SQL = """
WITH k AS (SELECT table_name, row_key, CAST(sum(octet_length(value)) AS BIGINT) AS b FROM cells GROUP BY ALL),
t AS (SELECT table_name, CAST((sum(b) + 31) // 32 AS BIGINT) AS piece_bytes FROM k GROUP BY ALL),
p AS (
  SELECT r.region_id, k.table_name, k.row_key, k.b FROM k JOIN regions r
    ON r.table_name = k.table_name AND (r.start_key = '' OR k.row_key >= r.start_key) AND (r.end_key = '' OR k.row_key < r.end_key)
),
c AS (
  SELECT p.*, t.piece_bytes,
         CAST(coalesce(sum(b) OVER (PARTITION BY region_id ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bytes_before,
         lag(b) OVER (PARTITION BY region_id ORDER BY row_key) AS prev_b
  FROM p JOIN t USING (table_name) WHERE t.piece_bytes > 0
),
cand AS (
  SELECT region_id, min(row_key) AS row_key, 2 AS prio FROM c WHERE bytes_before // piece_bytes > 0 GROUP BY region_id, bytes_before // piece_bytes
  UNION ALL SELECT region_id, row_key, 0 FROM c WHERE b >= piece_bytes AND bytes_before > 0
  UNION ALL SELECT region_id, row_key, 1 FROM c WHERE prev_b >= piece_bytes
)
SELECT region_id, c.table_name, row_key AS cut_key, c.piece_bytes, c.bytes_before,
       CASE min(prio) WHEN 0 THEN 'hot_row' WHEN 1 THEN 'after_hot_row' ELSE 'balance' END AS reason
FROM cand JOIN c USING (region_id, row_key) GROUP BY region_id, c.table_name, row_key, c.piece_bytes, c.bytes_before
"""


def export_by_region(spark: SparkSession, root: str) -> DataFrame:
    """All cells exported to files of one region and family each; what every region and family holds, by the list of files."""
    files = region_files.export_by_region(read_table(spark, root, "cells"), read_table(spark, root, "regions"), fresh_dir(spark, "by-region"))
    return region_files.region_totals(files)


EXPORT_BY_REGION_SQL = """
SELECT r.region_id, c.table_name, c.family, min(c.row_key) AS first_key, max(c.row_key) AS last_key, count(*) AS n_cells,
       count(DISTINCT c.row_key) AS n_rows, CAST(sum(octet_length(c.value)) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM cells) c JOIN regions r
  ON r.table_name = c.table_name AND (r.start_key = '' OR c.row_key >= r.start_key) AND (r.end_key = '' OR c.row_key < r.end_key)
GROUP BY ALL
"""
