"""Version jobs: newest versions, merging later puts, diffs, stale puts, expiry and major compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import convert, history, versions
from cellspark.plans import compaction
from cellspark.sinks.export import by_folder, export_cells
from cellspark.tables import COORDINATE, read_table
from cellspark.work import fresh_dir

# 2025-01-01T00:00:00Z in epoch milliseconds: the moment expiry is judged at.
AS_OF_MS = 1735689600000


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every cell by (ts, seq)."""
    return versions.latest(read_table(spark, root, "cells")).select(
        *COORDINATE, "ts", "seq", "value"
    )


LATEST_VERSION_SQL = """
SELECT table_name, row_key, family, qualifier, ts, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS vn
  FROM cells) WHERE vn = 1
"""


def n_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest 3 versions of every cell, numbered from 1 = newest; copies count once."""
    return versions.newest_n(read_table(spark, root, "cells"), 3).select(
        *COORDINATE, "version_no", "ts", "seq", "value"
    )


N_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM cells)
SELECT table_name, row_key, family, qualifier, version_no, ts, seq, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS INT) AS version_no
  FROM d) WHERE version_no <= 3
"""

_MERGE_SQL_BODY = """
WITH m AS (SELECT * FROM mutations QUALIFY row_number() OVER (PARTITION BY mutation_id) = 1),
cand AS (
  SELECT table_name, row_key, family, qualifier, ts, value, 0 AS src, CAST(NULL AS BIGINT) AS mutation_id, seq FROM cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, ts, value, 1 AS src, mutation_id, CAST(NULL AS BIGINT) AS seq FROM m
),
win AS (
  SELECT * FROM cand QUALIFY row_number() OVER (
    PARTITION BY table_name, row_key, family, qualifier
    ORDER BY ts DESC, src DESC, mutation_id DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
"""


def mutation_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge later puts into the snapshot, write it as a new snapshot version and read it back."""
    merged = versions.merge_puts(read_table(spark, root, "cells"), read_table(spark, root, "mutations"))
    out = fresh_dir(spark, "merged-snapshot")
    merged.select(*COORDINATE, "ts", "value", "source").write.parquet(out)
    return spark.read.parquet(out)


MUTATION_UPSERT_SQL = _MERGE_SQL_BODY + """
SELECT table_name, row_key, family, qualifier, ts, value,
       CASE WHEN src = 1 THEN 'mutation' ELSE 'snapshot' END AS source FROM win
"""


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cells added or changed by applying the later puts, with old and new value."""
    return versions.changes(read_table(spark, root, "cells"), read_table(spark, root, "mutations"))


SNAPSHOT_DIFF_SQL = _MERGE_SQL_BODY + """,
b AS (SELECT * FROM cells QUALIFY row_number() OVER (
  PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC) = 1)
SELECT a.table_name, a.row_key, a.family, a.qualifier,
       CASE WHEN b.row_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM win a LEFT JOIN b USING (table_name, row_key, family, qualifier)
WHERE b.row_key IS NULL OR b.value IS DISTINCT FROM a.value
"""


def late_mutation_report(spark: SparkSession, root: str) -> DataFrame:
    """Later puts that lose to a newer stored version, with the newest stored ts and arrival delay."""
    return versions.stale_puts(read_table(spark, root, "cells"), read_table(spark, root, "mutations"))


LATE_MUTATION_REPORT_SQL = """
WITH m AS (SELECT * FROM mutations QUALIFY row_number() OVER (PARTITION BY mutation_id) = 1),
n AS (SELECT table_name, row_key, family, qualifier, max(ts) AS newest_ts FROM cells GROUP BY ALL)
SELECT m.mutation_id, m.ts, n.newest_ts, CAST(epoch_ms(m.received_at) - m.ts AS BIGINT) AS delay_ms
FROM m JOIN n USING (table_name, row_key, family, qualifier) WHERE n.newest_ts > m.ts
"""


def events_to_versions(spark: SparkSession, root: str) -> DataFrame:
    """Events as versioned cells (row = user, qualifier = event type), newest version per cell."""
    cells = convert.events_to_cells(read_table(spark, root, "events"))
    newest = cells.groupBy("row_key", "qualifier").agg(
        F.max_by(F.struct("ts", "event_id", "value"), F.struct("ts", "event_id", "value")).alias("_w")
    )
    return newest.select("row_key", "qualifier", "_w.ts", "_w.event_id", "_w.value")


EVENTS_TO_VERSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, props FROM events
   WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT printf('%08d', user_id) AS row_key, event_type AS qualifier, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts, event_id,
         json_extract_string(try_cast(props AS JSON), '$.k') AS value FROM e
)
SELECT row_key, qualifier, ts, event_id, value FROM c
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST) = 1
"""


def ttl_expire(spark: SparkSession, root: str) -> DataFrame:
    """Per table and family: cells expired by the family ttl as of 2025-01-01 and cells kept; kept cells written."""
    marked = versions.expiry_mark(read_table(spark, root, "cells"), read_table(spark, root, "families"), AS_OF_MS)
    out = fresh_dir(spark, "ttl-kept")
    by_folder(marked.where(~F.col("expired")).drop("expired"), ["table_name"]).write.partitionBy("table_name").parquet(out)
    return marked.groupBy("table_name", "family").agg(
        F.count_if("expired").cast("bigint").alias("n_expired"),
        F.count_if(~F.col("expired")).cast("bigint").alias("n_kept"),
    )


TTL_EXPIRE_SQL = """
WITH f AS (SELECT DISTINCT table_name, family, ttl_seconds FROM families),
c AS (
  SELECT c.table_name, c.family,
         coalesce(c.ts < 1735689600000 - f.ttl_seconds * 1000, false) AS expired
  FROM cells c LEFT JOIN f USING (table_name, family)
)
SELECT table_name, family, CAST(count(*) FILTER (WHERE expired) AS BIGINT) AS n_expired,
       CAST(count(*) FILTER (WHERE NOT expired) AS BIGINT) AS n_kept
FROM c GROUP BY ALL
"""


def major_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Keep the versions each family retains (undeclared, expired and repeated cells dropped); write per family."""
    families = read_table(spark, root, "families")
    classified = compaction.classify_cells(read_table(spark, root, "cells"), families, AS_OF_MS).persist()
    # kept cells feed both the range sampling and the write of the sorted export: rank them once
    kept = compaction.retained_versions(classified, compaction.largest_max_versions(families)).persist()
    out = fresh_dir(spark, "major-compaction")
    export_cells(kept.select(*COORDINATE, "ts", "seq", "value"), f"{out}/cells", by=["table_name", "family"])
    compaction.drop_report(classified, kept).write.parquet(f"{out}/report")
    kept.unpersist()
    classified.unpersist()
    return spark.read.parquet(f"{out}/cells").select(*COORDINATE, "ts", "seq", "value")


MAJOR_COMPACTION_SQL = """
WITH f AS (SELECT DISTINCT table_name, family, max_versions, ttl_seconds FROM families),
d AS (SELECT DISTINCT * FROM cells),
live AS (
  SELECT d.*, f.max_versions FROM d JOIN f USING (table_name, family)
  WHERE NOT coalesce(d.ts < 1735689600000 - f.ttl_seconds * 1000, false)
)
SELECT table_name, row_key, family, qualifier, ts, seq, value FROM live
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC) <= max_versions
"""


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Later puts that changed the value readers saw, with old and new value, numbered by cell as they arrived."""
    return history.change_feed(read_table(spark, root, "cells"), read_table(spark, root, "mutations"))


def growth_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows, cells and value bytes of each table and family at the end of every month."""
    return history.growth(read_table(spark, root, "cells"))


GROWTH_HISTORY_SQL = """
WITH v AS (SELECT *, CAST(strftime(make_timestamp(ts * 1000), '%Y%m') AS INT) AS month FROM cells),
m AS (SELECT DISTINCT table_name, family, month FROM v),
state AS (
  SELECT m.table_name, m.family, m.month, v.row_key, v.value FROM m JOIN v ON v.table_name = m.table_name AND v.family = m.family AND v.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.table_name, m.family, m.month, v.row_key, v.qualifier ORDER BY v.ts DESC, v.seq DESC) = 1
)
SELECT table_name, family, month, count(DISTINCT row_key) AS n_rows, count(*) AS n_cells, CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes
FROM state GROUP BY ALL
"""


def counter_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the operations counters as one row per row, counter and day."""
    cells = read_table(spark, root, "cells").where("table_name = 'ops:counters' and family = 'm'")
    return history.daily_counters(cells)
