"""Watching a folder of tab-separated cell dumps: good and bad lines per file, bad lines quarantined.

Each file is read whole (one row per file) and parsed on arrival; the file source's checkpoint
records which files were processed, so a restart reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellspark.sources.text import parse_dumps
from cellspark.streaming.sinks import write_batch


def dump_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files under `folder` as a stream of (path relative to the folder, body)."""
    r = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    files = r.text(folder)
    base = folder.rstrip("/")
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, "^.*?" + _escape(base.split("://")[-1]) + "(/.*)$", 1)
    return files.select(rel.alias("path"), F.col("value").alias("body"))


def landed_dumps(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Dumps that a collector lands as Parquet files of (path, body), as a stream."""
    r = spark.readStream.schema("path string, body string")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def watch_dumps(files: DataFrame, counts_out: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Per arriving file: counts of good and bad lines; bad lines with path and line number to quarantine."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_dumps(batch, keep=["path"]).persist()
        counts = parsed.groupBy("path").agg(
            F.count_if("good").cast("bigint").alias("n_good"), F.count_if(~F.col("good")).cast("bigint").alias("n_bad")
        )
        files_seen = batch.select("path").distinct()
        counts = files_seen.join(counts, "path", "left").fillna(0, subset=["n_good", "n_bad"])
        write_batch(counts, counts_out, batch_id)
        write_batch(parsed.where(~F.col("good")).select("path", "line_no", "line"), quarantine, batch_id)
        parsed.unpersist()

    return files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_counts(spark: SparkSession, counts_out: str) -> DataFrame:
    return spark.read.parquet(counts_out).drop("batch_id")
