"""Where jobs put the files they write: under the cluster's shared checkpoint folder.

The folder comes from the session (`SparkContext.setCheckpointDir` or the `spark.checkpoint.dir`
setting), so every executor can reach it. A job takes a fresh sub-folder per run and never
touches paths it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when the session names none."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cellspark/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to the shared folder and read from there.

    Like a checkpoint this ends the lineage and survives lost executors. Unlike one it tells the optimizer how large the rows
    really are, so small tables are sent to every task instead of being shuffled, and small files are read together.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the cluster file system."""
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def delete_owned(spark: SparkSession, path: str) -> bool:
    """Recursively delete `path`, a folder the caller created itself; True when something was removed."""
    fs, jpath = _jvm_path(spark, path)
    if fs.exists(jpath):
        return bool(fs.delete(jpath, True))
    return False


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker) on the cluster file system."""
    fs, jpath = _jvm_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of folder `path` (empty when it does not exist)."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def read_state(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and text of the newest state file in `folder`; (0, None) if there is none."""
    found = max((int(n.partition("-")[2]) for n in list_children(spark, folder) if n.startswith("state-")), default=0)
    if not found:
        return 0, None
    return found, spark.read.text(f"{folder}/state-{found:09d}", wholetext=True).first()[0]


def write_state(spark: SparkSession, folder: str, after: int, text: str) -> None:
    """Make `text` the newest state, which follows number `after`.

    The file gets its name when it is complete, so a reader finds the old state or the new one, and a stopped writer leaves the
    old one in force. Of two writers that start from the same state the later one gets an error.
    """
    target = f"{folder}/state-{after + 1:09d}"
    draft = f"{folder}/draft-{uuid.uuid4().hex}"
    write_marker(spark, draft, text)
    fs, path = _jvm_path(spark, draft)
    if path_exists(spark, target) or not fs.rename(path, _jvm_path(spark, target)[1]):
        fs.delete(path, False)
        raise RuntimeError(f"{folder} was changed by another writer")
