"""In-memory named dataset cache: each dataset is checkpointed to the shared folder, persisted and counted.

Checkpointing writes the dataset as a table under the cache's own folder in the session's shared
checkpoint location and reads it back, which cuts lineage and survives executor loss; the cache
keeps the original DataFrame too, so a checkpoint can be undone.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.cache import modes
from cellspark.operators.union import union_all
from cellspark.sinks.export import by_folder
from cellspark.work import delete_owned, fresh_dir


@dataclass
class CachedSet:
    """One cached dataset: the checkpointed copy readers get, its source lineage and row count."""

    df: DataFrame
    source: DataFrame
    path: str | None
    count: int


#: Column that names a key's folder in a bulk write: a digest, since a key may hold any text.
FOLDER = "key_folder"


def key_folder(column: str):
    """Name of the folder of each key in `column`."""
    return F.sha2(F.col(column).cast("binary"), 256)


def _folder_of(key: str) -> str:
    return hashlib.sha256(key.encode()).hexdigest()


@dataclass
class BulkSets:
    """Datasets of many keys that one job wrote: their rows, a folder per key, and a list with a row per dataset."""

    path: str
    schema: T.StructType
    rows: DataFrame
    listed: DataFrame
    key_col: str

    def of(self, key: str) -> DataFrame:
        """The rows of all of the key's datasets."""
        return self.rows.where(F.col(FOLDER) == _folder_of(key)).drop(FOLDER)


class MemoryCache:
    """key -> persisted, checkpointed datasets, added one by one or many at once.

    What one bulk append gave a key is read as one DataFrame, so plans do not grow with the number of
    datasets. A key's single datasets come first.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, checkpoint: bool = True):
        self.spark = spark
        self.folder = folder or fresh_dir(spark, "memory-cache")
        self.checkpoint = checkpoint
        self._data: dict[str, list[CachedSet]] = {}
        self._bulk: list[BulkSets] = []

    def _store(self, df: DataFrame) -> CachedSet:
        path = None
        cached = df
        if self.checkpoint:
            path = f"{self.folder}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            cached = self.spark.read.schema(df.schema).parquet(path)
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
        return CachedSet(cached, df, path, cached.count())

    def _release(self, sets: list[CachedSet]) -> int:
        for s in sets:
            s.df.unpersist()
            if s.path is not None:
                delete_owned(self.spark, s.path)
        return len(sets)

    def append(self, key: str, dfs: list[DataFrame]) -> list[CachedSet]:
        """Add datasets to the key's list (creating it), each checkpointed, persisted and counted."""
        added = [self._store(df) for df in dfs]
        self._data.setdefault(key, []).extend(added)
        return added

    def append_partitioned(self, members: DataFrame, rows: DataFrame, key_col: str = "cache_key", pos_col: str = "pos", apart: bool = True) -> DataFrame:
        """Append many datasets of many keys in one job.

        `members` lists the datasets (key_col, pos_col: position in the key's list); `rows` holds
        their rows tagged with the same two columns. All datasets are checkpointed together, one
        folder per key, then persisted; each is counted by one aggregation. Returns the
        members with their row count `n` (0 for a dataset without rows).

        Not `apart`, all keys share their files, which suits many small keys; the files of a key that is
        released alone then stay until the whole append is released.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows = rows.withColumn(FOLDER, key_folder(key_col))
        if apart:
            by_folder(rows, [FOLDER]).write.partitionBy(FOLDER).parquet(path)
        else:
            rows.write.parquet(path)
        stored = self._read(path, rows.schema)
        counts = stored.groupBy(key_col, pos_col).count().withColumnRenamed("count", "n")
        listed = members.join(counts, [key_col, pos_col], "left").fillna(0, subset=["n"]).persist()
        self._bulk.append(BulkSets(path, rows.schema, stored, listed, key_col))
        return listed

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).persist(StorageLevel.MEMORY_AND_DISK)

    def _bulk_with(self, key: str) -> list[BulkSets]:
        return [b for b in self._bulk if not b.listed.where(F.col(b.key_col) == key).isEmpty()]

    def get(self, key: str) -> list[DataFrame] | None:
        """The key's datasets, or None when the key is absent."""
        return [s.df for s in self._data.get(key, [])] + [b.of(key) for b in self._bulk_with(key)] or None

    def entries(self, key: str) -> list[CachedSet] | None:
        return self._data.get(key)

    def get_all(self) -> dict[str, list[DataFrame]]:
        """Every key with its datasets."""
        found = {k: [s.df for s in v] for k, v in self._data.items()}
        for b in self._bulk:
            for (key,) in b.listed.select(b.key_col).distinct().collect():
                found.setdefault(key, []).append(b.of(key))
        return found

    def sizes(self) -> DataFrame:
        """Every key with its numbers of datasets and rows: cache_key, n_datasets, n_rows."""
        single = [(k, s.count) for k, v in self._data.items() for s in v]
        sets = self.spark.createDataFrame(single, "cache_key string, n bigint")
        for b in self._bulk:
            sets = sets.union(b.listed.select(b.key_col, "n"))
        return sets.groupBy("cache_key").agg(F.count("*").cast("int").alias("n_datasets"), F.sum("n").alias("n_rows"))

    def exists(self, key: str) -> bool:
        return key in self._data or bool(self._bulk_with(key))

    def overwrite(self, key: str, dfs: list[DataFrame]) -> list[CachedSet]:
        """Release what the key held (absent is fine) and keep only the new datasets."""
        if self.exists(key):
            self.uncache(key)
        return self.append(key, dfs)

    def uncache(self, key: str) -> int:
        """Unpersist the key's datasets, delete the checkpoint files the cache made, forget the key.

        Returns how many datasets there were.
        """
        if not self.exists(key):
            raise KeyError(key)
        released = self._release(self._data.pop(key, []))
        for b in self._bulk_with(key):
            released += b.listed.where(F.col(b.key_col) == key).count()
            b.rows.unpersist()
            delete_owned(self.spark, f"{b.path}/{FOLDER}={_folder_of(key)}")
            b.rows, b.listed = self._read(b.path, b.schema), b.listed.where(F.col(b.key_col) != key)
        return released

    def all_rows(self) -> DataFrame:
        """Rows of everything that bulk appends added, with their key, place and key folder."""
        return union_all([b.rows for b in self._bulk])

    def release_bulk(self, listed: DataFrame) -> None:
        """Release all datasets that one bulk append added; `listed` is what it returned."""
        (bulk,) = (b for b in self._bulk if b.listed is listed)
        self._bulk.remove(bulk)
        bulk.rows.unpersist()
        bulk.listed.unpersist()
        delete_owned(self.spark, bulk.path)

    def release_all(self) -> None:
        """Release everything the cache holds: memory and the checkpoint files it made."""
        for b in list(self._bulk):
            self.release_bulk(b.listed)
        for key in list(self._data):
            self._release(self._data.pop(key))

    def save(self, key: str, dfs: list[DataFrame], mode: str = modes.ERROR_IF_EXISTS) -> bool:
        """Write with a save mode; returns True when something was written."""
        m = modes.normalize(mode)
        present = self.exists(key)
        if m == modes.APPEND:
            self.append(key, dfs)
        elif m == modes.OVERWRITE:
            self.overwrite(key, dfs)
        elif present and m == modes.ERROR_IF_EXISTS:
            raise modes.AlreadyCached(key)
        elif present and m == modes.IGNORE:
            return False
        else:
            self.append(key, dfs)
        return True

    def uncheckpoint(self, key: str, index: int) -> DataFrame:
        """Hand back single dataset `index` of `key` with its original lineage and delete its checkpoint files."""
        s = self._data[key][index]
        s.df.unpersist()
        if s.path is not None:
            delete_owned(self.spark, s.path)
        restored = CachedSet(s.source, s.source, None, s.count)
        self._data[key][index] = restored
        return s.source

    def union(self, key: str) -> DataFrame:
        """All datasets of the key as one DataFrame (union all, by position)."""
        return union_all(self.get(key) or [])
