"""Parquet-backed named dataset cache with pruned range reads.

Each key owns a folder under the cache root. Its data lives in a snapshot folder; appends add files
to it, an overwrite writes a fresh snapshot (so the input may read the old one) and then switches
to it and deletes the old snapshot. A small file in the key's folder names the current snapshot and its
schema, so another process that opens the same root goes on with the same data. Every switch writes a new such
file, and the newest complete one counts.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.cache import modes
from cellspark.operators.union import union_all
from cellspark.sinks.export import by_folder
from cellspark.work import delete_owned, fresh_dir, list_children, read_state, write_state


class ParquetCache:
    """key -> Parquet dataset, optionally partitioned by one column ('' = none)."""

    def __init__(self, spark: SparkSession, root: str | None = None, partition_key: str = ""):
        self.spark = spark
        self.root = (root or fresh_dir(spark, "parquet-cache")).rstrip("/")
        self.partition_key = partition_key

    def key_path(self, key: str) -> str:
        return f"{self.root}/key-{quote(key, safe='')}"

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        if self.partition_key:
            w = by_folder(df, [self.partition_key]).write.mode(mode).partitionBy(self.partition_key)
        else:
            w = df.write.mode(mode)
        w.parquet(path)
        self.spark.catalog.refreshByPath(path)

    def _current(self, key: str) -> tuple[str, T.StructType] | None:
        """Path and schema of the key's current snapshot, as the key's folder names it."""
        text = read_state(self.spark, self.key_path(key))[1]
        if text is None:
            return None
        state = json.loads(text)
        return f"{self.key_path(key)}/{state['snapshot']}", T.StructType.fromJson(state["schema"])

    def _switch(self, key: str, snapshot: str, schema: T.StructType) -> None:
        number = read_state(self.spark, self.key_path(key))[0]
        write_state(self.spark, self.key_path(key), number, json.dumps({"snapshot": snapshot, "schema": schema.jsonValue()}))

    def exists(self, key: str) -> bool:
        return self._current(key) is not None

    def append(self, key: str, dfs: list[DataFrame]) -> None:
        """Append the union of `dfs` to the key's dataset (created when absent)."""
        data, current = union_all(dfs), self._current(key)
        if current is None:
            self.overwrite(key, [data])
        else:
            self._write(data, current[0], "append")

    def overwrite(self, key: str, dfs: list[DataFrame]) -> None:
        """Replace the key's dataset: write a new snapshot, switch to it, delete the old one."""
        data, old = union_all(dfs), self._current(key)
        new = f"snap-{uuid.uuid4().hex}"
        self._write(data, f"{self.key_path(key)}/{new}", "overwrite")
        self._switch(key, new, data.schema)
        if old is not None:
            delete_owned(self.spark, old[0])

    def drop(self, key: str) -> None:
        """Delete the key's folder (only the path this cache owns)."""
        if not self.exists(key):
            raise KeyError(key)
        delete_owned(self.spark, self.key_path(key))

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
            self.overwrite(key, dfs)
        return True

    def get(self, key: str) -> DataFrame | None:
        """A fresh read of the key's current snapshot, or None when absent."""
        current = self._current(key)
        return None if current is None else self.spark.read.schema(current[1]).parquet(current[0])

    def get_all(self) -> dict[str, DataFrame]:
        keys = [unquote(name.removeprefix("key-")) for name in list_children(self.spark, self.root)]
        return {k: self.get(k) for k in keys if self.exists(k)}

    def load(
        self,
        key: str,
        partition_key: str = "",
        start=None,
        end=None,
        data_key: str = "classifier",
        values: list | None = None,
    ) -> DataFrame:
        """Pruned read: partition column in [start, end] (both inclusive, not null) and data column IN values.

        An empty partition_key skips the range and an empty value list skips the IN filter. The range
        on the partition column prunes folders (PartitionFilters) and the IN list is pushed into the
        Parquet scan (PushedFilters).
        """
        df = self.get(key)
        if df is None:
            raise KeyError(key)
        return pruned_read(df, partition_key, start, end, data_key, values)


def pruned_read(df: DataFrame, partition_key: str = "", start=None, end=None, data_key: str = "classifier", values=None) -> DataFrame:
    """Filter a stored dataset by an inclusive range on `partition_key` and an IN list on `data_key`."""
    if partition_key:
        c = F.col(partition_key)
        df = df.where(c.isNotNull() & (c >= F.lit(start)) & (c <= F.lit(end)))
    if values:
        df = df.where(F.col(data_key).isin(list(values)))
    return df
