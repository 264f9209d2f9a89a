"""Question rounds between buckets of documents and parts of a key space.

Finding text that several documents share needs every document to compare notes with every other
one. Documents are dealt into buckets by id. A bucket asks each part of the key space about the
keys it holds there (one packed row per part), the part answers each bucket, and the bucket goes on
with its texts and the answers. Keys are merged inside a bucket before they are sent, so a passage
that a large share of all documents holds reaches a part once per bucket and not once per document.
All exchanges are ordinary Spark shuffles; a lost executor costs a recomputation, never the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAST = np.iinfo(np.int64).max
SLICE_BYTES = 1 << 18

Arrays = dict[str, np.ndarray]


def parts_of(spark: SparkSession) -> int:
    """Buckets and parts to use: as many as the session's shuffle partitions, which follow the data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def in_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows as (bucket, doc, row, text): id with nulls last, all other columns, text as bytes (null: empty)."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc"),
        F.struct(*rest).alias("row"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def blob(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column in one array, and the offsets of its values."""
    one = column.combine_chunks()
    one = pa.concat_arrays(one.chunks) if isinstance(one, pa.ChunkedArray) else one
    if not len(one):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(one.buffers()[1], np.int32)[one.offset : one.offset + len(one) + 1].astype(np.int64)
    data = one.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of under 2**16 whole documents with about `most` bytes; a longer document is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1), i + 65535)
        yield i, j
        i = j


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start+1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def part_of(mixed: np.ndarray, parts: int) -> np.ndarray:
    """Part of the key space of each mixed key, from its upper half."""
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def by_part(part: np.ndarray, parts: int, arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
    """The arrays' rows of every part that has any, in their order."""
    order = np.argsort(part.astype(np.uint16) if parts <= 65536 else part, kind="stable")
    at = np.searchsorted(part[order], np.arange(parts + 1))
    arrays = {k: v[order] for k, v in arrays.items()}
    for p in np.flatnonzero(np.diff(at)):
        yield int(p), {k: v[at[p] : at[p + 1]] for k, v in arrays.items()}


def message_schema(names: list[str]) -> str:
    return "bucket int, part int, " + ", ".join(f"{n} binary" for n in names)


def messages(rows: list[tuple[int, int, Arrays]], names: list[str]) -> pa.Table:
    """One row per (bucket, part) with its arrays as bytes."""
    fields = [("bucket", pa.int32()), ("part", pa.int32()), *((n, pa.binary()) for n in names)]
    columns = [[r[0] for r in rows], [r[1] for r in rows], *([r[2][n].tobytes() for r in rows] for n in names)]
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def unpack(table: pa.Table, types: dict[str, type]) -> list[tuple[int, int, Arrays]]:
    """What `messages` packed."""
    columns = [table.column(n).to_pylist() for n in ("bucket", "part", *types)]
    kinds = list(types.items())
    return [(b, p, {n: np.frombuffer(x, t) for (n, t), x in zip(kinds, data, strict=True)}) for b, p, *data in zip(*columns, strict=True)]


def joined(rows: list[tuple[int, int, Arrays]], name: str, kind: type) -> np.ndarray:
    return np.concatenate([r[2][name] for r in rows]) if rows else np.zeros(0, kind)


def two_rounds(
    texts: DataFrame,
    ask: Callable[[pa.Table], pa.Table],
    answer: Callable[[pa.Table], pa.Table],
    ask_again: Callable[[pa.Table, pa.Table], pa.Table],
    answer_again: Callable[[pa.Table], pa.Table],
    finish: Callable[[pa.Table, pa.Table], pa.Table],
    names: tuple[list[str], list[str], list[str], list[str]],
    result: str,
) -> DataFrame:
    """Texts in buckets ask, learn which keys matter, ask about those in detail, and give the result.

    `names` are the packed columns of the four kinds of messages. The texts are shuffled once: the
    three steps that read them have the same exchange, which Spark reuses.
    """
    first = texts.groupBy("bucket").applyInArrow(ask, message_schema(names[0]))
    told = first.groupBy("part").applyInArrow(answer, message_schema(names[1]))
    second = texts.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(ask_again, message_schema(names[2]))
    told_again = second.groupBy("part").applyInArrow(answer_again, message_schema(names[3]))
    return texts.groupBy("bucket").cogroup(told_again.groupBy("bucket")).applyInArrow(finish, result)
