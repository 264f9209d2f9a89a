"""Packing of tokenised documents into training sequences, by best-fit decreasing.

Token ids come from a given tokenizer; a token that ends the document follows them. Documents longer
than a sequence are cut into whole sequences and a rest. Pieces go into sequences by size, largest
first, each into the open sequence with the least room that still holds it. A segment tree over the
possible amounts of room finds that sequence in a number of steps that grows with the tree's depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.llm.bpe import encoder
from cellspark.llm.rounds import ragged

#: Tokens that one task packs; enough that its last, partly filled sequences do not count.
GROUP_TOKENS = 20_000_000
SLICE_CHARS = 8 << 20


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one text after the other, and the number of ids of each text.

    The tokenizer must treat white space as a border and give it no ids. Each distinct word is then
    encoded once.
    """
    lists = pc.ascii_split_whitespace(texts)
    counts = np.diff(np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1])
    coded = lists.flatten().dictionary_encode()
    every, start, size = encoder(path).encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    word = coded.indices.to_numpy()
    out = every[ragged(start[word], size[word])]
    total = np.concatenate([[0], np.cumsum(size[word])])
    return out, np.diff(total[np.concatenate([[0], np.cumsum(counts)])])


def pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most `length` tokens.

    `docs` has doc_id, text and any other columns, which are left out. Result: doc_id, piece (from 0), start (ids
    of the document before the piece), length and ids (little-endian unsigned 32-bit numbers).
    `tokenizer` is a tokenizer file that every task can read. A null or empty text has only the end
    token. Repeated rows are packed as often as they occur; a null doc_id stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(chars, (chars[at - 1] if at else 0) + SLICE_CHARS, "right")))
                yield _cut(batch.slice(at, to - at))
                at = to

    def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, count = token_ids(pc.fill_null(batch.column("text"), ""), tokenizer)
        whole = np.full(len(ids) + len(count), end_id, np.dtype("<u4"))
        ends = np.cumsum(count + 1)
        place = np.ones(len(whole), bool)
        place[ends - 1] = False
        whole[place] = ids
        parts = -(-(count + 1) // length)
        doc = np.repeat(np.arange(len(count)), parts)
        piece = ragged(np.zeros(len(count), np.int64), parts)
        size = np.minimum(length, (count + 1)[doc] - piece * length)
        offsets = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])
        columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(size), data]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


class OpenSequences:
    """Open sequences by room left, with a segment tree that finds the tightest one that fits."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.open: list[list[int]] = [[] for _ in range(room + 1)]
        self.used = [False] * (2 * self.leaves)

    def _mark(self, room: int, value: bool) -> None:
        i = room + self.leaves
        self.used[i] = value
        while i > 1:
            i >>= 1
            value = self.used[2 * i] or self.used[2 * i + 1]
            if self.used[i] == value:
                return
            self.used[i] = value

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._mark(room, True)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least `size`; None if there is none."""
        i = size + self.leaves
        if not self.used[i]:
            while i > 1 and (i & 1 or not self.used[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.used[2 * i] else 2 * i + 1
        room = i - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return sequence, room


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, packed largest first."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, n = OpenSequences(room), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found, n = (n, room), n + 1
        sequence[i], offset[i] = found[0], room - found[1]
        if found[1] > size:
            tree.add(found[0], found[1] - size)
    return sequence, offset


def pack(parts: DataFrame, length: int = 2048, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Rows with a sequence_id and an offset in that sequence, for rows with a `length` column.

    Rows are dealt at random into groups of about `group_tokens` tokens, each packed by one task, so
    that a group leaves few sequences partly filled and its size does not follow the input's. Lengths
    lie between 1 and `length`. Columns named sequence_id and offset are replaced.
    """
    parts = parts.drop("sequence_id", "offset")
    tokens = parts.agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-tokens // group_tokens))

    def pack_group(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), length)
        group = table.column("packing_group")[0].as_py()
        table = table.drop_columns(["packing_group"])
        return table.append_column("sequence_id", pa.array(sequence * groups + group)).append_column("offset", pa.array(offset))

    schema = T.StructType([*parts.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    group = F.pmod(F.xxhash64(*(c for c in parts.columns)), F.lit(groups))
    return parts.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(pack_group, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The checksums stand for the ids, so that packing moves small rows; `pieces` has the ids themselves.
    """
    cut = pieces(docs, tokenizer, length, end_id)
    small = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(small.checkpoint(), length)
