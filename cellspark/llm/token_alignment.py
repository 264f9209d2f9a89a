"""Tokens of two tokenizers over the same text, matched by the bytes that they cover.

Both token sequences cover the same bytes. Tokens that share a byte belong to one group, so groups end where tokens
of both sides do. To find them, every token points to its farthest-right overlapping token; pointers are replaced by the pointers'
pointers until none moves, and each token then points to the last token of its group.

Neither vocabulary has a token that goes on over a space after anything but white space. So texts are cut there, and every distinct
piece of a slice of texts is encoded and grouped once. Corpus-wide counts of linked tokens are asked for by slice, not by document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.bpe import byte_letters
from cellspark.llm.rounds import ragged

#: A space after a character that is none begins a piece.
PIECE = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Bytes of text that are encoded at once.
SLICE_BYTES = 8 << 20
#: Pieces given to the tokenizers at a time.
ENCODED = 8192
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])


class Tokenizers:
    """A byte-level vocabulary (`tokenizers` file) and one of pieces (`sentencepiece` file), and the bytes of their tokens."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second)
        byte_of = {c: b for b, c in byte_letters().items()}
        self.bytes_a = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token)
        self.bytes_b = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            byte = BYTE_PIECE.fullmatch(piece)
            self.bytes_b.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.size_a, self.size_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        # what is written for a token that is followed by another one of its side, and for a side's last one
        self.written = [f"{i}{end}" for last in "|;" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for end in (",", last)]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, which begin with a space, and their numbers by piece, for both sides; none where the tokens' bytes are not the piece's."""
        ids, sizes = ([], []), ([], [])
        space = [self.second.piece_to_id("▁")]  # which a text ends with; alone it would have no token
        for at in range(0, len(pieces), ENCODED):
            some = pieces[at : at + ENCODED]
            a = [e.ids for e in self.first.encode_batch_fast(some, add_special_tokens=False)]
            b = [found or space for found in self.second.encode([p[1:] for p in some], num_threads=1)]
            for k, piece in enumerate(some):
                text = piece.encode()
                if b"".join([self.bytes_a[i] for i in a[k]]) != text or b"".join([self.bytes_b[i] for i in b[k]]) != text:
                    a[k] = b[k] = []
            for side, found in enumerate((a, b)):
                ids[side].append(np.fromiter((i for x in found for i in x), np.int32))
                sizes[side].append(np.fromiter(map(len, found), np.int64, len(found)))
        empty = np.zeros(0, np.int64)
        (ids_a, ids_b), (n_a, n_b) = ([np.concatenate([empty, *x]) for x in both] for both in (ids, sizes))
        return ids_a, ids_b, n_a, n_b


@lru_cache(maxsize=2)
def tokenizers(first: str, second: str) -> Tokenizers:
    return Tokenizers(first, second)


def last_tokens(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For tokens that end at these bytes, those of A before those of B, the number of the last token of their group."""
    n = len(end_a)
    right = np.concatenate([n + np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)])
    own = np.arange(n, n + len(end_b))
    right[n:] = np.where(end_a[right[n:]] > end_b, right[n:], own)
    while True:
        after = right[right]
        if np.array_equal(after, right):
            return right
        right = after


class Aligned:
    """Groups and links of distinct pieces: numbers of each piece, its groups as text, and its links."""

    def __init__(self, both: Tokenizers, pieces: list[str]):
        ids_a, ids_b, self.n_a, self.n_b = both.encode(pieces)
        self.valid = self.n_a > 0
        n = len(pieces)
        self.n_groups, self.n_links, self.text = np.zeros(n, np.int64), np.zeros(n, np.int64), [""] * n
        self.pairs, self.pair, self.times, self.first = (np.zeros(0, np.int64),) * 3 + (np.zeros(n + 1, np.int64),)
        if not len(ids_a):
            return
        last = last_tokens(np.cumsum(both.size_a[ids_a]), np.cumsum(both.size_b[ids_b]))
        _, group = np.unique(last, return_inverse=True)
        group_a, group_b = group[: len(ids_a)], group[len(ids_a) :]
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        piece = np.zeros(len(in_a), np.int64)
        piece[group_a] = np.repeat(np.arange(n), self.n_a)
        self.n_groups = np.bincount(piece, minlength=n)
        self.n_links = np.bincount(piece, in_a * in_b, n).astype(np.int64)
        self._write(both, ids_a, ids_b, group, piece)
        self._link(ids_a, ids_b, group_a, group_b, piece)

    def _write(self, both: Tokenizers, ids_a: np.ndarray, ids_b: np.ndarray, group: np.ndarray, piece: np.ndarray) -> None:
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.argsort(group * 2 + side, kind="stable")
        place = (group * 2 + side)[order]
        closes = np.append(place[1:] != place[:-1], True)
        code = np.concatenate([ids_a, ids_b])[order] * 2 + closes + side[order] * (len(both.written) // 2)
        shown = [both.written[c] for c in code.tolist()]
        whole = "".join(shown)
        ends = np.cumsum(np.fromiter(map(len, shown), np.int64, len(shown)))
        of = piece[group[order]]
        to = np.flatnonzero(np.append(of[1:] != of[:-1], True))
        at = 0
        for p, end in zip(of[to].tolist(), ends[to].tolist(), strict=True):
            self.text[p] = whole[at:end]
            at = end

    def _link(self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, piece: np.ndarray) -> None:
        # repeated tokens of a group count once, with the number of times that they occur
        key_a, times_a = np.unique(group_a << 20 | ids_a, return_counts=True)
        key_b, times_b = np.unique(group_b << 20 | ids_b, return_counts=True)
        first_b = np.searchsorted(key_b >> 20, np.arange(len(piece) + 1))
        size = np.diff(first_b)[key_a >> 20]
        right = ragged(first_b[key_a >> 20], size)
        pair = np.repeat(key_a & 0xFFFFF, size) << 20 | key_b[right] & 0xFFFFF
        self.times = np.repeat(times_a, size) * times_b[right]
        self.pairs, self.pair = np.unique(pair, return_inverse=True)
        self.first = np.searchsorted(piece[np.repeat(key_a >> 20, size)], np.arange(len(self.n_a) + 1))


class _Slice:
    """Documents as numbers of their distinct pieces."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.ids: list[int | None] = []
        self.pieces: list[np.ndarray] = []
        self.size = 0

    def add(self, doc: int | None, text: bytes | None) -> None:
        whole = (text or b"").decode("utf-8", "replace")
        same = len(whole) > 0 and whole.encode() == text
        found = PIECE.findall(" " + whole) if same else []
        known = self.known
        self.ids.append(doc)
        self.pieces.append(np.fromiter([known.setdefault(p, len(known)) for p in found], np.int32, len(found)))
        self.size += len(text or b"")

    def aligned(self, both: Tokenizers) -> tuple[Aligned, np.ndarray, np.ndarray]:
        """The distinct pieces, and the documents' pieces with the place of each document's first; none if a piece is invalid."""
        done = Aligned(both, list(self.known))
        kept = [p if done.valid[p].all() else p[:0] for p in self.pieces]
        return done, np.concatenate([np.zeros(0, np.int32), *kept]), np.concatenate([[0], np.cumsum([len(p) for p in kept])]).astype(np.int64)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _packed(array: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(array).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _slice_row(part: _Slice, both: Tokenizers) -> pa.RecordBatch:
    done, pieces, first = part.aligned(both)
    texts = [";".join([done.text[p][:-1] for p in pieces[i:j].tolist()]) for i, j in zip(first[:-1], first[1:], strict=True)]
    digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
    numbers = [_sums(x[pieces], first) for x in (done.n_a, done.n_b, done.n_groups, done.n_links)]
    docs = pa.record_batch([pa.array(part.ids, pa.int64()), *map(pa.array, numbers), pa.array(digests, pa.string())], schema=DOCUMENT)
    # distinct pieces of each document, with the number of times they occur
    uses, times = np.unique(np.repeat(np.arange(len(first) - 1), np.diff(first)) << 32 | pieces, return_counts=True)
    size = np.diff(done.first)[uses & 0xFFFFFFFF]
    at = ragged(done.first[uses & 0xFFFFFFFF], size)
    held, place = np.unique(np.repeat(uses >> 32, size) << 32 | done.pair[at], return_inverse=True)
    links = np.bincount(place, np.repeat(times, size) * done.times[at], len(held)).astype(np.int64)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, DOCUMENT, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(docs)
    per_doc = np.bincount(held >> 32, minlength=len(docs))
    row = {"docs": sink.getvalue().to_pybytes(), "n": len(held), "sizes": _packed(per_doc), "held": _packed((held & 0xFFFFFFFF).astype(np.uint32)), "links": _packed(links)}
    in_docs = np.bincount(held & 0xFFFFFFFF, minlength=len(done.pairs))
    arrays = [pa.array([row["docs"]], pa.binary()), pa.array([row["n"]], pa.int64()), *(pa.array([row[k]], pa.binary()) for k in ("sizes", "held", "links"))]
    lists = [pa.array([x], pa.list_(pa.int64())) for x in (done.pairs, in_docs)]
    return pa.RecordBatch.from_arrays([*arrays, *lists], names=["docs", "n", "sizes", "held", "links", "pairs", "n_docs"])


SLICES = "docs binary, n long, sizes binary, held binary, links binary, pairs array<long>, n_docs array<long>"


def _in_slices(first: str, second: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _Slice()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                part.add(doc, text)
                if part.size >= SLICE_BYTES:
                    yield _slice_row(part, tokenizers(first, second))
                    part = _Slice()
        if part.ids:
            yield _slice_row(part, tokenizers(first, second))

    return align


def _finish(slices: pa.Table, counts: pa.Table) -> pa.Table:
    row = slices.to_pylist()[0]
    docs = pa.ipc.open_stream(row["docs"]).read_all()
    pairs, count, best = (counts.column(c).to_numpy() for c in ("pair", "count", "best"))
    order = np.argsort(pairs)  # the slice's pairs are in ascending order too
    held, links = _unpacked(row["held"], row["n"], np.uint32), _unpacked(row["links"], row["n"], np.int64)
    first = np.concatenate([[0], np.cumsum(_unpacked(row["sizes"], len(docs), np.int64))])
    found = count[order][held] if len(held) else links
    top = best[order][held] if len(held) else links
    return docs.append_column("n_best", pa.array(_sums(links * top, first))).append_column("count_sum", pa.array(_sums(links * found, first)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _pair_counts(slices: DataFrame) -> DataFrame:
    """In how many documents tokens `pair` (id of A times 2**20, plus id of B) are linked, and whether that is most for A's."""
    counts = slices.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy("p.pairs").agg(F.sum("p.n_docs").alias("count")).toDF("pair", "count")
    most = counts.groupBy(F.expr("pair div 1048576").alias("a")).agg(F.max("count").alias("most"))
    return counts.withColumn("a", F.expr("pair div 1048576")).join(most, "a").select("a", "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))


def linked_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Token pairs (a, b) of two tokenizer files with the number of documents that link them, and whether b is a's most frequent partner."""
    counts = _pair_counts(_texts(docs).mapInArrow(_in_slices(first, second), SLICES).select("pairs", "n_docs").checkpoint())
    return counts.select("a", F.expr("pair % 1048576").alias("b"), F.col("count").alias("n_docs"), (F.col("best") == 1).alias("best")).where("n_docs > 0")


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Groups and links between the tokens of every document under two tokenizers.

    `first` is a byte-level `tokenizers` file, which encodes a space and the text, `second` a `sentencepiece` file, which adds that
    space itself. Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens in one group), groups_sha256 (digest of the groups
    as `a,a|b;a|b,b`), n_best (links whose pair is linked in as many documents as any pair of its first token) and
    count_sum (over links, the documents that link their pair). A text that is null, empty, not valid UTF-8 or not what its tokens spell
    has zeros and an empty digest. Every row counts as a document, repeated ones and those without an id too.
    """
    slices = _texts(docs).mapInArrow(_in_slices(first, second), SLICES).checkpoint().withColumn("slice", F.monotonically_increasing_id())
    asked = slices.select("slice", F.explode("pairs").alias("pair"))
    told = asked.join(_pair_counts(slices), "pair").select(F.col("slice").alias("asker"), "pair", "count", "best")
    rest = slices.select("slice", "docs", "n", "sizes", "held", "links")
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rest.groupBy("slice").cogroup(told.groupBy("asker")).applyInArrow(_finish, out)
