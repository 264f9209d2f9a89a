"""Benchmark texts that training documents hold, found by one Aho-Corasick automaton.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case. A benchmark item
is cut into windows of consecutive words; an item with fewer words is one window. The automaton holds the windows of
all items as sequences of word numbers, so one pass over a document's words finds every occurrence of every window.
Words found are mapped back to places in the original text.

Benchmarks are small and do not grow with the corpus. The automaton is bounded all the same: items beyond `most_words` words
go to another automaton and another pass over the documents, which adds to what the passes before have found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that make up words, in lower case; all others become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
#: Words of the items that one automaton holds, some 500 bytes each.
MOST_WORDS = 1_000_000
FOUND = "n_words long, hits array<struct<start: long, end: long, n_words: long>>, items array<string>"


class Windows:
    """The windows of some items, and an automaton over the numbers of their words."""

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        places: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(LETTERS).split())
            for at in range(max(len(ids) - length, 0) + 1 if ids else 0):
                places.setdefault(ids[at : at + length], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, owners in places.items():
            self.automaton.add_word(window, (len(window), owners))
        self.empty = not places
        if places:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words) + 1, np.int32), set()
        ids = tuple(self.numbers.get(w, 0) for w in words)
        if not self.empty and any(ids):
            for last, (size, owners) in self.automaton.iter(ids):
                hit[last + 1 - size] += 1
                hit[last + 1] -= 1
                items |= owners
        return np.cumsum(hit[:-1]) > 0, items


def _scan(items: list[tuple[str, bytes]], length: int):
    """Add the hits of some items to the documents' columns n_words, hits and items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items, length)
        for batch in batches:
            found = []
            for text, hits, owners in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items")), strict=True):
                words = (text or b"").translate(LETTERS)
                hit, new = windows.find(words.split())
                n = len(hit)
                if new or hits:
                    spans = np.array([m.span() for m in WORD.finditer(words)])
                    for h in hits:
                        hit |= (spans[:, 0] >= h["start"]) & (spans[:, 1] <= h["end"])
                    edge = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
                    hits = [{"start": int(spans[i, 0]), "end": int(spans[j - 1, 1]), "n_words": int(j - i)} for i, j in edge]
                found.append((n, hits, sorted(new.union(owners))))
            columns = [pa.array(c, batch.schema.field(k).type) for k, c in zip(("n_words", "hits", "items"), zip(*found, strict=True), strict=True)] if found else []
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *columns], names=["row", "text", "n_words", "hits", "items"])

    return scan


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, length: int = 10, most_words: int = MOST_WORDS) -> DataFrame:
    """What of each document is also in `benchmark` (item_id, text), in windows of `length` words.

    Returns per row of `docs`: row (its columns but for text), n_words, hits (maximal runs of found words, as byte places
    start and end of the UTF-8 text and their n_words) and items (distinct ids of the items found, as text, sorted).
    A null text has no words, and neither has one of marks only; such items are found nowhere. Repeated items count once, an
    item without an id counts as ''. Repeated documents each get their row; an empty table gives an empty one.
    """
    texts = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), texts.alias("text"))
    none = F.from_json(F.lit("{}"), FOUND)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), texts.alias("text"))
    rows = rows.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.coalesce(none["hits"], F.array()).alias("hits"), F.coalesce(none["items"], F.array()).alias("items"))
    held: list[tuple[str, bytes]] = []
    size = 0
    passes = 0
    for item, text in items.distinct().toLocalIterator():
        held.append((item, bytes(text)))
        size += text.translate(LETTERS).count(b" ") + 1
        if size >= most_words:
            rows = rows.mapInArrow(_scan(held, length), rows.schema).checkpoint()
            held, size, passes = [], 0, passes + 1
    if held or not passes:
        rows = rows.mapInArrow(_scan(held, length), rows.schema)
    return rows.drop("text")
