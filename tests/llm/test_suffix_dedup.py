"""Removed byte strings equal those that a scan of every string finds."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from cellspark.llm.suffix_dedup import SORT_BYTES, remove_repeats, string_buckets, without_repeats

NO_ID = 2**63 - 1


def _brute(rows, n=50):
    first: dict[bytes, int] = {}
    for d, t in rows:
        b = (t or "").encode()
        for i in range(len(b) - n + 1):
            first[b[i : i + n]] = min(first.get(b[i : i + n], NO_ID), NO_ID if d is None else d)
    out = []
    for d, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if first[b[i : i + n]] < (NO_ID if d is None else d):
                gone[i : i + n] = b"\1" * n
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out.append((d, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def _order(r):
    return r[0] is None, r[0] or 0, r[1:]


def test_equals_brute_force(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcé ") for _ in range(rng.randint(30, 200))) for _ in range(12)]

    def text():
        return "".join(
            rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.5 else "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 90)))
            for _ in range(rng.randint(0, 6))
        )

    rows = [(rng.randint(0, 60), text()) for _ in range(120)]  # ids repeat
    rows += [(None, passages[0] + passages[1]), (7, None), (None, passages[0] + passages[1]), (8, "x" * 3000), (3, "x" * 700), (99, "x" * 49)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([(r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=_order) == sorted(_brute(rows), key=_order)


def test_buckets_are_equal_strings():
    rng = random.Random(1)
    for _ in range(50):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(60, 300))) * 2
        pointer = string_buckets(np.frombuffer(text, np.uint8), 50)
        of = {}
        for i in range(len(text) - 49):
            of.setdefault(text[i : i + 50], set()).add(int(pointer[i]))
        assert all(len(v) == 1 for v in of.values())
        assert len(set.union(*of.values())) == len(of)


def test_columns_stay_and_empty_table(spark):
    same = "é" * 40
    rows = [(1, same, "a", 40, 5), (2, "b" + same, None, 41, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_chars long, n_bytes int")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert without_repeats(docs).columns == docs.columns
    assert got[1].text == same and got[1].kept == "a"
    assert got[2].text == "b" and got[2].n_chars == 1 and got[2].n_bytes == 6
    assert without_repeats(docs.limit(0)).count() == 0


def test_text_sorted_at_once_takes_little_memory():
    data = np.random.default_rng(1).integers(97, 123, SORT_BYTES).astype(np.uint8)
    tracemalloc.start()
    string_buckets(data, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
