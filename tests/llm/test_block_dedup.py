"""Removed word windows equal those that a look at every window finds."""

from __future__ import annotations

import random
import re

import pytest

from cellspark.llm.block_dedup import remove_passages

NO_ID = 2**63 - 1


def _brute(rows, n):
    first: dict[tuple, int] = {}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    for (d, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - n + 1):
            k = tuple(w[i : i + n])
            first[k] = min(first.get(k, NO_ID), NO_ID if d is None else d)
    out = []
    for (d, _), w in zip(rows, words, strict=True):
        gone = [False] * len(w)
        for i in range(len(w) - n + 1):
            if first[tuple(w[i : i + n])] < (NO_ID if d is None else d):
                gone[i : i + n] = [True] * n
        out.append((d, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return out


def _order(r):
    return r[0] is None, r[0] or 0, r[1:]


@pytest.mark.parametrize("n", [50, 7])
def test_equals_brute_force(spark, n):
    rng = random.Random(n)
    vocabulary = ["a", "B", "b", "é", "the", "x.", " ", "\x00"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(n // 2, 4 * n))] for _ in range(8)]

    def text():
        w = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            w += p[rng.randint(0, n // 2) :] if rng.random() < 0.6 else [str(rng.random()) for _ in range(rng.randint(1, n))]
        return rng.choice(["", " ", "\n"]) + "".join(x + rng.choice([" ", "\t", "\r\n", "  "]) for x in w) + rng.choice(["", "end"])

    rows = [(rng.randint(0, 50), text()) for _ in range(100)]  # ids repeat
    rows += [(None, " ".join(passages[0] * 2)), (3, None), (4, ""), (5, "x " * 2000), (60, "x " * 500)]
    got = remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), n).collect()
    assert sorted([(r.row.doc_id, r.n_words, r.n_removed, r.kept) for r in got], key=_order) == sorted(_brute(rows, n), key=_order)


def test_empty_table(spark):
    assert remove_passages(spark.createDataFrame([], "doc_id long, text string, kept int")).count() == 0
