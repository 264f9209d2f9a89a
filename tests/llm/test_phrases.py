"""Phrases and their scores against counts of every window, one length after the other."""

from __future__ import annotations

import random
import re
from collections import Counter

from cellspark.llm import phrases
from cellspark.llm.phrases import collocations


def expected(rows, longest, least, most):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            w = re.findall(r"[^ \t]+", piece)
            total[lang] += len(w)
            counts.update((lang, *w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, b in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and 100 * b >= 50 * found[(p[0], *p[i:j])]}
    out = []
    for p, a in found.items():
        cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        if p not in covered:
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    out.sort()
    rank, rows = Counter(), []
    for lang, score, a, phrase, left, right in out:
        rank[lang] += 1
        if rank[lang] <= most:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


def sentences(seed: int, n: int):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "of", "the", "é", "Éa", "ÉA", "x y", "rare%d", "\x1f", "a-b", "of the", "new york city"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\r", "!"]
    rows = [(rng.choice(["en", "fr", None, "a\nb"]), "".join(rng.choice(words).replace("%d", str(rng.randrange(99))) + rng.choice(gaps) for _ in range(rng.randrange(40)))) for _ in range(n)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("empty", "")]


def test_collocations_equal_counts_of_all_windows(spark):
    rows = sentences(1, 400)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for longest in (2, 3, 4):
        assert sorted(map(tuple, collocations(docs, longest, 5, 40).collect())) == expected(rows, longest, 5, 40)


def test_small_slices_and_no_spread_give_the_same(spark, monkeypatch):
    rows = sentences(2, 150)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    monkeypatch.setattr(phrases, "HOT_SHARE", 2.0)
    assert sorted(map(tuple, collocations(docs, 3, 5).collect())) == expected(rows, 3, 5, 2000)


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts as large as those of a very large corpus, given in place of counted ones."""
    n = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", n), ("en", "a", n + 1), ("en", "b", n + 7), ("en", None, 3 * n)], "lang string, phrase string, a long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert collocations(counts).first()["score"] == 1_000_000 * n * n // ((n + 1) * (n + 7))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
