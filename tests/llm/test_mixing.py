"""Copies follow the Poisson distribution of each source's rate, and nothing else changes."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cellspark.llm import mixing


def _docs(spark, n=6000):
    return spark.range(n).select(
        F.col("id").alias("doc_id"),
        F.lit("ten chars.").alias("text"),
        F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 6 == 0, "small").alias("source"),
        F.lit(5).alias("place"),
    )


def test_shares_and_distribution(spark):
    docs = _docs(spark)
    weights = {"large": 0.2, "small": 0.5, None: 0.3}
    got = mixing.mix_sources(docs, weights)
    assert got.columns == [*docs.columns, "copy_number"]
    rows = got.collect()
    share = Counter(r.source for r in rows)
    for source, w in weights.items():
        assert abs(share[source] / 6000 - w) < 0.04
    copies = Counter(r.doc_id for r in rows if r.source == "small")
    counts = Counter(copies[i] for i in range(0, 6000, 6))
    for n in range(6):  # mean 3
        assert abs(counts[n] / 1000 - math.exp(-3) * 3**n / math.factorial(n)) < 0.05
    assert all(r.text == "ten chars." and r.place == 5 for r in rows)
    assert sorted(r.copy_number for r in rows if r.doc_id == rows[0].doc_id) == list(range(1, Counter(r.doc_id for r in rows)[rows[0].doc_id] + 1))
    assert [r.doc_id for r in rows[:50]] != sorted(r.doc_id for r in rows[:50])
    assert sorted(map(tuple, mixing.mix_sources(docs, weights).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_salted_join_gives_the_same_rows(spark, monkeypatch):
    docs = _docs(spark, 600)
    want = sorted(map(str, mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == want


def test_odd_rows(spark):
    rows = [(None, None, None), (None, None, None), (1, "", "a"), (1, "x" * 5000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs).collect()
    assert all((r.doc_id, r.text, r.source) in rows for r in out)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, {}).count() == 0
