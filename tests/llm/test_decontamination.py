"""Benchmark passages found in documents against a search for every window."""

from __future__ import annotations

import random
import re

from cellspark.llm.decontamination import find_benchmarks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, length):
    windows = []
    for item, text in items:
        w = words(text)
        windows += [(item, w[i : i + length]) for i in range(max(1, len(w) - length + 1)) if w]
    out = []
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for item, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
        out.append((str(doc), len(w), len(hit), sorted(found)))
    return sorted(out)


def tables():
    """Invented questions and documents; some documents quote questions with other marks and letter case."""
    rng = random.Random(9)
    vocabulary = ["Alpha", "beta", "é", "ça", "42", "x", "日本", "don't", "Éa"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 14)))) for i in range(4, 40)]
    items += [(1, None), (2, ""), (3, "?!"), (None, "no id for these five"), items[0], (10, "another text of one id")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(60)]
    for i in range(0, 60, 3):
        quoted = (rng.choice(items)[1] or "").upper().replace(" ", rng.choice([" ", ", ", "\n--"]))
        docs.append((100 + i, f"before it {quoted}. and after"))
    return docs + [(None, None), (900, ""), (901, "?"), docs[0]], items


def test_hits_equal_a_search_for_every_window(spark):
    docs, items = tables()
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for length, most in ((5, 1_000_000), (3, 60)):
        got = find_benchmarks(d, b, length, most).collect()
        assert sorted((str(r.row.doc_id), r.n_words, sum(h.n_words for h in r.hits), r["items"]) for r in got) == expected(docs, items, length)


def test_hits_lie_in_the_original_text(spark):
    text = "Só — Some Question, with MANY\n\twords! Then more."
    d = spark.createDataFrame([(1, text)], "doc_id long, text string")
    b = spark.createDataFrame([("q", "some question with many words")], "item_id string, text string")
    (hit,) = find_benchmarks(d, b).first()["hits"]
    assert text.encode()[hit.start : hit.end].decode() == "Some Question, with MANY\n\twords"


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits, r["items"]) for r in find_benchmarks(d, b).collect()] == [(2, [], [])]
    assert find_benchmarks(d.limit(0), d.toDF("item_id", "text")).collect() == []
