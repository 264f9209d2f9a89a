"""Matched tokens of two vocabularies against whole texts encoded one by one."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellspark.llm.token_alignment import Tokenizers, align_tokens, last_tokens, linked_tokens

# Invented texts with marks, runs of white space, other scripts and characters that a vocabulary spells in another way.
ODD = [None, "", " ", "  ", "a ", " a", "a  b   c", "\n", "a\n b\t\tc \r\n d", "▁a", "x ▁ y", "日本語のテキスト 日本語", "é é ﬁ ①", "<|endoftext|> </s>", "a b　c ", "\x1c a", "aaaa" * 300, "haha" * 200 + "h", "😀😀 👍🏽", "don't they'll 1234567 3.14"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(both: Tokenizers, text: str | None):
    """Groups of a whole text, cut wherever both sides have a token end."""
    if not text:
        return []
    a = both.first.encode(" " + text, add_special_tokens=False).ids
    b = both.second.encode(text)
    if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((both.bytes_a, a), (both.bytes_b, b))):
        return []
    ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((both.bytes_a, a), (both.bytes_b, b))]
    out, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(cut) + 1 for e in ends]
        out.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return out


def expected(both: Tokenizers, texts: list[str | None]):
    groups = [groups_of(both, t) for t in texts]
    held = Counter()
    for doc in groups:
        held.update({(x, y) for a, b in doc for x in a for y in b})
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    rows = []
    for i, doc in enumerate(groups):
        links = [(x, y) for a, b in doc for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc)
        rows.append((i, sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), len(links), hashlib.sha256(text.encode()).hexdigest() if doc else "", sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)))
    return rows, held


def test_alignment_equals_whole_texts(spark, files):
    rng = random.Random(4)
    words = ["the", "Thing", "über", "señor", "xqzt", "1999", "(and)", "it's", "a,b", "日本", "\n", "\t", "ooooo", ""]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(200)] + ["the Thing"] * 5
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, slice string").repartition(3)
    want, held = expected(Tokenizers(*files), texts)
    assert sorted(map(tuple, align_tokens(docs, *files).collect())) == want
    assert {(r.a, r.b): r.n_docs for r in linked_tokens(docs, *files).collect()} == dict(held)


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_documents_without_id_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(None, "one text"), (3, "one text"), (3, "one text")], "doc_id long, text string")
    rows = align_tokens(docs, *files).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["3", "3", "None"]
    assert {r.count_sum for r in rows} == {3 * rows[0].n_links}


def test_vocabularies_do_not_pass_a_space(files):
    both = Tokenizers(*files)
    assert not [t for t in both.bytes_a + both.bytes_b if re.search(r"\S ", t.decode(errors="replace"))]


def test_last_tokens():
    assert last_tokens(np.array([2, 5, 7, 9]), np.array([3, 7, 9])).tolist() == [5, 5, 5, 6, 5, 5, 6]
