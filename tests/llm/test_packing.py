"""Token ids equal the tokenizer's own, pieces rebuild documents, and packing is tight and valid."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cellspark.llm.packing import OpenSequences, best_fit, pack_documents, pieces

TEXTS = [
    None, "", " ", "Hello, WORLD's  café it's 12345!!", "a\tb\r\nc\x0bd\x0ce", "x" * 9000, "word " * 5000,
    "non breaking   em　space \u0085 next", "İΣ Σ. straße 한글 한", "<|endoftext|> a<|startoftext|>b", "\x00 \x1c \x1f q",
    " ́accent after a space", "tail ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer, sf001):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    more = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    texts = TEXTS + more
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    got = defaultdict(dict)
    for r in pieces(docs, tokenizer).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 2048 and r.start == 2048 * r.piece
        got[r.doc_id][r.piece] = ids
    for i, text in enumerate(texts):
        whole = np.concatenate([got[i][k] for k in range(len(got[i]))]).tolist()
        assert whole == [*own.encode(text or "", add_special_tokens=False).ids, 0], i


def test_sequences_are_gapless(spark, tokenizer):
    rows = [(i % 50, "word " * (i * 37 % 3000)) for i in range(120)] + [(None, None)] * 3
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        end = 0
        for offset, length in sorted(s):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in got)
    assert len(sequences) <= total / 2048 + 2
    assert [r.ids_crc32 for r in got if r.doc_id is None] == [zlib.crc32(b"\0\0\0\0")] * 3
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_best_fit_equals_a_plain_search():
    rng = random.Random(3)
    for room in (1, 7, 64, 100):
        sizes = np.array([rng.randint(1, room) for _ in range(300)])
        left: list[int] = []
        for s in sorted(sizes.tolist(), reverse=True):
            fit = [(r, i) for i, r in enumerate(left) if r >= s]
            if fit:
                left[min(fit)[1]] -= s
            else:
                left.append(room - s)
        sequence, _ = best_fit(sizes, room)
        rooms = sorted(room - sizes[sequence == k].sum() for k in range(sequence.max() + 1))
        assert rooms == sorted(left)
    tree = OpenSequences(5)
    assert tree.take(1) is None
    tree.add(9, 3)
    assert tree.take(4) is None and tree.take(2) == (9, 3) and tree.take(2) is None
