"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, over the frequencies of hashed
three-byte grams, tells how likely a text has that bit set. Decoding adds, for every language, the
logistic loss of its codeword's bits and takes the least; a single wrong classifier then rarely
changes the answer. A text whose best two languages are nearly level is flagged as ambiguous. One
that is far from all codewords is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.rounds import blob, slices

UNKNOWN = "und"
FEATURES = 4096
#: Labelled documents that the classifiers are fitted on, about.
SAMPLE = 3000
#: Below this share of the probability that both share, the better of two languages is no clear winner.
CLEAR = 0.6
#: Bytes from which a text can be told to be in no known language; shorter ones may be far from all codewords by chance.
TELLING = 64

#: Letters keep their lower case, bytes of other characters stay, all else is one space.
FOLD = np.full(256, 32, np.uint32)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


def gram_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed three-byte grams, one row per document."""
    n = len(offsets) - 1
    out = np.zeros((n, FEATURES), np.float32)
    if len(data) < 3:
        return out
    x = FOLD[data]
    gram = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
    place = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
    real = gram != 0x202020
    for border in (offsets[1:-1] - 1, offsets[1:-1] - 2):  # grams of two documents
        real[border[(border >= 0) & (border < len(real))]] = False
    for i in range(n):
        own = slice(offsets[i], max(offsets[i], min(offsets[i + 1], len(gram))))
        out[i] = np.bincount(place[own][real[own]], minlength=FEATURES)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


def codewords(n: int) -> np.ndarray:
    """n rows of +1 and -1 with large distances: all splits of few languages, drawn ones of many."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        bits = np.array([[1 if k >> i & 1 else -1 for k in range(1, 2 ** (n - 1))] for i in range(n - 1)])
        return np.vstack([-np.ones((1, bits.shape[1])), bits]).astype(float)
    rng, size = np.random.default_rng(1), max(15, 4 * int(np.ceil(np.log2(n))))
    drawn = [np.where(rng.random((n, size)) < 0.5, 1.0, -1.0) for _ in range(200)]
    return max(drawn, key=lambda c: -(c @ c.T - 2 * size * np.eye(n)).max())


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    #: Loss above which a text is in none of the languages.
    limit: float = np.inf

    def loss(self, features: np.ndarray) -> np.ndarray:
        """Logistic loss of every text (row) for every language's codeword."""
        margin = features @ self.weights[:-1] + self.weights[-1]
        return np.stack([np.logaddexp(0, -margin * word).sum(axis=1) for word in self.code], axis=1)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place of the best language, its probability among all, whether a second one is close, and whether all are far."""
        loss = self.loss(features)
        p = np.exp(loss.min(axis=1, keepdims=True) - loss)
        p /= p.sum(axis=1, keepdims=True)
        best = p.argmax(axis=1)
        top = np.sort(p, axis=1)[:, ::-1]
        close = top[:, 0] < CLEAR * top[:, :2].sum(axis=1)
        return best, top[:, 0], close, loss.min(axis=1) > self.limit


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gram frequencies of whole texts in place of the texts, as half-precision numbers."""
    for batch in batches:
        data, offsets = blob(pa.chunked_array([batch.column("text")]))
        for i, j in slices(offsets):
            for k in range(i, j, 512):
                m = min(j, k + 512)
                found = gram_frequencies(data[offsets[k] : offsets[m]], offsets[k : m + 1] - offsets[k]).astype(np.float16)
                rest = batch.select([c for c in batch.schema.names if c != "text"]).slice(k, m - k)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([row.tobytes() for row in found], pa.binary())], names=[*rest.schema.names, "grams"])


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in `docs` (doc_id, text, lang), fitted on about `sample` documents, twice as many at most.

    Each language gives an equal share, as far as it has documents, picked by a hash of the id. Rows
    without a text, language or id are not used; None if no row is left. A fifth as many further documents
    set the limit for texts in no known language: half-way from the loss that 99 % of their beginnings
    stay under to the loss of a text that tells nothing.
    """
    docs = docs.where("text is not null and lang is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(sample / len(languages) / n, 1 / 1.2)).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.col("lang")), 11) / F.lit(float(2**53))
    text = F.col("text").cast("binary").alias("text")
    picked = docs.where(place < share).select("lang", text)
    rows = picked.mapInArrow(_grams, "lang string, grams binary").limit(2 * sample).collect()
    others = docs.where((place >= share) & (place < 1.2 * share) & (F.length(text) >= TELLING)).select(F.substring(text, 1, TELLING).alias("text"))
    others = [np.frombuffer(r.grams, np.float16) for r in others.mapInArrow(_grams, "grams binary").limit(sample).collect()]
    if len({r.lang for r in rows}) < len(languages):  # few documents: a language may have been missed
        rows += docs.dropDuplicates(["lang"]).select("lang", text).mapInArrow(_grams, "lang string, grams binary").collect()
    labels = [languages.index(r.lang) for r in rows]
    x = np.ones((len(rows), FEATURES + 1), np.float32)
    for i, r in enumerate(rows):
        x[i, :-1] = np.frombuffer(r.grams, np.float16)
    del rows
    code = codewords(len(languages))
    target = code[np.array(labels)].astype(np.float32)
    share = 1 / np.bincount(labels)[np.array(labels)][:, None] / len(languages)
    weights, speed = np.zeros((x.shape[1], code.shape[1]), np.float32), 0
    for _ in range(150):  # logistic loss, gradient steps with momentum
        slope = -x.T @ (share * target / (1 + np.exp(target * (x @ weights)))) + 1e-6 * weights
        speed = 0.9 * speed - 8.0 * slope
        weights = (weights + speed).astype(np.float32)
    model = LanguageModel(languages, code, weights)
    if not others:
        return model
    usual = np.quantile(model.loss(np.stack(others).astype(np.float32)).min(axis=1), 0.99)
    return model._replace(limit=float(max(usual, (usual + code.shape[1] * np.log(2)) / 2)))


def identify(docs: DataFrame, model: LanguageModel | None, reject: bool = True) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous, in place of any columns of these names.

    A null text, one without a letter, and every text if there is no model, is `und` with score 0. So is a text in none of the
    model's languages, unless `reject` is false: then it gets the nearest one.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            buffer = text.buffers()[2]
            data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
            for i, j in slices(offsets, 1 << 19):
                for k in range(i, j, 512):
                    m = min(j, k + 512)
                    best, score, close, far = model.predict(gram_frequencies(data[offsets[k] : offsets[m]], offsets[k : m + 1] - offsets[k]))
                    known = pc.and_(batch.column("has_letter").slice(k, m - k), pa.array(~far | (not reject) | (np.diff(offsets[k : m + 1]) < TELLING)))
                    lang = pc.if_else(known, pa.array(model.languages).take(pa.array(best)), UNKNOWN)
                    added = [lang, pc.if_else(known, pa.array(score.astype(float)), 0.0), pc.and_(known, pa.array(close))]
                    yield pa.RecordBatch.from_arrays([batch.column("row").slice(k, m - k), *added], names=["row", "lang_pred", "score", "ambiguous"])

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(False)})
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text", letter.alias("has_letter"))
    row = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"row {row}, lang_pred string, score double, ambiguous boolean")
    return out.select(*(F.col("row")[c].alias(c) for c in docs.columns), "lang_pred", "score", "ambiguous")


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a checksum of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
