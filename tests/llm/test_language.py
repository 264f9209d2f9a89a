"""Predictions on documents that training never saw."""

from __future__ import annotations

import base64
import random

from pyspark.sql import functions as F

from cellspark.llm.language import codewords, identify, is_held_out, train


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.where(~is_held_out()))
    got = identify(docs.where(is_held_out()).drop("source"), model)
    assert got.columns == ["doc_id", "text", "lang", "n_chars", "lang_pred", "score", "ambiguous"]
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "12 !? \n", None), (None, "Der und die", "z")], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in identify(odd, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[None].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert identify(docs.limit(0), model).count() == 0
    assert train(docs.limit(0)) is None and identify(odd, None).where("lang_pred = 'und'").count() == 4


def test_other_languages_and_noise_are_unknown(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    noise = base64.b64encode(random.Random(4).randbytes(3000)).decode()  # made up for this test
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto. "
    odd = spark.createDataFrame([(-1, noise), (-2, finnish * 3), (-3, "Der und die")], "doc_id long, text string")
    short = docs.where("n_chars between 20 and 400").select("doc_id", "text")
    got = {r.doc_id: r.lang_pred for r in identify(odd.union(short), train(docs)).collect()}
    assert [got.pop(i) for i in (-1, -2, -3)] == ["und", "und", "de"]
    assert identify(odd, train(docs), reject=False).where("lang_pred = 'und'").count() == 0
    assert len(got) > 50 and sum(lang == "und" for lang in got.values()) <= 0.01 * len(got)


def test_training_reads_whole_texts(spark):
    opening = "the same words open every document " * 150
    own = {"de": "der hund und die katze sind nicht im haus ", "fr": "le chien et le chat ne sont pas dans la maison "}
    docs = spark.createDataFrame([(i, opening + own[lang] * 150, lang) for i, lang in enumerate(["de", "fr"] * 20)], "doc_id long, text string, lang string")
    got = identify(spark.createDataFrame(list(own.items()), "lang string, text string"), train(docs)).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.6 for r in got)


def test_codewords_stay_apart():
    for n in (2, 3, 5, 9, 40):
        code = codewords(n)
        distance = (code[:, None] != code[None]).sum(axis=2)
        assert all(distance[i, j] > 0 for i in range(n) for j in range(i))
        assert n < 4 or min(distance[i, j] for i in range(n) for j in range(i)) >= 3
