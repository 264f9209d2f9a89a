"""Vector search and near-duplicate vectors equal a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellspark.llm import near_vectors as near
from cellspark.llm import top_scores as top

ODD = [(900, None), (901, []), (902, [1.0, None]), (903, [math.nan, 1.0]), (904, [0.0, 0.0]), (905, [math.inf, 1.0])]


def _rows(seed, n, width):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(12, width))
    x = [base[rng.integers(12)] + rng.choice([0, 0.05, 0.25, 2.0]) * rng.normal(size=width) for _ in range(n)]
    return [(int(i), [float(v) for v in x[i]]) for i in rng.permutation(n)]


@pytest.mark.parametrize("block", [4096, 50])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = _rows(1, 500, 10)
    rows += [(500 + i, rows[i][1]) for i in range(40)] + [(600, [2 * v for v in rows[0][1]])]
    table = spark.createDataFrame([*rows, *ODD], "vec_id long, embedding array<double>")
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    link = x @ x.T >= 0.9
    np.fill_diagonal(link, False)
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(link, label, 10**6).min(axis=1))
        if (new == label).all():
            break
        label = new
    want = {int(i): (int(n), int(c), bool(c == i)) for i, n, c in zip(ids, link.sum(1), label, strict=True)}
    want |= {i: (0, i, True) for i, _ in ODD}
    got = near.near_vectors(table).collect()
    assert len(got) == len(want)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert near.near_vectors(table.limit(0)).count() == 0


def test_recall_at_the_threshold_in_many_dimensions(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1)[:, None] * x
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    x = np.concatenate([x, 0.905 * x + (1 - 0.905**2) ** 0.5 * aside]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near.near_vectors(table).collect()}
    assert sum(n for n, _ in got.values()) >= 0.99 * 3000
    assert all(n <= 1 and c % 1500 == i % 1500 for i, (n, c) in got.items())


@pytest.mark.parametrize("block", [65536, 64])
def test_top_scores_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(top, "BLOCK_ROWS", block)
    monkeypatch.setattr(top, "MOST_QUERIES", 7)
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 10, size=(300, 6))
    x[50:90] = x[7]  # ties
    rows = spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(x)], "vec_id long, numbers array<long>")
    got = top.top_scores(rows.union(rows.limit(3)), rows.where("vec_id % 50 = 0")).collect()
    want = set()
    for i in range(300):
        if i * 3 % 50 == 0:
            score = x @ x[i]
            best = sorted((-int(s), j * 3) for j, s in enumerate(score) if j != i)[:5]
            want |= {(i * 3, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = top.top_scores(rows.where(F.col("vec_id") < 9), rows.where("vec_id = 0")).collect()
    assert [r.vec_id for r in few].count(0) == 0 and len(few) == 2
    assert top.top_scores(rows.limit(0), rows).count() == 0


def test_links_count_for_both_vectors(spark):
    """Pairs right at the threshold, some of which only one of the two finds."""
    draw, n = np.random.default_rng(8), 20_000
    x, y = draw.normal(size=(2, n, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y = 0.9005 * x + (1 - 0.9005**2) ** 0.5 * y / np.linalg.norm(y, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(2 * n), "embedding": list(np.concatenate([x, y]))}))
    got = near.near_vectors(table).groupBy(F.col("vec_id") % n).agg(F.min("n_links").alias("least"), F.max("n_links").alias("most")).toPandas()
    assert (got.least == got.most).all() and got.least.mean() > 0.995
