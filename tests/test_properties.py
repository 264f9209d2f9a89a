"""Properties checked against brute force: blocked windows, region lookup, sketches, cut keys."""

from __future__ import annotations

import random
import time

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellspark.operators import stats
from cellspark.operators.ordered import last_seen, previous_row, running_max_before, weighted_rank
from cellspark.plans.splits import quantile_keys


def _keys(n, seed=7):
    rnd = random.Random(seed)
    out = set()
    while len(out) < n:
        out.add(f"{rnd.randint(202301, 202312)}{rnd.randint(0, 999):03d}_{rnd.randint(0, 99)}")
    return sorted(out) + ["", "x", "2023", "é"]


def test_weighted_rank_equals_plain_window(spark):
    rnd = random.Random(1)
    rows = [("t", k, rnd.randint(1, 9)) for k in _keys(300)]
    df = spark.createDataFrame(rows, "p string, k string, w long")
    got = {r.k: r.before for r in weighted_rank(df, ["p"], "k", "w", F.substring("k", 1, 4)).collect()}
    w = Window.partitionBy("p").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.k: r.b for r in df.select("k", F.coalesce(F.sum("w").over(w), F.lit(0)).alias("b")).collect()}
    assert got == want


def test_previous_row_and_running_max(spark):
    rnd = random.Random(2)
    offs = sorted(rnd.sample(range(0, 5000), 400))
    rows = [("t", o, rnd.randint(0, 1000)) for o in offs] + [("t", offs[10], 0)]
    df = spark.createDataFrame(rows, "p string, o long, v long")
    blk = F.floor(F.col("o") / 97)
    prev = {(r.o, r.prev_o) for r in previous_row(df.dropDuplicates(["o"]), ["p"], ["o"], blk, ["o"]).collect()}
    assert prev == {(o, offs[i - 1] if i else None) for i, o in enumerate(offs)}
    got = {(r.o, r.v, r.max_before) for r in running_max_before(df, ["p"], "o", blk, "v").collect()}
    for o, v, m in got:
        earlier = [x[2] for x in rows if x[1] < o]
        assert m == (max(earlier) if earlier else None)


def test_last_seen_equals_plain_window(spark):
    rnd = random.Random(5)
    # whole blocks without a value (keys 2023...) must take the last value of earlier blocks
    rows = [("t", k, None if k.startswith("2023") or rnd.random() < 0.7 else rnd.randint(0, 99)) for k in _keys(300)]
    rows += [("u", "a", None), ("u", "b", 5), ("u", "c", None)]
    df = spark.createDataFrame(rows, "p string, k string, v long")
    got = {(r.p, r.k): r.last_seen for r in last_seen(df, ["p"], ["k"], F.substring("k", 1, 4), "v").collect()}
    w = Window.partitionBy("p").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.p, r.k): r.x for r in df.select("p", "k", F.last("v", ignorenulls=True).over(w).alias("x")).collect()}
    assert got == want
    assert got[("u", "c")] == 5 and got[("u", "a")] is None


def test_summary_of_keys_takes_no_longer_as_rows_go_on():
    def batches(n):
        for i in range(n):
            rare = pa.array([f"row{j}" for j in range(i * 10_000, i * 10_000 + 9_000)] + ["hot"] * 1000)
            yield pa.record_batch({"table_name": pa.array(["t"] * 10_000), "row_key": rare})

    start = time.process_time()
    (found,) = stats._misra_gries(2000, ["table_name", "row_key"])(batches(200))
    assert time.process_time() - start < 15
    best = max(found.to_pylist(), key=lambda r: r["n"])
    assert found.num_rows <= 2000 and best["row_key"] == "hot" and 200_000 - best["n"] <= 2_000_000 / 2001


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(3)
    rows = [("t", "hot")] * 3000 + [("t", f"w{i % 40}") for i in range(2000)] + [("t", f"r{rnd.randint(0, 10**6)}") for _ in range(5000)]
    df = spark.createDataFrame(rows, "table_name string, row_key string").repartition(7)
    k = 50
    est = {r.row_key: r.est_n for r in stats.heavy_hitters(df, ["table_name", "row_key"], k).collect()}
    n = len(rows)
    true = {}
    for _, key in rows:
        true[key] = true.get(key, 0) + 1
    for key, c in true.items():
        e = est.get(key, 0)
        assert e <= c and c - e <= n / (k + 1)


def test_quantile_keys_rank_window(spark):
    rnd = random.Random(4)
    keys = _keys(200)
    rows = [("t", k) for k in keys for _ in range(rnd.randint(1, 5))] + [("t", keys[50])] * 400
    df = spark.createDataFrame(rows, "table_name string, row_key string")
    got = sorted((r.i, r.split_key) for r in quantile_keys(df, 16).collect())
    assert [i for i, _ in got] == list(range(1, 16))
    ordered = sorted(k for _, k in rows)
    n = len(ordered)
    for i, key in got:
        lo = sum(1 for x in ordered if x < key)
        hi = lo + sum(1 for x in ordered if x == key)
        assert lo <= n * i / 16 < hi


def test_hot_region_cuts_brute_force(spark):
    from cellspark.plans.splits import hot_region_cuts

    rnd = random.Random(6)
    keys = _keys(300)
    sizes = {k: rnd.randint(0, 40) for k in keys}
    sizes[keys[100]] = 5000  # a hot row in the middle of a region
    sizes[keys[0]] = 3000  # a hot row that opens the first region
    cells = [("t", k, bytes(sizes[k])) for k in keys]
    bounds = ["", "202304", "202309500"]
    regions = [("t", i, s, e) for i, (s, e) in enumerate(zip(bounds, bounds[1:] + [""]))]
    cdf = spark.createDataFrame(cells, "table_name string, row_key string, value binary")
    rdf = spark.createDataFrame(regions, "table_name string, region_id long, start_key string, end_key string")
    got = {(r.region_id, r.cut_key): (r.bytes_before, r.reason) for r in hot_region_cuts(cdf, rdf, 8).collect()}

    piece = -(-sum(sizes.values()) // 8)
    want = {}
    for rid, s, e in [(i, s, e) for _, i, s, e in regions]:
        ks = sorted(k for k in keys if (s == "" or k >= s) and (e == "" or k < e))
        before, seen_pieces, prev = 0, set(), None
        for k in ks:
            reasons = []
            if sizes[k] >= piece and before > 0:
                reasons.append("hot_row")
            if prev is not None and sizes[prev] >= piece:
                reasons.append("after_hot_row")
            p = before // piece
            if p > 0 and p not in seen_pieces:
                reasons.append("balance")
            seen_pieces.add(p)
            if reasons:
                want[(rid, k)] = (before, reasons[0])
            before += sizes[k]
            prev = k
    assert got == want
    assert [reason for (_, k), (_, reason) in got.items() if k == keys[100]] == ["hot_row"]
