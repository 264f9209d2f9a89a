"""Inputs that the tables seldom hold: odd keys, modes and texts, empty tasks, reopened caches."""

from __future__ import annotations

import datetime as dt

import pytest

from cellspark.cache.memory import MemoryCache
from cellspark.cache.parquet import ParquetCache
from cellspark.jobs import cache, layout
from cellspark.operators.stats import heavy_hitters
from cellspark.streaming import sinks
from cellspark.work import fresh_dir, list_children


@pytest.fixture
def logged(spark):
    """A folder with a small log: keys that look like numbers, and a mode that does not exist."""
    root = fresh_dir(spark, "log")
    at = dt.datetime(2024, 1, 1)
    ops = [(1, "0042", "append"), (2, "42", "append"), (3, "0042", "Append"), (4, "daily_snapshot", "merge"), (5, "daily_snapshot", "errorifexists"),
           (6, "gone", "ignore"), (7, "gone", "drop"), (8, "gone", "drop"), (9, "42", "ignore")]
    spark.createDataFrame([(*o, at) for o in ops], "op_id long, cache_key string, mode string, op_at timestamp").write.parquet(f"{root}/cache_ops.parquet")
    rows = [(i, 20240101, 1, i, i) for i in range(1, 10) if i not in (7, 8)]
    spark.createDataFrame(rows, "op_id long, dt int, classifier int, key int, value int").write.parquet(f"{root}/cache_rows.parquet")
    return root


def test_log_with_odd_keys_and_modes(spark, logged):
    assert {(r.cache_key, r.key, r.n) for r in cache.cache_log_replay(spark, logged).collect()} == {("0042", 1, 1), ("42", 2, 1), ("daily_snapshot", 5, 1)}
    assert {tuple(r) for r in cache.drop_cached_dataset(spark, logged).collect()} == {("0042", True, 1), ("42", True, 1), ("daily_snapshot", True, 1), ("gone", False, 0)}
    assert {tuple(r) for r in cache.uncache(spark, logged).collect()} == {(7, "gone", False, 1), (8, "gone", True, 0)}
    assert {r.op_id for r in cache.union_all_job(spark, logged).collect()} == {4, 5}


def test_released_datasets_leave_no_files(spark, logged, monkeypatch):
    made = []
    monkeypatch.setattr(cache, "fresh_dir", lambda s, label: made.append(fresh_dir(s, label)) or made[-1])
    left = cache.store_and_release(spark, cache._ops(spark, logged), cache._rows(spark, logged))
    assert {r.op_id for r in left.collect()} == {1, 2, 5}
    assert {n for n in list_children(spark, made[0]) if "=" in n} == {"released=false"}


def test_parquet_cache_can_be_reopened(spark):
    root = fresh_dir(spark, "reopened")
    rows = spark.createDataFrame([("07", 1), ("7", 2)], "part string, x int")
    ParquetCache(spark, root, "part").append("a/b", [rows])
    other = ParquetCache(spark, root, "part")
    other.append("a/b", [rows])
    assert sorted(map(tuple, other.get("a/b").select("part", "x").collect())) == [("07", 1), ("07", 1), ("7", 2), ("7", 2)]
    other.overwrite("a/b", [rows.limit(1)])
    assert list(ParquetCache(spark, root).get_all()) == ["a/b"] and ParquetCache(spark, root).get("a/b").count() == 1
    other.drop("a/b")
    assert not ParquetCache(spark, root).exists("a/b")


def test_heavy_hitters_with_tasks_without_rows(spark):
    cells = spark.createDataFrame([("t", "a")] * 5 + [("t", "b")], "table_name string, row_key string").repartition(12)
    assert {tuple(r) for r in heavy_hitters(cells, ["table_name", "row_key"]).collect()} == {("t", "a", 5), ("t", "b", 1)}


def test_split_scan_counts_every_piece(spark, sf001, monkeypatch):
    made = []
    monkeypatch.setattr(layout, "fresh_dir", lambda s, label: made.append(fresh_dir(s, label)) or made[-1])
    monkeypatch.setattr(layout, "TARGET", 200_000_000)
    regions = {r.region_id: r for r in layout.range_split_scan(spark, sf001).collect()}
    pieces = spark.read.parquet(made[0]).collect()
    assert len(pieces) > len({p.region_id for p in pieces})
    for i, r in regions.items():
        own = sorted((p for p in pieces if p.region_id == i), key=lambda p: p.piece_no)
        assert sum(p.n_rows for p in own) == r.n_rows and all(1 <= p.piece_no <= r.n_pieces for p in own)
        assert all(a.last_key < b.first_key for a, b in zip(own, own[1:], strict=False))


def test_pruned_reads_reach_the_scan(spark, sf001):
    plan = cache.partition_range_read(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    plan = cache.in_set_read(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(classifier" in plan


def test_bulk_datasets_are_datasets_like_others(spark):
    members = spark.createDataFrame([("42", 1), ("42", 2), ("0042", 1), ("a/b=c", 1)], "cache_key string, pos int")
    rows = spark.createDataFrame([("42", 1, 7), ("42", 2, 8), ("0042", 1, 9)], "cache_key string, pos int, v int")
    held = MemoryCache(spark)
    held.append("42", [rows.where("v = 7")])
    held.append_partitioned(members, rows)
    assert {tuple(r) for r in held.sizes().collect()} == {("42", 3, 3), ("0042", 1, 1), ("a/b=c", 1, 0)}
    assert set(held.get_all()) == {"42", "0042", "a/b=c"} and held.exists("a/b=c") and not held.exists("b")
    assert [sorted(r.v for r in d.collect()) for d in held.get("42")] == [[7], [7, 8]]
    folders = set(list_children(spark, held._bulk[0].path))
    assert held.uncache("42") == 3 and not held.exists("42") and held.get("42") is None
    assert len(folders - set(list_children(spark, held._bulk[0].path))) == 1
    held.overwrite("0042", [rows])
    assert [d.count() for d in held.get("0042")] == [3] and held.get("a/b=c")[0].count() == 0


def test_stream_tables_merge_few_batches(spark, tmp_path):
    out = f"{tmp_path}/table"
    for i in (0, 1, 2, 1, 2, 3, 4):  # two batches come again after a restart
        batch = spark.createDataFrame([("a", (i, f"v{i}")), (f"k{i}", (0, "x"))], "k string, _w struct<n: int, v: string>")
        sinks.upsert_batch(batch, out, i, ["k"], every=2)
    now = sinks.read_winners(spark, out, ["k"])
    assert {r.k: r["_w"].v for r in now.collect()} == {"a": "v4"} | {f"k{i}": "x" for i in range(5)}
    assert {f.split("batch_id=")[1][0] for f in now.inputFiles()} >= {"3", "4"}
    assert len(list_children(spark, f"{out}/whole")) == 2
