"""Datasets that outlive a job: exports by region, maps by day, named datasets by session, and merged sources."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from cellspark.cache.days import DayCache
from cellspark.cache.memory import MemoryCache
from cellspark.cache.parquet import ParquetCache
from cellspark.cache.sessions import SessionStore
from cellspark.jobs import cache
from cellspark.operators.versions import merge_puts
from cellspark.streaming.records import latest_upserts, read_latest, record_files
from cellspark.tables import read_table
from cellspark.work import fresh_dir, list_children, read_state, write_state


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _plain(rows):
    return sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows), key=repr)


def _day(ms: int) -> int:
    return int(datetime.fromtimestamp(ms / 1000, timezone.utc).strftime("%Y%m%d"))


def test_refreshed_maps_equal_a_cache_built_anew(spark, root):
    newest = merge_puts(read_table(spark, root, "cells"), read_table(spark, root, "mutations")).collect()
    day, best = defaultdict(int), {}
    for c in newest:
        row = (c.table_name, c.row_key)
        day[row] = max(day[row], c.ts)
        best[(*row, c.qualifier)] = max(best.get((*row, c.qualifier), (b"", b"")), (c.family.encode(), bytes(c.value)))
    want = [(t, _day(day[t, k]), k, q, v) for (t, k, q), (_, v) in best.items()]
    assert _plain(cache.refresh_cached_maps(spark, root).collect()) == _plain(want)


def test_refresh_leaves_other_days_alone(spark):
    day = 86_400_000
    cells = [("t", f"row{i}", "f", "q", i * day, 1, b"old") for i in range(6)]
    schema = "table_name string, row_key string, family string, qualifier string, ts long, seq long, value binary"
    days = DayCache(spark)
    days.build(spark.createDataFrame(cells, schema))
    before = days._days()[1]
    puts = [("t", "row1", "f", "q", 3 * day, 7, b"moved"), ("t", "row4", "f", "q", 0, 8, b"too late"), ("t", "row5", "a", "q", 5 * day, 9, b"hidden by f")]
    changed = days.refresh(spark.createDataFrame(puts, schema.replace("seq", "mutation_id")))
    after = days._days()[1]
    assert changed == [19700102, 19700104]
    assert {d for d in before if before[d] == after.get(d)} == {19700101, 19700103, 19700105, 19700106}
    assert {(r.row_key, r.dt, bytes(r.value)) for r in days.entries(19700102, 19700104).collect()} == {("row1", 19700104, b"moved"), ("row2", 19700103, b"old"), ("row3", 19700104, b"old")}
    assert all("day=19700104" in f or "day=19700103" in f for f in days.read(19700102, 19700104).inputFiles())
    assert days.refresh(spark.createDataFrame(puts, schema.replace("seq", "mutation_id"))) == []


def test_sessions_find_what_the_last_one_left(spark, odd):
    root = odd
    rows = Counter(r.op_id for r in read_table(spark, root, "cache_rows").collect())
    held, want = {}, {}
    for op in sorted(read_table(spark, root, "cache_ops").collect(), key=lambda o: (o.op_at, o.op_id)):
        key = (_day(op.op_at.timestamp() * 1000) // 100, op.cache_key)
        found = want.setdefault(key, [held.get(op.cache_key), None, 0])
        present = op.cache_key in held
        if op.mode == "drop":
            held.pop(op.cache_key, None)
        elif op.mode == "append":
            held[op.cache_key] = held.get(op.cache_key, 0) + rows[op.op_id]
        elif op.mode == "overwrite" or op.mode in ("errorifexists", "ignore") and not present:
            held[op.cache_key] = rows[op.op_id]
        elif op.mode == "errorifexists":
            found[2] += 1
        found[1] = held.get(op.cache_key)
    assert _plain(cache.cache_across_sessions(spark, root).collect()) == _plain((*k, *v) for k, v in want.items())


def test_replaced_datasets_are_unpersisted(spark):
    ops = [(1, "", "append"), (2, "", "overwrite"), (3, "k", "append"), (4, "k", "drop"), (5, "", "append")]
    log = spark.createDataFrame([(i, k, m, datetime(2024, 1, i)) for i, k, m in ops], "op_id long, cache_key string, mode string, op_at timestamp")
    rows = spark.createDataFrame([(i, 20240101, 1, i, i) for i, _, _ in ops], "op_id long, dt int, classifier int, key int, value int")
    held_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    memory, held = cache.replayed_cache(spark, log, rows)
    assert {(r.cache_key, r.op_id, r.n) for r in held.collect()} == {("", 2, 1), ("", 5, 1)}
    assert memory.all_rows().storageLevel.useMemory
    assert {r.op_id for r in memory.all_rows().collect()} == {2, 5}
    memory.release_all()
    assert memory.get_all() == {}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held_before


def test_an_empty_key_is_a_key_of_its_own(spark):
    df = spark.range(3)
    for c in (ParquetCache(spark), MemoryCache(spark)):
        c.save("", [df])
        c.save("other", [df])
        assert set(c.get_all()) == {"", "other"}
    files = ParquetCache(spark)
    files.save("", [df])
    files.save("other", [df])
    files.drop("")
    assert set(files.get_all()) == {"other"}


def test_only_one_of_two_writers_follows_a_state(spark):
    folder = fresh_dir(spark, "state")
    write_state(spark, folder, 0, "one")
    with pytest.raises(RuntimeError):
        write_state(spark, folder, 0, "other")
    write_state(spark, folder, 1, "two")
    assert read_state(spark, folder) == (2, "two")


def test_a_session_writes_few_files_for_many_small_datasets(spark):
    ops = spark.range(200).selectExpr("id as op_id", "concat('key', id) as cache_key", "'append' as mode", "timestamp_seconds(id) as op_at")
    store = SessionStore(spark, fresh_dir(spark, "sessions"))
    for session in (1, 2):
        store.work(session, ops, spark.range(200).selectExpr("id as op_id", "id as value"))
        folder = f"{store.root}/data/session={session}"
        assert 0 < len(list_children(spark, folder)) < 50 and not [n for n in list_children(spark, folder) if "=" in n]
    assert {(r.session, r.n_found, r.n_left) for r in store.report().collect()} == {(1, None, 1), (2, 1, 2)}


def test_refresh_merges_puts_into_the_rows_they_touch(spark):
    schema = "table_name string, row_key string, family string, qualifier string, ts long, seq long, value binary"
    days = DayCache(spark)
    days.build(spark.createDataFrame([("t", f"row{i}", "f", q, i, 1, b"old") for i in range(300) for q in "ba"], schema))
    puts = spark.createDataFrame([("t", "row7", "f", "c", 900, 2, b"new"), ("t", "row8", "f", "a", 1, 3, b"late"), ("t", "more", "f", "a", 5, 4, b"new")], schema.replace("seq", "mutation_id"))
    assert days.refresh(puts) == [19700101]
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in days.entries().collect()}
    assert len(got) == 602 and {k for k, v in got.items() if v != b"old"} == {("row7", "c"), ("more", "a")}
    assert days.refresh(puts) == []


def test_stream_of_newest_values_holds_no_state(spark):
    work = fresh_dir(spark, "newest")
    # made up for the test
    for i, text in enumerate(("old", "new", "older")):
        at = (5, 9, 1)[i]
        row = f"select cast('r' as binary) key, cast('{{\"q\": \"{text}\"}}' as binary) value, 't' topic, 0 partition, {i}L offset, timestamp_seconds({at}) timestamp, 0 timestampType"
        spark.sql(row).write.parquet(f"{work}/landing/{i}")
        query = latest_upserts(record_files(spark, f"{work}/landing/*"), f"{work}/out", f"{work}/checkpoint")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert [(r.row_key, r.qualifier, r.value) for r in read_latest(spark, f"{work}/out").collect()] == [("r", "q", "new")]
