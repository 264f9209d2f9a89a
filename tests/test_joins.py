"""The semi-join that sorts rows out by a bit map first."""

from __future__ import annotations

from cellspark.operators.joins import likely_rows, rows_of_keys
from cellspark.operators.versions import latest_of_rows
from cellspark.sources.enrich import with_stored_values


def test_rows_of_keys(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id - 5000) as k", "'text' as t", "id as part")
    rows = rows.union(rows.where("k % 100 = 0"))
    keys = spark.range(-6000, 20_000, 7).selectExpr("if(id = -6000, null, id) as other").repartition(3)
    keys = keys.union(keys)
    got, want = rows_of_keys(rows, keys, "k"), rows.join(keys.toDF("k"), "k", "left_semi")
    assert got.columns == ["k", "t", "part"] and want.count() > 2000
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert rows_of_keys(rows, keys.where("false"), "k").isEmpty()


def test_rows_are_sorted_out_before_the_shuffle(spark, tmp_path):
    spark.range(1000).selectExpr("id as k", "'text' as t").write.parquet(str(tmp_path / "rows"))
    spark.range(0, 1000, 100).write.parquet(str(tmp_path / "keys"))
    rows, keys = (spark.read.parquet(str(tmp_path / n)) for n in ("rows", "keys"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = rows_of_keys(rows, keys, "k")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "getbit" in joins[1].lower() and "getbit" not in joins[0].lower(), plan


def test_likely_rows_and_the_rest(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id % 50) as a", "cast(id as string) as b")
    keys = rows.where("cast(b as int) % 9 = 0").select("a", "b")
    likely, rest = (likely_rows(rows, keys, ["a", "b"], wanted=w) for w in (True, False))
    assert likely.unionByName(rest).exceptAll(rows).isEmpty() and likely.count() + rest.count() == 5000
    assert keys.exceptAll(likely).isEmpty() and likely.count() < 1000
    assert likely_rows(rows, keys.where("false"), ["a", "b"], wanted=False).count() == 5000


def test_rows_fetched_by_key_are_reduced_before_the_exact_join(spark, tmp_path):
    cells = spark.range(2000).selectExpr("'t' as table_name", "'hot' as row_key", "'f' as family", "cast(id % 3 as string) as qualifier", "id as ts", "id as seq", "cast('v' as binary) as value")
    cells.write.parquet(str(tmp_path / "cells"))
    got = latest_of_rows(spark.read.parquet(str(tmp_path / "cells")), cells.select("table_name", "row_key"))
    lines = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    newest = next(i for i, line in enumerate(lines) if "max_by" in line and "Aggregate" in line)
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    assert joins[0] < newest < joins[1], lines
    assert sorted(r.ts for r in got.collect()) == [1997, 1998, 1999]


def test_records_are_decoded_once_to_find_stored_values(spark):
    # made up for the test
    records = spark.sql("select cast('r' as binary) key, cast('{\"q\": \"new\"}' as binary) value, 't' topic, 0 partition, 1L offset, timestamp_millis(50) timestamp, 0 timestampType")
    cells = spark.range(100).selectExpr("'t' as table_name", "if(id < 60, 'r', 's') as row_key", "'f' as family", "'q' as qualifier", "id as ts", "id as seq", "cast(cast(id as string) as binary) as value")
    got = with_stored_values(records, cells)
    assert "json" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [(r.stored_ts, bytes(r.stored_value)) for r in got.collect()] == [(50, b"50")]
