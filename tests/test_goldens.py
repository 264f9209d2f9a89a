"""Hand-checked results: packing trace, cut-key interpolation, loader lookup, cache modes, line rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellspark.cache import modes
from cellspark.cache.builder import build_cache
from cellspark.cache.memory import MemoryCache
from cellspark.cache.parquet import ParquetCache
from cellspark.operators.union import union_all
from cellspark.plans import splits
from cellspark.sources import registry


def test_interpolated_and_even_split_keys(spark):
    regions = spark.createDataFrame(
        [(1, "201711844_123dsa56", "201711910_asdsada"), (2, "201711900", "201712100"), (3, "201711000", "")],
        "region_id long, start_key string, end_key string",
    )
    got = {(r.region_id, r.i): r.split_key for r in splits.interpolated_keys(regions, 4).collect()}
    assert [got[(1, i)] for i in (1, 2, 3)] == ["201711860", "201711877", "201711893"]
    assert [got[(2, i)] for i in (1, 2, 3)] == ["201711950", "201712000", "201712050"]
    even = {(r.region_id, r.i): r.split_key for r in splits.even_keys(regions, 3).collect()}
    assert [even[(1, i)] for i in (1, 2, 3)] == ["201711860", "201711876", "201711892"]
    three = {(r.region_id, r.i): r.split_key for r in splits.interpolated_keys(regions, 3).collect()}
    assert [three[(3, i)] for i in (1, 2)] == ["201711333", "201711666"]


def test_piece_plan_conserves_bytes(spark):
    t = 100
    regions = spark.createDataFrame([(1, 0), (2, 120), (3, 121), (4, 200), (5, 450)], "region_id long, size_bytes long")
    p = splits.plan_pieces(regions, t).toPandas()
    assert p.groupby("region_id").est_bytes.sum().to_dict() == {1: 0, 2: 120, 3: 121, 4: 200, 5: 450}
    assert p.groupby("region_id").num.first().to_dict() == {1: 1, 2: 1, 3: 2, 4: 2, 5: 4}


def test_loader_lookup_order_and_errors(spark, sf001):
    opts = {"path": f"{sf001}/cells.parquet", "table": "ops:counters"}
    a = registry.load(spark, "hbase", opts).count()
    assert a == registry.load(spark, "cells", opts).count() == registry.load(spark, "cellspark.sources.cells", opts).count()
    with pytest.raises(registry.LoaderNotFound, match="no_such_source"):
        registry.lookup("no_such_source")
    registry.register(registry.LoaderSpec("dup", "x.one", lambda s, o: None))
    registry.register(registry.LoaderSpec("dup", "x.two", lambda s, o: None))
    with pytest.raises(registry.AmbiguousLoader):
        registry.lookup("dup")


def test_converter_runs_in_the_load_call(spark, sf001):
    opts = {"path": f"{sf001}/cells.parquet", "table": "ops:counters"}
    df = registry.load(spark, "hbase", opts, converter=lambda d: d.select("row_key").distinct())
    assert df.columns == ["row_key"]


def test_memory_cache_modes_and_uncache(spark):
    old = spark.createDataFrame([(1, 2), (3, 4)], "key int, value int")
    new = spark.createDataFrame([(5, 6)], "key int, value int")
    c = MemoryCache(spark)
    c.append("k", [old])
    with pytest.raises(modes.AlreadyCached):
        c.save("k", [new], "errorifexists")
    assert c.save("k", [new], "ignore") is False
    c.save("k", [new], "append")
    assert [d.count() for d in c.get("k")] == [2, 1]
    c.save("k", [new], "overwrite")
    assert [d.count() for d in c.get("k")] == [1]
    assert set(c.get_all()) == {"k"}
    assert c.uncache("k") == 1
    assert c.get("k") is None
    with pytest.raises(KeyError):
        c.uncache("k")


def test_uncheckpoint_keeps_rows(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(10)], "key int, value int")
    c = MemoryCache(spark)
    c.append("k", [df])
    back = c.uncheckpoint("k", 0)
    assert sorted(back.collect()) == sorted(df.collect())


def test_parquet_cache_overwrite_of_what_it_reads(spark):
    c = ParquetCache(spark, partition_key="dt")
    a = spark.createDataFrame([(1, 20240101, 1), (2, 20240102, 2)], "key int, dt int, classifier int")
    c.append("k", [a, a])
    assert c.get("k").count() == 4
    c.overwrite("k", [c.get("k").where("key = 1")])
    assert c.get("k").count() == 2
    assert c.load("k", "dt", 20240101, 20240101, values=[1]).count() == 2
    assert c.load("k", "dt", 20240102, 20240131, values=[1]).count() == 0
    c.drop("k")
    assert c.get("k") is None


def test_backend_by_name(spark):
    assert isinstance(build_cache(spark, "rdd"), MemoryCache)
    assert isinstance(build_cache(spark, "parquet"), ParquetCache)
    with pytest.raises(LookupError):
        build_cache(spark, "redis")


def test_union_all_needs_inputs(spark):
    with pytest.raises(ValueError):
        union_all([])
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2)], "b string, a int").select("a", "b")
    assert union_all([a, b, a]).count() == 3


def test_partitioned_cache_write_gives_one_file_per_small_folder(spark):
    import glob
    import os

    df = spark.range(0, 3000, 1, 8).select((F.col("id") % 3).cast("int").alias("dt"), F.col("id").alias("v"))
    cache = ParquetCache(spark, partition_key="dt")
    cache.overwrite("k", [df])
    assert cache.get("k").count() == 3000
    folders = glob.glob(os.path.join(cache.key_path("k").replace("file:", ""), "*", "dt=*"))
    assert len(folders) == 3
    assert all(len(glob.glob(os.path.join(f, "*.parquet"))) == 1 for f in folders)
