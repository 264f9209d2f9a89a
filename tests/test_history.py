"""Change feeds, daily counters and values as of a time, against plain Python over the tables' rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellspark.jobs import versions
from cellspark.operators.ordered import as_of
from cellspark.operators.versions import latest
from cellspark.tables import COORDINATE, read_table


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_change_feed_replays_every_put(spark, root):
    cells = latest(read_table(spark, root, "cells")).collect()
    current = {tuple(c[k] for k in COORDINATE): ((c.ts, 0, 0), bytes(c.value)) for c in cells}
    puts = {m.mutation_id: m for m in read_table(spark, root, "mutations").collect()}
    want, number = [], defaultdict(int)
    for m in sorted(puts.values(), key=lambda m: (m.received_at, m.mutation_id)):
        coord = tuple(m[k] for k in COORDINATE)
        version, old = current.get(coord, (None, None))
        if version is None or (m.ts, 1, m.mutation_id) > version:
            current[coord] = (m.ts, 1, m.mutation_id), bytes(m.value)
            if old != m.value:
                number[coord] += 1
                want.append((m.mutation_id, *coord, number[coord], m.ts, old, bytes(m.value)))
    feed = versions.change_feed(spark, root).collect()
    assert sorted((*r[:7], None if r.old_value is None else bytes(r.old_value), bytes(r.new_value)) for r in feed) == sorted(want)


def test_counter_rollup(spark, root):
    from datetime import datetime, timezone

    seen = {}
    for c in read_table(spark, root, "cells").where("table_name = 'ops:counters' and family = 'm'").collect():
        key = (c.row_key, c.qualifier, c.ts)
        seen[key] = max(seen.get(key, (-1, b"")), (c.seq, bytes(c.value)))
    days = defaultdict(list)
    for (row, qualifier, ts), (_, value) in seen.items():
        day = int(datetime.fromtimestamp(ts / 1000, timezone.utc).strftime("%Y%m%d"))
        days[row, qualifier, day].append((ts, int.from_bytes(value, "big", signed=True) if len(value) == 8 else None))
    want = []
    for key, found in days.items():
        good = [(t, v) for t, v in found if v is not None]
        values = [v for _, v in good]
        numbers = (min(values), max(values), sum(values), max(good)[1]) if good else (None,) * 4
        want.append((*key, len(good), len(found) - len(good), *numbers))
    assert sorted(map(tuple, versions.counter_rollup(spark, root).collect()), key=repr) == sorted(want, key=repr)


def test_as_of_splits_one_key_and_breaks_ties(spark):
    rng = random.Random(2)
    left = [("k", rng.randrange(200), i) for i in range(300)] + [("other", 5, 999)]
    right = [("k", rng.randrange(10, 200), rng.randrange(3), i) for i in range(150)]
    a = spark.createDataFrame(left, "key string, t long, id long")
    b = spark.createDataFrame(right, "key string, t long, tie long, v long")
    got = as_of(a, b, ["key"], "t", ["tie", "v"], F.floor(F.col("t") / 16)).collect()
    want = {i: max(((rt, tie, v) for rk, rt, tie, v in right if rk == k and rt <= t), default=None) for k, t, i in left}
    assert {r.id: r.found and (r.found.t, r.found.tie, r.found.v) for r in got} == want
    assert len(got) == len(left)
