"""Linked accounts, index lookups and value types, against plain Python over the tables' rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellspark.functions import codec
from cellspark.jobs import convert, relations
from cellspark.operators.relations import linked_rows, shared_counts
from cellspark.operators.typing import qualifier_types, typed_cells
from cellspark.operators.versions import latest, merge_puts
from cellspark.sinks.lookup import fetch_rows, write_for_lookup
from cellspark.tables import read_table
from cellspark.work import fresh_dir
from tests.test_components import smallest_reachable


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def text_of(value):
    try:
        return bytes(value).decode()
    except UnicodeDecodeError:
        return None


def test_linked_accounts(spark, root):
    links = []
    for c in merge_puts(read_table(spark, root, "cells"), read_table(spark, root, "mutations")).where("table_name = 'acct:profile' and family = 'info'").collect():
        text = text_of(c.value) or ""
        if c.qualifier == "email":
            shared = re.sub("[A-Z]", lambda m: m[0].lower(), text.strip(" "))
        else:
            shared = re.sub("[^0-9]", "", text)
        if c.qualifier in ("email", "phone") and shared:
            links.append(((0, c.row_key.encode()), (1, c.qualifier, shared)))
    group = {row[1].decode(): least[1].decode() for row, least in smallest_reachable(links).items() if row[0] == 0}
    group |= {least: least for least in group.values()}
    size = Counter(group.values())
    got = relations.linked_accounts(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted((row, least, size[least]) for row, least in group.items())


def test_rows_linked_through_others(spark):
    held = [("a", "email", "x"), ("b", "email", "x"), ("b", "phone", "1"), ("c", "phone", "1"), ("d", "email", "1"), ("e", "phone", ""), ("f", "phone", ""), ("g", "email", None)]
    held += [(f"m{i:03}", "phone", "7") for i in range(300)]
    got = {r.row_key: (r.group_key, r.n_rows) for r in linked_rows(spark.createDataFrame(held, "row_key string, kind string, shared string")).collect()}
    assert got == {k: ("a", 3) for k in "abc"} | {f"m{i:03}": ("m000", 300) for i in range(300)}


def test_items_of_an_owner_with_many(spark):
    held = spark.createDataFrame([("o", f"{i:03}") for i in range(80)] + [("p", "001"), ("p", "002")], "owner string, item string")
    got = shared_counts(held)
    assert got.agg(F.sum("n_both")).first()[0] == 80 * 79 // 2 + 1
    assert tuple(got.where("n_both > 1").first()) == ("001", "002", 2, 2, 2)


def test_index_lookup(spark, root):
    rows = defaultdict(list)
    for c in latest(read_table(spark, root, "cells").where("table_name = 'acct:profile'")).collect():
        rows[c.row_key].append(c)
    want = []
    entries = [c for cells in rows.values() for c in cells if c.family == "idx"]
    for e in entries:
        want += [(e.row_key, e.qualifier, c.row_key, c.family, c.qualifier, c.ts, bytes(c.value)) for c in rows.get(text_of(e.value) or None, [])]
    got = relations.index_lookup(spark, root).collect()
    assert sorted((*r[:6], bytes(r.value)) for r in got) == sorted(want)
    found = {(r.index_row, r.index_qualifier) for r in got}
    dangling = {(r.row_key, r.qualifier) for r in convert.index_integrity(spark, root).collect()}
    assert not found & dangling and found | dangling == {(e.row_key, e.qualifier) for e in entries}


def test_fetching_a_row_reads_little(spark):
    cells = spark.range(200_000).selectExpr("format_string('%07d', (id * 7919) % 200000 * 2) as row_key", "'f' as family", "'q' as qualifier", "id as ts", "cast(id as string) as value")
    path = write_for_lookup(cells, fresh_dir(spark, "lookup-test"))

    def read(key):
        found = fetch_rows(spark, path, [key])
        plan = found._jdf.queryExecution().executedPlan()
        rows = plan.execute().count()
        return rows, plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    rows, touched = read("0100000")
    assert rows == 1 and touched <= 25_000
    assert read("0100001") == (0, 0)  # between stored keys: only the Bloom filters can tell


def test_typed_tables(spark, root):
    def kinds(value):
        text = text_of(value)
        if text and re.fullmatch("0|-?[1-9][0-9]*", text) and -(2**63) <= int(text) < 2**63:
            yield "number"
        if text is not None and "\0" not in text:
            yield "text"
        if len(value) == 8:
            yield "counter"

    values = defaultdict(list)
    for c in latest(read_table(spark, root, "cells")).collect():
        values[c.table_name, c.family, c.qualifier].append(bytes(c.value))
    want = []
    for key, found in values.items():
        full = [v for v in found if v]
        fits = Counter(k for v in full for k in kinds(v))
        kind = next((k for k in ("number", "text", "counter") if full and 100 * fits[k] >= 99 * len(full)), "binary" if full else None)
        want.append((*key, kind, len(full), len(found) - len(full), len(full) - fits[kind] if kind in fits else 0))
    assert sorted(map(tuple, relations.typed_tables(spark, root).collect()), key=repr) == sorted(want, key=repr)


def test_typed_values_give_the_stored_bytes_back(spark, root):
    current = latest(read_table(spark, root, "cells"))
    typed = typed_cells(current, qualifier_types(current))
    number = F.when(F.col("stored_as") == "counter", codec.int64_be("number")).otherwise(F.col("number").cast("string").cast("binary"))
    back = F.coalesce(number, codec.utf8_bytes("text"), "raw", F.lit(b""))
    coordinate = ["table_name", "row_key", "family", "qualifier", "ts"]
    stored, again = current.select(*coordinate, "value"), typed.select(*coordinate, back.alias("value"))
    assert stored.exceptAll(again).isEmpty() and again.exceptAll(stored).isEmpty()
    assert typed.where("stored_as = 'misfit' and raw is null").isEmpty()
