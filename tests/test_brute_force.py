"""Jobs without a SQL statement, checked against plain pandas re-computations on the sf0.01 tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from cellspark.jobs import cache, convert, layout


def _t(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _newest(df, coord):
    return df.sort_values(coord + ["ts", "seq"]).groupby(coord, sort=False).tail(1)


def _fix(v):
    return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v


def _rows(df, cols):
    return sorted(tuple(_fix(x) if not (isinstance(x, float) and np.isnan(x)) else None for x in r) for r in df[cols].itertuples(index=False))


def _spark_rows(sdf, cols):
    return sorted(tuple(_fix(getattr(r, c)) for c in cols) for r in sdf.collect())


def test_cells_pivot(spark, sf001):
    c = _t(sf001, "cells")
    c = c[(c.table_name == "acct:profile") & (c.family == "info")]
    rows = c.row_key.unique()
    n = _newest(c, ["row_key", "qualifier"])
    want = {}
    for k in rows:
        want[k] = {q: None for q in convert.PROFILE_COLUMNS}
    for r in n.itertuples():
        if r.qualifier in convert.PROFILE_COLUMNS:
            want[r.row_key][r.qualifier] = bytes(r.value).decode("utf-8", "replace")
    got = {r.row_key: r.asDict() for r in convert.cells_pivot(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, d in want.items():
        assert all(got[k][q] == v for q, v in d.items()), k


def test_row_to_tsv(spark, sf001):
    c = _t(sf001, "cells")
    c = c[c.table_name == "acct:profile"]
    n = _newest(c, ["row_key", "family", "qualifier"]).copy()
    n["fb"] = n.family.map(lambda s: s.encode())
    n["qb"] = n.qualifier.map(lambda s: s.encode())
    n = n.sort_values(["row_key", "fb", "qb"])
    want = {k: "\t".join(bytes(v).decode("utf-8", "replace") for v in g.value) for k, g in n.groupby("row_key", sort=False)}
    got = {r.row_key: r.line for r in convert.row_to_tsv(spark, sf001).collect()}
    assert got == want


def test_value_codec_and_counters(spark, sf001):
    c = _t(sf001, "cells")
    vals = {bytes(v) for v in c.value}
    got = {bytes(r.value): (r.n_bytes, r.valid, r.text, r.roundtrip) for r in convert.value_codec_roundtrip(spark, sf001).collect()}
    assert set(got) == vals
    for v in vals:
        try:
            t = v.decode("utf-8")
            assert got[v] == (len(v), True, t, True)
        except UnicodeDecodeError:
            assert got[v] == (len(v), False, None, False)
    m = c[(c.table_name == "ops:counters") & (c.family == "m")]
    n = _newest(m, ["row_key", "qualifier"])
    want = {}
    for r in n.itertuples():
        tot, used, bad = want.get(r.qualifier, (0, 0, 0))
        v = bytes(r.value)
        if len(v) == 8:
            want[r.qualifier] = (tot + int.from_bytes(v, "big", signed=True), used + 1, bad)
        else:
            want[r.qualifier] = (tot, used, bad + 1)
    got = {r.qualifier: (int(r.total) if r.total is not None else 0, r.n_rows, r.n_bad) for r in convert.counter_totals(spark, sf001).collect()}
    assert got == want


def test_index_integrity(spark, sf001):
    c = _t(sf001, "cells")
    p = c[c.table_name == "acct:profile"]
    keys = set(p.row_key)
    n = _newest(p[p.family == "idx"], ["row_key", "qualifier"])
    want = set()
    for r in n.itertuples():
        v = bytes(r.value)
        try:
            t = v.decode("utf-8")
        except UnicodeDecodeError:
            want.add((r.row_key, r.qualifier, None))
            continue
        if t == "" or t not in keys:
            want.add((r.row_key, r.qualifier, t))
    got = {(r.row_key, r.qualifier, r.target) for r in convert.index_integrity(spark, sf001).collect()}
    assert got == want


def _lines(body, dump):
    if dump and body.startswith("\ufeff"):
        body = body[1:]
    parts = body.split("\n")
    out = []
    for i, p in enumerate(parts):
        last = i == len(parts) - 1
        if last and p == "":
            continue
        if (not last or dump) and p.endswith("\r"):
            p = p[:-1]
        out.append(p)
    return out


def _ordered_ops(root):
    o = _t(root, "cache_ops").sort_values(["op_at", "op_id"])
    rows = _t(root, "cache_rows")
    return o, rows


def _replay(ops, modes_used=None):
    state = {}
    refused = []
    released = []
    for r in ops.itertuples():
        if modes_used and r.mode not in modes_used:
            continue
        present = r.cache_key in state
        if r.mode == "append":
            state.setdefault(r.cache_key, []).append(r.op_id)
        elif r.mode == "overwrite":
            state[r.cache_key] = [r.op_id]
        elif r.mode == "errorifexists":
            if present:
                refused.append(r.op_id)
            else:
                state[r.cache_key] = [r.op_id]
        elif r.mode == "ignore":
            if not present:
                state[r.cache_key] = [r.op_id]
        elif r.mode == "drop":
            released.append((r.op_id, r.cache_key, not present, len(state.get(r.cache_key, []))))
            state.pop(r.cache_key, None)
    return state, refused, released


def test_cache_replays(spark, sf001):
    ops, rows = _ordered_ops(sf001)
    counts = rows.groupby("op_id").size().to_dict()
    state, _, _ = _replay(ops)
    got = {(r.cache_key, r.n_datasets, r.n_rows) for r in cache.cache_get_all(spark, sf001).collect()}
    assert got == {(k, len(v), sum(counts.get(i, 0) for i in v)) for k, v in state.items()}
    st2, _, _ = _replay(ops, {"append", "overwrite"})
    want = {(k, p + 1, i, counts.get(i, 0)) for k, v in st2.items() for p, i in enumerate(v)}
    assert {(r.cache_key, r.pos, r.op_id, r.n) for r in cache.mem_cache_overwrite(spark, sf001).collect()} == want
    st3, _, rel = _replay(ops)
    assert {(r.op_id, r.cache_key, r.failed, r.n_released) for r in cache.uncache(spark, sf001).collect()} == set(rel)
    app = ops[ops["mode"] == "append"]
    want = {(k, p + 1, i, counts.get(i, 0)) for k, g in app.groupby("cache_key", sort=False) for p, i in enumerate(g.op_id)}
    assert {(r.cache_key, r.pos, r.op_id, r.n) for r in cache.mem_cache_append(spark, sf001).collect()} == want
    keys = set(ops.cache_key)
    want = {(k, k in st3, sum(counts.get(i, 0) for i in st3.get(k, []))) for k in keys}
    assert {(r.cache_key, r.exists, r.n) for r in cache.drop_cached_dataset(spark, sf001).collect()} == want


def test_cache_log_replay_and_pruned_read(spark, sf001):
    ops, rows = _ordered_ops(sf001)
    state, _, _ = _replay(ops)
    want = {}
    for k, ids in state.items():
        for r in rows[rows.op_id.isin(ids)].itertuples():
            t = (k, r.dt, None if pd.isna(r.classifier) else int(r.classifier), r.key, None if pd.isna(r.value) else int(r.value))
            want[t] = want.get(t, 0) + 1
    got = {(r.cache_key, r.dt, r.classifier, r.key, r.value): r.n for r in cache.cache_log_replay(spark, sf001).collect()}
    assert got == want
    snap = rows[rows.op_id.isin(state.get("daily_snapshot", []))]
    sel = snap[(snap.dt >= 20240101) & (snap.dt <= 20240331) & snap.classifier.isin([1, 2, 3, 5, 8])]
    pruned = sorted(tuple(map(str, r)) for r in cache.cache_pruned_read(spark, sf001).collect())
    assert pruned == sorted(tuple(str(None if pd.isna(x) else int(x)) for x in r) for r in sel[["dt", "classifier", "key", "value"]].itertuples(index=False))


def test_cache_modes_and_overwrite(spark, sf001):
    ops, rows = _ordered_ops(sf001)
    snap = ops[ops.cache_key == "daily_snapshot"]
    with_rows = snap[snap.op_id.isin(set(rows.op_id))]
    old = int((rows.op_id == with_rows.op_id.iloc[0]).sum())
    new = int((rows.op_id == with_rows.op_id.iloc[-1]).sum())
    want = {
        ("append", True, old + new, False), ("append", False, new, False),
        ("overwrite", True, new, False), ("overwrite", False, new, False),
        ("errorifexists", True, old, True), ("errorifexists", False, new, False),
        ("ignore", True, old, False), ("ignore", False, new, False),
    }
    assert {(r.mode, r.present, r.n_after, r.refused) for r in cache.cache_modes(spark, sf001).collect()} == want
    last = rows[rows.op_id == with_rows.op_id.iloc[-1]]
    assert {(r.dt, r.n) for r in cache.parquet_overwrite(spark, sf001).collect()} == set(last.groupby("dt").size().items())


def _region_of(reg, table, key):
    r = reg[(reg.table_name == table) & ((reg.start_key == "") | (reg.start_key <= key)) & ((reg.end_key == "") | (key < reg.end_key))]
    return int(r.region_id.iloc[0])


def test_split_keys_job(spark, sf001):
    reg = _t(sf001, "regions")
    want = set()
    for r in reg.itertuples():
        s, e = r.start_key, r.end_key
        if not (len(s) >= 9 and s[:9].isdigit() and (e == "" or (len(e) >= 9 and e[:9].isdigit()))):
            continue
        sp, sb = s[:6], int(s[6:9])
        ep, eb = (sp, 999) if e == "" else (e[:6], int(e[6:9]))
        span = eb - sb if ep == sp else eb + 1000 - sb
        f = np.float32(np.float32(span) / np.float32(4))
        for i in (1, 2, 3):
            x = int(np.float32(np.float32(sb) + f * np.float32(i)))
            want.add((r.region_id, i, sp + f"{x:03d}" if x < 1000 else ep + f"{x - 1000:03d}"))
    assert {(r.region_id, r.i, r.split_key) for r in layout.split_keys(spark, sf001).collect()} == want


def test_latest_of_rows_equals_a_later_filter(spark, odd):
    from cellspark.operators.versions import latest, latest_of_rows
    from cellspark.tables import read_table

    cells = read_table(spark, odd, "cells")
    wanted = read_table(spark, odd, "mutations").select("table_name", "row_key")
    cols = ["table_name", "row_key", "family", "qualifier", "ts", "seq", "value"]
    small = _spark_rows(latest_of_rows(cells, wanted), cols)
    large = _spark_rows(latest(cells).join(wanted, ["table_name", "row_key"], "left_semi"), cols)
    assert small == large and len(small) > 0
