"""Text that is nearly JSON, ties between events, and times before 1970."""

from __future__ import annotations

from datetime import datetime

from cellspark.jobs.versions import events_to_versions


def test_events_with_equal_keys_and_odd_props(spark, tmp_path):
    early = datetime(1969, 12, 31, 23, 59, 59, 999500)
    rows = [(1, early, 7, "click", '{"k": "a"}'), (1, early, 7, "click", '{"k": "b"}'), (1, early, 7, "click", None), (2, early, 8, "click", '{"k": 3} junk')]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, props string")
    events.write.parquet(f"{tmp_path}/events.parquet")
    got = {(r.row_key, r.ts, r.value) for r in events_to_versions(spark, str(tmp_path)).collect()}
    assert got == {("00000007", -1, "b"), ("00000008", -1, None)}
