"""CSV and JDBC sources and sinks: round trips, loads, exports and snapshots."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from tidewater.plans import jobs
from tidewater.sources import  snapshots

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _odd_text(spark):
    # Text values made up for the test: quotes, commas, newlines, padding, Unicode.
    return spark.createDataFrame([
        (2, 'say "hi", then go', dt.date(2024, 1, 2), True, 1.5, dt.datetime(2024, 1, 1, 10, 0, 0)),
        (1, "line one\nline two", None, False, None, dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        (3, "  padded  ", dt.date(2024, 2, 29), None, -2.0, None),
        (4, "Kế toán ưu đãi 🚀", dt.date(2024, 3, 1), True, 0.0, None),
    ], "id int, text string, day date, flag boolean, amount double, ts timestamp")


def test_snapshots_newest_by_name(spark, scratch):
    recs = spark.createDataFrame([("1", "t", "a,\"b\"\nc")], "id string, title string, body string")
    meta = snapshots.write_snapshot(recs, scratch, "api_data", "http://feed", dt.datetime(2024, 7, 2, 3, 4, 5)).first()
    assert (meta.status, meta.filename, meta.rows, meta.columns) == ("success", "api_data_20240702_030405", 1, 3)
    snapshots.write_snapshot(recs.limit(0), scratch, "api_data", "http://feed", dt.datetime(2025, 1, 1))
    older = spark.createDataFrame([("9", "old", "x")], "id string, title string, body string")
    snapshots.write_snapshot(older, scratch, "api_data", "http://feed", dt.datetime(2024, 7, 1))
    status, rows, name = jobs.scan_latest(spark, scratch)
    assert (status, name) == ("found", "api_data_20240702_030405")
    assert rows.first().body == 'a,"b"\nc'
    status, rows, name = jobs.scan_latest(spark, f"{scratch}/empty-folder")
    assert (status, name, rows.count()) == ("skipped", None, 0)


def test_latest_snapshot_holds_the_newest_good_round(spark, sf001, scratch):
    import json as _json

    from tests.test_feeds import _log, py_unwrap
    from tests.test_jobs import py_rounds_with_body

    rows = jobs.latest_snapshot_scan(spark, sf001, folder=scratch).collect()
    log = _log(sf001)
    rounds = py_rounds_with_body(log[log.feed == "posts"])
    good = [(t, py_unwrap(b)) for t, st, b in rounds if st == 200 and py_unwrap(b)]
    _, records = max(good, key=lambda x: x[0].strftime("%Y%m%d_%H%M%S"))
    assert len(rows) == len(records)

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else _json.dumps(v)

    def key(pair):
        return tuple("" if v is None else v for v in pair)

    got = sorted(((r["id"], r["title"]) for r in rows), key=key)
    want = sorted(((text(rec.get("id")) or None, text(rec.get("title")) or None) for rec in records), key=key)
    assert got == want


def test_single_snapshot_of_the_earliest_response(spark, sf001, scratch):
    from tests.test_feeds import _log, py_unwrap

    meta = jobs.csv_snapshot(spark, sf001, folder=scratch).first()
    log = _log(sf001)
    posts = log[(log.feed == "posts") & (log.http_status == 200)].sort_values(["requested_at", "response_id"])
    first = posts.iloc[0]
    records = py_unwrap(first.body) or []
    if records:
        fields = list(dict.fromkeys(k for r in records for k in r))
        assert (meta.status, meta.rows, meta.columns) == ("success", len(records), len(fields))
        assert meta.filename == "api_data_" + first.requested_at.strftime("%Y%m%d_%H%M%S")
    else:
        assert meta.status == "failed" and meta.rows is None
