"""Feed jobs against plain-Python versions over the whole fetch log."""

from __future__ import annotations

import glob
import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_feeds import _log, py_unwrap
from tidewater.functions.json import field
from tidewater.operators import feeds
from tidewater.plans import jobs
from tidewater.sources import snapshots
from tidewater.sources.tables import latest_version


def _num(v, integer=False):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v) if not integer else int(v.strip())
        except ValueError:
            return None
    return int(v) if integer else float(v)


def py_rounds_with_body(log):
    out = []
    for url, g in log.sort_values(["requested_at", "response_id"]).groupby("url", sort=False):
        cur = None
        for row in g.itertuples():
            if row.attempt == 1:
                cur = [row]
                out.append(cur)
            elif cur is not None:
                cur.append(row)
    result = []
    for tries in out:
        made = []
        for tr in tries[:3]:
            made.append(tr)
            st = None if pd.isna(tr.http_status) else int(tr.http_status)
            if st is not None and not (st == 429 or st >= 500):
                break
        last = made[-1]
        st = None if pd.isna(last.http_status) else int(last.http_status)
        result.append((tries[0].requested_at, st, last.body))
    return result


def test_api_to_csv_validates_the_newest_snapshot(spark, sf001):
    report = jobs.job_api_to_csv(spark, sf001).first()
    log = _log(sf001)
    rounds = py_rounds_with_body(log[log.feed == "posts"])
    good = [(t, py_unwrap(body)) for t, st, body in rounds if st == 200 and py_unwrap(body)]
    newest_t, records = max(good, key=lambda x: x[0].strftime("%Y%m%d_%H%M%S"))
    assert report.filename == "api_data_" + newest_t.strftime("%Y%m%d_%H%M%S")
    fields = list(dict.fromkeys(k for rec in records for k in rec))
    assert (report.row_count, report.column_count) == (len(records), len(fields))
    assert report.has_required_columns == all(f in fields for f in ("id", "title", "body"))
    present = [r.get(f) for r in records for f in ("id", "title", "body") if f in fields]
    assert report.no_empty_required == (report.has_required_columns and all(
        v is not None and v != "" for v in present))
    assert report.status == ("valid" if report.has_required_columns and report.no_empty_required
                             and report.no_duplicates else "invalid")


def test_feed_job_matches_items_only_rules(spark, sf001):
    table = jobs.job_feed_to_table(spark, sf001).collect()
    log = _log(sf001)
    rounds = py_rounds_with_body(log[log.feed == "tokens"])
    records = []
    for t, st, body in sorted(rounds, key=lambda x: x[0]):
        if st != 200:
            continue
        try:
            v = json.loads(body)
        except (ValueError, TypeError):
            continue
        if isinstance(v, list):
            recs = v
        elif isinstance(v, dict) and v:
            recs = v["items"] if isinstance(v.get("items"), list) else [v]
        else:
            recs = []
        records.extend(r for r in recs if isinstance(r, dict))
    by_address = {}
    nulls = 0
    for rec in records:
        if rec.get("address") is None:
            nulls += 1
        else:
            by_address[rec["address"]] = rec
    got = {r.address: r for r in table if r.address is not None}
    assert set(got) == set(by_address)
    assert sum(1 for r in table if r.address is None) == nulls
    for addr, rec in by_address.items():
        name = rec.get("name")
        if isinstance(name, str) or name is None:
            assert got[addr].name == name


def test_feed_job_rerun_adds_a_version(spark, sf001, scratch):
    first = jobs.job_feed_to_table(spark, sf001, folder=f"{scratch}/a", tokens_path=f"{scratch}/tokens")
    n = first.count()
    again = jobs.job_feed_to_table(spark, sf001, folder=f"{scratch}/b", tokens_path=f"{scratch}/tokens")
    nulls = first.filter("address IS NULL").count()
    assert again.count() == n + nulls
    versions = {r.version for r in spark.read.parquet(f"{scratch}/tokens").select("version").distinct().collect()}
    assert versions == {1, 2}


def test_every_posts_round_leaves_a_snapshot_or_an_error_log(spark, sf001, scratch):
    folder = f"{scratch}/posts"
    jobs.job_api_to_csv(spark, sf001, folder=folder)
    log = _log(sf001)
    rounds = py_rounds_with_body(log[log.feed == "posts"])
    headers, failed = {}, 0
    for t, status, body in rounds:
        records = py_unwrap(body) if status == 200 else []
        if records:
            headers["api_data_" + t.strftime("%Y%m%d_%H%M%S")] = list(dict.fromkeys(k for r in records for k in r))
        else:
            failed += 1
    files = glob.glob(f"{folder}/snapshots/snapshot=*/*.csv")
    written = {re.search("snapshot=([^/]+)", f)[1]: open(f, encoding="utf-8").readline().strip().split(",") for f in files}
    assert written == headers
    assert {re.search("name=([^/]+)", f)[1] for f in glob.glob(f"{folder}/metadata/name=*/*.json")} == set(headers)
    logs = spark.read.json(f"{folder}/error_logs")
    assert failed and logs.count() == failed == logs.filter("message is not null").count()


def test_many_small_snapshots_are_written_by_many_tasks(spark, scratch):
    notes = spark.range(40).selectExpr("concat('api_data_', id) filename", "id").groupBy("filename").count()
    snapshots.write_notes(notes, f"{scratch}/notes")
    files = glob.glob(f"{scratch}/notes/name=*/*.json")
    assert len(files) == 40 and len({re.search(r"part-(\d+)", f)[1] for f in files}) > 4


def test_an_empty_table_is_not_an_absent_one(spark, scratch):
    assert latest_version(spark, f"{scratch}/none") == (None, None)
    for expected in (0, 0):
        version, table = jobs.ensure_tokens_table(spark, f"{scratch}/empty")
        assert (version, table.count(), table.columns) == (expected, 0, list(feeds.TOKEN_COLUMNS))


def test_fields_may_have_any_name(spark):
    # A made-up record with unusual field names.
    rec = F.try_parse_json(F.lit('{"author\'s": 1, "a b": "2", "c\\\\d": "x", "e.f": true}'))
    row = spark.range(1).select(*[field(rec, n, t) for n, t in (("author's", "bigint"), ("a b", "int"), ("c\\d", "string"), ("e.f", "boolean"), ("g'", "int"))]).first()
    assert tuple(row) == (1, 2, "x", True, None)
