"""Posts whose fields differ only in case or are called like the library's own columns."""

from __future__ import annotations

import datetime as dt
import glob
import json

from tidewater.plans import jobs, quality

SCHEMA = ("response_id long, feed string, url string, attempt int, requested_at timestamp, http_status int, error string, body string")


def _feed(spark, scratch):
    # Records made up for the test.
    posts = [{"id": 1, "ID": "x", "title": "t", "body": "b", "snapshot": "own"}, {"id": 2, "ID": "x", "title": "t", "body": "b", "snapshot": None}]
    tokens = [{"address": "a", "Address": "b", "name": "n", "backup": "own"}]
    rows = [(i, feed, f"http://{feed}", 1, dt.datetime(2024, 7, i), 200, None, json.dumps(body)) for i, feed, body in ((1, "posts", posts), (2, "tokens", tokens))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/feed_responses.parquet")
    return scratch


def test_posts_with_alike_fields(spark, scratch):
    root = _feed(spark, scratch)
    assert quality.check_required_columns(spark, root).first().no_empty_required
    ids = quality.check_unique_ids(spark, root).first()
    assert (ids.rows, ids.distinct_ids, ids.unique_ids) == (2, 2, True)
    assert quality.check_duplicate_rows(spark, root).first().no_duplicates
    assert {r.column: r.type for r in quality.check_types(spark, root).collect()} == {"id": "bigint"}
    report = quality.validation_report(spark, root).first()
    assert (report.column_count, report.status) == (5, "valid")


def test_snapshots_and_backups_with_alike_fields(spark, scratch):
    root = _feed(spark, scratch)
    assert jobs.csv_snapshot(spark, root).first()["columns"] == 5
    newest = jobs.latest_snapshot_scan(spark, root)
    assert newest.columns == ["id", "ID", "title", "body", "snapshot"]
    assert sorted(map(tuple, newest.collect()), key=str) == [("1", "x", "t", "b", "own"), ("2", "x", "t", "b", None)]
    assert jobs.job_api_to_csv(spark, root).first().status == "valid"
    table = jobs.job_feed_to_table(spark, root, folder=f"{scratch}/run")
    assert [r.address for r in table.collect()] == ["a"]
    (backup,) = glob.glob(f"{scratch}/run/backups/_backup=*/*.csv")
    assert open(backup, encoding="utf-8").read().split() == ["address,Address,name,backup", "a,b,n,own"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
