"""Feed ingestion against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import feeds

KEYS = ("results", "data", "items", "records")


def py_unwrap(body, keys=KEYS):
    """Records of a payload, or None when it gives none."""
    try:
        v = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        return None
    if isinstance(v, list):
        return v or None
    if isinstance(v, dict):
        for k in keys:
            if isinstance(v.get(k), list):
                return v[k] or None
        return [v] if v else None
    return None


def _log(root):
    return pd.read_parquet(os.path.join(root, "feed_responses.parquet"))


# Payloads made up for the test, one per documented shape.
PAYLOADS = [
    ('[{"id":1},{"id":2}]', [1, 2]),
    ('{"items":[{"id":1}],"results":[{"id":2}]}', [2]),
    ('{"data":"x","records":[{"id":3}]}', [3]),
    ('{"id":4}', [4]),
    ("[]", None), ("{}", None), ('{"items":[]}', None), ("7", None), ("null", None),
    ('{"id": 1, "name": "cut sh', None), (None, None),
]


def test_unwrap_shapes(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(PAYLOADS)], "response_id long, body string")
    out = J.json_unwrap_records(df).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.response_id, []).append(r)
    for i, (_, want) in enumerate(PAYLOADS):
        rows = sorted(by_id[i], key=lambda r: (r.pos is None, r.pos))
        if want is None:
            assert [(r.pos, r.record, r.status) for r in rows] == [(None, None, "error")]
        else:
            assert [json.loads(r.record)["id"] for r in rows] == want
            assert [r.pos for r in rows] == list(range(len(want)))
            assert all(r.status == "ok" for r in rows)


def _py_epoch(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return None
    if isinstance(value, str):
        try:
            value = int(value.strip())
        except ValueError:
            return None
    if isinstance(value, float):
        return None
    if not isinstance(value, int) or abs(value) > 9223372036854:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)


def test_epoch_edges(spark):
    df = spark.createDataFrame([("0",), ("9223372036854",), ("9223372036855",), ("-1",), ("abc",), (None,)], "v string")
    out = [r[0] for r in df.select(J.epoch_ms_to_timestamp(F.col("v").try_cast("bigint"))).collect()]
    assert out[0] == dt.datetime(1970, 1, 1)
    assert out[1] is not None and out[2] is None
    assert out[3] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert out[4] is None and out[5] is None


def _rows(spark, rows):
    return spark.createDataFrame(rows, "response_id long, feed string, url string, attempt int, "
                                       "requested_at timestamp, http_status int, error string, body string")


def test_replay_scripted_transports(spark):
    t = dt.datetime(2024, 7, 1)

    def s(seconds):
        return t + dt.timedelta(seconds=seconds)

    # Fetch log rows made up for the test: one url per scripted transport.
    log = _rows(spark, [
        (1, "f", "u503", 1, s(0), 503, None, "busy"), (2, "f", "u503", 2, s(5), 200, None, "[1]"),
        (3, "f", "u429", 1, s(0), 429, None, None), (4, "f", "u429", 2, s(5), 200, None, "[2]"),
        (5, "f", "u404", 1, s(0), 404, None, "gone"),
        (6, "f", "uto", 1, s(0), None, "timeout", None), (7, "f", "uto", 2, s(35), None, "timeout", None),
        (8, "f", "uto", 3, s(75), None, "timeout", None),
        (9, "f", "ubad", 1, s(0), 200, None, "{not json"),
    ])
    got = {r.url: r for r in feeds.replay_rounds(log).collect()}
    assert (got["u503"].status, got["u503"].attempts, got["u503"].body) == (200, 2, "[1]")
    assert [(e.attempt, e.error) for e in got["u503"].errors] == [(1, "HTTP 503")]
    assert (got["u429"].status, got["u429"].attempts) == (200, 2)
    assert (got["u404"].status, got["u404"].attempts, [e.error for e in got["u404"].errors]) == (404, 1, ["HTTP 404"])
    assert (got["uto"].status, got["uto"].attempts) == (None, 3)
    assert [e.error for e in got["uto"].errors] == ["timeout"] * 3
    assert (got["ubad"].status, got["ubad"].attempts, got["ubad"].errors) == (200, 1, [])
    again = {r.url: r for r in feeds.replay_rounds(log, retry_all=True).collect()}
    assert (again["u404"].attempts, again["u503"].attempts) == (1, 2)


def py_rounds(log):
    out = []
    for url, g in log.sort_values(["requested_at", "response_id"]).groupby("url", sort=False):
        cur = None
        for row in g.itertuples():
            if row.attempt == 1:
                cur = [row]
                out.append((url, cur))
            elif cur is not None:
                cur.append(row)
    result = {}
    for url, tries in out:
        tries = tries[:3]
        made = []
        for tr in tries:
            made.append(tr)
            st = None if pd.isna(tr.http_status) else int(tr.http_status)
            if st is not None and not (st == 429 or st >= 500):
                break
        last = made[-1]
        st = None if pd.isna(last.http_status) else int(last.http_status)
        result[(url, tries[0].requested_at.to_pydatetime().replace(tzinfo=None))] = (st, len(made))
    return result


def py_upsert(records):
    """Apply records one by one, as the keyed table would."""
    table, nulls = {}, []
    for rec in records:
        if rec["address"] is None:
            nulls.append(dict(rec))
        elif rec["address"] in table:
            row = table[rec["address"]]
            for c in feeds.UPDATED_COLUMNS:
                row[c] = rec[c]
        else:
            table[rec["address"]] = dict(rec)
    return table, nulls


def _records(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in zip(feeds.NORMALIZED_COLUMNS, [
        "string", "string", "string", "string", "string", "string", "double", "double", "double", "int",
        "double", "timestamp", "timestamp", "timestamp", "boolean"]))
    return spark.createDataFrame(rows, "o1 int, o2 int, " + schema)


def _rec(o1, o2, address, name, chain=None, price=None):
    t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=o1)
    return (o1, o2, name, name.upper() if name else None, address, chain, None, None, price, None, None,
            None, None, t, None, t, None)


@pytest.mark.parametrize("broadcast", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_upsert_matches_sequential_application(spark, sf001, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    records = feeds.token_records(spark.read.parquet(f"{sf001}/feed_responses.parquet"))
    half = records.filter("requested_at < '2024-10-01'")
    rest = records.filter("requested_at >= '2024-10-01'")
    order = ("requested_at", "response_id", "pos")
    first = feeds.upsert(feeds.empty_tokens(spark), half, order)
    merged = feeds.upsert(first, rest, order).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ordered = [r.asDict() for r in records.orderBy("requested_at", "response_id", "pos").collect()]
    want, nulls = py_upsert(ordered)
    got = {r.address: r.asDict() for r in merged if r.address is not None}
    assert set(got) == set(want)
    for addr, row in want.items():
        for c in feeds.NORMALIZED_COLUMNS:
            assert got[addr][c] == row[c], (addr, c)
    assert sum(1 for r in merged if r.address is None) == len(nulls)
    ids = [r.id for r in merged]
    assert len(set(ids)) == len(ids)


def test_upsert_laws(spark):
    first = _records(spark, [_rec(1, 0, "a", "one", chain="sol", price=1.0), _rec(1, 1, None, "anon"),
                             _rec(1, 2, "a", "two", chain="eth", price=None)])
    t1 = feeds.upsert(feeds.empty_tokens(spark), first, ("o1", "o2")).cache()
    a = t1.filter("address = 'a'").first()
    assert (a.name, a.chain, a.price) == ("two", "sol", None)
    again = feeds.upsert(t1, first, ("o1", "o2"))
    assert again.filter("address = 'a'").first().asDict() == a.asDict()
    assert again.filter("address IS NULL").count() == 2
    later = _records(spark, [_rec(2, 0, "a", "three", chain="bsc", price=3.0)])
    t2 = feeds.upsert(t1, later, ("o1", "o2")).filter("address = 'a'").first()
    assert (t2.id, t2.name, t2.chain, t2.price) == (a.id, "three", "sol", 3.0)


def test_order_aware_upsert_ignores_batch_arrival_order(spark):
    rows = [_rec(1, 0, "a", "one", chain="sol"), _rec(2, 0, "a", "two", chain="eth"),
            _rec(3, 0, "b", "bee", chain="bsc"), _rec(4, 0, "a", "four", chain="x")]
    in_order = feeds.upsert(feeds.empty_tokens(spark), _records(spark, rows), ("o1", "o2"))
    late = feeds.upsert(feeds.empty_tokens(spark), _records(spark, rows[2:]), ("o1", "o2"), keep_order=True)
    both = feeds.upsert(late, _records(spark, rows[:2]), ("o1", "o2"), keep_order=True)
    def strip(df):
        return sorted(tuple(r[c] for c in feeds.NORMALIZED_COLUMNS) for r in df.collect())

    assert strip(both) == strip(in_order)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_posts_checks_agree_with_python(spark, request, root_name):
    from tidewater.plans import quality as qplans

    root = request.getfixturevalue(root_name)
    log = _log(root)
    ok = log[(log.http_status == 200) & (log.feed == "posts")]
    records = [rec for body in ok.body for rec in (py_unwrap(body) or []) if isinstance(rec, dict)]
    fields = list(dict.fromkeys(k for rec in records for k in rec))
    table = qplans.posts_table(spark, root)
    assert sorted(table.columns) == sorted(fields)
    report = qplans.validation_report(spark, root).first()
    assert report.row_count == len(records)
    assert report.column_count == len(fields)
    rows = [tuple(json.dumps(rec.get(f), sort_keys=True) for f in fields) for rec in records]
    assert report.no_duplicates == (len(set(rows)) == len(rows))


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_posts_table_checks_exactly(spark, request, root_name):
    from tidewater.plans import quality as qplans

    root = request.getfixturevalue(root_name)
    log = _log(root)
    ok = log[(log.http_status == 200) & (log.feed == "posts")]
    records = [rec for body in ok.body for rec in (py_unwrap(body) or []) if isinstance(rec, dict)]
    fields = list(dict.fromkeys(k for rec in records for k in rec))

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    text_fields = {f for f in fields if any(r.get(f) is not None and not is_int(r.get(f)) for r in records)}
    types = {r.column: (r.type, r.valid) for r in qplans.check_types(spark, root).collect()}
    for f in ("id", "userId"):
        if f in fields:
            want = ("string", False) if f in text_fields else ("bigint", True)
            assert types[f] == want
        else:
            assert f not in types

    def norm(v, f):
        if v is None:
            return None
        if f in text_fields:
            return v if isinstance(v, str) else json.dumps(v)
        return v

    ids = [norm(r.get("id"), "id") for r in records]
    u = qplans.check_unique_ids(spark, root).first()
    assert u.rows == len(records)
    if "id" in fields:
        assert u.distinct_ids == len({i for i in ids if i is not None})
        assert u.unique_ids == (None not in ids and len(set(ids)) == len(ids))
    req = qplans.check_required_columns(spark, root).first()
    missing = [f for f in ("id", "title", "body") if f not in fields]
    assert (req.has_required_columns, list(req.missing)) == (not missing, missing)
    assert req.no_empty_required == (not missing and all(r.get(f) is not None
                                                         for r in records for f in ("id", "title", "body")))
