"""The tokens' daily market table against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.operators.market import market_days


def test_growth_skips_empty_days_and_closes_of_zero(spark):
    rows = [("a", 1, 2.0), ("a", 1, 4.0), ("a", 5, 0.0), ("a", 6, 3.0), ("a", 7, None), (None, 7, 1.0), ("A", 6, 9.0)]
    records = spark.createDataFrame(
        [(a, cap, t := dt.datetime(2024, 3, day, 12), t, i, 0) for i, (a, day, cap) in enumerate(rows)],
        "address string, market_cap double, fetch_time timestamp, requested_at timestamp, response_id long, pos int")
    found = market_days(records).orderBy("address", "day").collect()
    assert [(r.address, r.day.day, r.close, r.growth) for r in found] == [
        ("A", 6, 9.0, None), ("a", 1, 4.0, None), ("a", 5, 0.0, 0.0), ("a", 6, 3.0, None)]
    assert market_days(records.limit(0)).isEmpty()
