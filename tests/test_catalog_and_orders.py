"""Catalog profiles and the repaired order source, against plain Python."""

from __future__ import annotations

import ast

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.operators.catalog import quoted_names
from tidewater.plans import customers


def test_quoted_names(spark):
    # Lists made up for the test.
    texts = ["['A', \"B's\", 'A']", "[]", None, "", r"['a\'b \"c\"', 'x, y', 'é']", "['" + "long " * 20_000 + "']"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(quoted_names(F.col("t"))).collect()]
    assert found == [list(dict.fromkeys(ast.literal_eval(t))) if t else [] for t in texts]


def test_clean_orders_pass_their_tests(spark, sf001, odd):
    for root in (sf001, odd):
        orders, people = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("shop_orders", "customers"))
        clean = customers.clean_orders(spark, root)
        rejected = spark.table("rejected_orders")
        assert quality.check_unique(clean, "order_id").isEmpty() and quality.check_not_null(clean, "order_id").isEmpty()
        assert quality.check_relationship(clean, "customer_id", people, "customer_id").isEmpty()
        kept, out = ({r.order_id for r in t.select("order_id").collect()} for t in (clean, rejected))
        known = {r.customer_id for r in people.collect()}
        expected = {r.order_id for r in orders.collect() if r.order_id is not None and (r.customer_id is None or r.customer_id in known)}
        assert kept == expected and not kept & out and kept | out == {r.order_id for r in orders.select("order_id").collect()}
        assert clean.exceptAll(orders).isEmpty() and clean.columns == orders.columns
        before = clean.cache().count()
        again = customers.clean_orders(spark, root, orders=clean, clean_table="cleaned_twice", reject_table="rejected_twice")
        assert again.count() == before and again.exceptAll(clean).isEmpty() and spark.table("rejected_twice").isEmpty()
        clean.unpersist()
