"""Customer model: DuckDB agreement, NULL and cancellation rules, data tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.compare import assert_same, duck
from tidewater.operators import customers
from tidewater.operators.quality import ChecksFailed, assert_passed
from tidewater.plans import customers as plans


def test_model_matches_duckdb(spark, sf001):
    assert_same(plans.customer_order_summary(spark, sf001), sf001, customers.CUSTOMER_ORDER_SUMMARY_SQL)


def test_model_matches_duckdb_on_odd_rows(spark, odd):
    assert_same(plans.customer_order_summary(spark, odd), odd, customers.CUSTOMER_ORDER_SUMMARY_SQL)


def test_model_is_kept_as_a_table(spark, sf0001):
    plans.customer_order_summary(spark, sf0001)
    assert spark.table("transformed_orders").count() == spark.read.parquet(f"{sf0001}/customers.parquet").count()


def test_cancellation_nulls_and_fills(spark):
    # Customers and orders made up for the test, with the odd cases of the model.
    t = dt.datetime(2024, 1, 1)
    cust = spark.createDataFrame(
        [(1, "A", "a@x", t), (2, "B", None, t), (3, "C", "c@x", t)],
        "customer_id bigint, name string, email string, created_at timestamp")
    orders = spark.createDataFrame([
        (1, 1, "completed", Decimal("10.00"), t),
        (2, 1, "cancelled", Decimal("99.00"), t),
        (3, 1, "Cancelled", Decimal("5.00"), t + dt.timedelta(days=1)),
        (4, 1, None, Decimal("7.00"), t),
        (5, 1, "pending", None, t - dt.timedelta(days=1)),
        (6, 2, "completed", None, t),
        (7, 9, "completed", Decimal("1.00"), t),
        (8, None, "completed", Decimal("1.00"), t),
        (9, 3, "refunded", Decimal("-3.00"), t),
        (10, 3, "completed", Decimal("0.01"), t),
        (11, 3, "completed", Decimal("0.01"), t),
    ], "order_id bigint, customer_id bigint, status string, amount decimal(18,2), created_at timestamp")
    got = {r.customer_id: r for r in customers.customer_order_summary(cust, orders).collect()}
    assert got[1].order_count == 3
    assert got[1].total_spent == Decimal("15.00")
    assert got[1].avg_order_value == Decimal("7.500000")
    assert got[1].first_order_date == t - dt.timedelta(days=1)
    assert got[1].most_recent_order == t + dt.timedelta(days=1)
    assert got[2].order_count == 1 and got[2].total_spent == Decimal("0.00") and got[2].avg_order_value is None
    assert got[3].total_spent == Decimal("-2.98")
    assert got[3].avg_order_value == Decimal("-0.993333")
    assert len(got) == 3


def test_average_rounds_half_up(spark):
    t = dt.datetime(2024, 1, 1)
    cust = spark.createDataFrame([(1, "A", "a", t)], "customer_id bigint, name string, email string, created_at timestamp")
    amounts = [Decimal("0.01")] + [Decimal("0.00")] * 31
    orders = spark.createDataFrame([(i, 1, "completed", a, t) for i, a in enumerate(amounts)],
                                   "order_id bigint, customer_id bigint, status string, amount decimal(18,2), created_at timestamp")
    row = customers.customer_order_summary(cust, orders).first()
    assert row.avg_order_value == Decimal("0.000313")


def test_check_suite_reports_all_fourteen_tests(spark, sf001):
    report = plans.check_suite(spark, sf001)
    rows = {(r.table, r.column, r.check): r for r in report.collect()}
    assert len(rows) == 14
    con = duck(sf001)
    dup_emails = con.execute(
        "SELECT COUNT(*) FROM (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)"
    ).fetchone()[0]
    orphans = con.execute(
        "SELECT COUNT(*) FROM shop_orders o WHERE customer_id IS NOT NULL AND customer_id NOT IN "
        "(SELECT customer_id FROM customers)").fetchone()[0]
    dup_orders = con.execute(
        "SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1)").fetchone()[0]
    assert rows[("transformed_orders", "email", "unique")].failures == dup_emails
    assert rows[("shop_orders", "customer_id", "relationship")].failures == orphans
    assert rows[("shop_orders", "order_id", "unique")].failures == dup_orders
    assert rows[("transformed_orders", "customer_id", "unique")].passed
    for r in rows.values():
        assert r.passed == (r.failures == 0)
    try:
        assert_passed(report)
        raised = False
    except ChecksFailed:
        raised = True
    assert raised == any(not r.passed for r in rows.values())


def test_materialize_as_view_or_table(spark, scratch):
    import pytest

    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert customers.materialize(df, "model_view_probe", "view").count() == 1
    assert spark.table("model_view_probe").count() == 1
    assert customers.materialize(df, "model_table_probe", "table", f"{scratch}/t").count() == 1
    with pytest.raises(ValueError):
        customers.materialize(df, "x", "cube")
