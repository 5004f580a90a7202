"""Quality checks: DuckDB agreement, and a passing and a failing case for each."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidewater.operators import profiling, quality
from tidewater.plans import quality as plans

CASES = [
    (plans.row_count, profiling.ROW_COUNTS_SQL),
    (plans.value_counts, profiling.ORDER_STATUS_COUNTS_SQL),
    (plans.check_unique, quality.REPEATED_ORDER_IDS_SQL),
    (plans.check_not_null, quality.CUSTOMERS_WITHOUT_EMAIL_SQL),
    (plans.check_relationship, quality.ORDERS_OF_UNKNOWN_CUSTOMERS_SQL),
    (plans.check_non_negative, quality.NEGATIVE_ORDER_AMOUNTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_duckdb(spark, request, root_name, plan, sql):
    root = request.getfixturevalue(root_name)
    assert_same(plan(spark, root), root, sql)


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(
        [(1, "a", 10, 1), (2, "b", 0, 1), (2, "b", None, 2), (None, "c", -1, 9), (None, "c", 5, None)],
        "id bigint, name string, amount int, parent bigint")


def test_unique(spark, small):
    assert [(r.unique_field, r.n_records) for r in quality.check_unique(small, "id").collect()] == [(2, 2)]
    assert quality.check_unique(small.filter("id = 1"), "id").count() == 0


def test_not_null(small):
    assert quality.check_not_null(small, "id").count() == 2
    assert quality.check_not_null(small, "name").count() == 0


def test_relationship(spark, small):
    parents = spark.createDataFrame([(1,), (2,), (2,)], "pid bigint")
    bad = quality.check_relationship(small, "parent", parents, "pid").collect()
    assert [r.parent for r in bad] == [9]
    assert quality.check_relationship(small.filter("parent < 3"), "parent", parents, "pid").count() == 0


def test_non_negative(small):
    assert [r.amount for r in quality.check_non_negative(small, "amount").collect()] == [-1]
    assert quality.check_non_negative(small.filter("amount >= 0"), "amount").count() == 0


def test_table_checks(spark, small):
    req = quality.check_required_columns(small, ["id", "name", "title"]).first()
    assert (req.has_required_columns, req.missing, req.no_empty_required) == (False, ["title"], False)
    req = quality.check_required_columns(small, ["name"]).first()
    assert (req.has_required_columns, req.missing, req.no_empty_required) == (True, [], True)
    ids = quality.check_unique_ids(small).first()
    assert (ids.rows, ids.distinct_ids, ids.unique_ids) == (5, 2, False)
    no_id = quality.check_unique_ids(small.drop("id")).first()
    assert (no_id.distinct_ids, no_id.unique_ids) == (None, False)
    dup = spark.createDataFrame([(1, None), (1, None), (1, None), (1, "x")], "a int, b string")
    d = quality.check_duplicate_rows(dup).first()
    assert (d.duplicate_rows, d.no_duplicates) == (2, False)
    assert quality.check_duplicate_rows(dup.limit(0)).first().duplicate_rows == 0


def test_types_and_report(spark):
    posts = spark.createDataFrame([("1", 2, "t", "b"), ("2", 2, "t", "b")], "id string, userId bigint, title string, body string")
    types = {r.column: (r.type, r.valid) for r in quality.check_types(posts).collect()}
    assert types == {"id": ("string", False), "userId": ("bigint", True)}
    rep = quality.validation_report(posts).first()
    assert (rep.row_count, rep.column_count, rep.no_duplicates, rep.valid_types, rep.status) == (2, 4, True, False, "valid")
    bad = quality.validation_report(posts.unionByName(posts)).first()
    assert (bad.unique_ids, bad.no_duplicates, bad.status) == (False, False, "invalid")
    empty = quality.validation_report(posts.limit(0)).first()
    assert (empty.row_count, empty.status) == (0, "valid")


def test_suite_keeps_going_after_a_failure(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, None, t), (1, "x", t)], "id bigint, name string, ts timestamp")
    tests = [quality.ColumnTest("t", "id", "unique"), quality.ColumnTest("t", "name", "not_null"),
             quality.ColumnTest("t", "id", "non_negative")]
    rows = {r.check: (r.failures, r.passed) for r in quality.check_suite(tests, {"t": df}).collect()}
    assert rows == {"unique": (1, False), "not_null": (1, False), "non_negative": (0, True)}
    with pytest.raises(quality.ChecksFailed):
        quality.assert_passed(quality.check_suite(tests, {"t": df}))


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_batched_suite_equals_tests_run_one_by_one(spark, request, root_name):
    from tidewater.plans.customers import MODEL_TABLE, MODEL_TESTS, customer_order_summary

    root = request.getfixturevalue(root_name)
    tables = {MODEL_TABLE: customer_order_summary(spark, root),
              "customers": spark.read.parquet(f"{root}/customers.parquet"),
              "shop_orders": spark.read.parquet(f"{root}/shop_orders.parquet")}
    batched = [tuple(r) for r in quality.check_suite(MODEL_TESTS, tables).collect()]
    single = [tuple(quality.failures(t, tables).first()) for t in MODEL_TESTS]
    assert batched == single
