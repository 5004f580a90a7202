"""HR reports: DuckDB statements agree with the operators, and orders hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewater.functions.patterns import like_term
from tidewater.operators import hr
from tidewater.plans import hr as plans

CASES = [
    (plans.employee_directory, hr.EMPLOYEE_DIRECTORY_SQL),
    (plans.hire_date_range, hr.HIRE_DATE_RANGE_SQL),
    (plans.distinct_values, hr.DISTINCT_DEPARTMENT_NAMES_SQL),
    (plans.department_stats, hr.DEPARTMENT_STATS_SQL),
    (plans.headcount_by_department, hr.HEADCOUNT_BY_DEPARTMENT_SQL),
    (plans.headcount_by_name, hr.HEADCOUNT_BY_NAME_SQL),
    (plans.department_profile, hr.DEPARTMENT_PROFILE_SQL),
    (plans.department_recent_hires, hr.DEPARTMENT_RECENT_HIRES_SQL),
    (plans.employee_department_window, hr.EMPLOYEE_DEPARTMENT_WINDOW_SQL),
    (plans.table_scan, hr.EMPLOYEE_COLUMNS_SCAN_SQL),
    (plans.filter_equals, hr.DEPARTMENT_ONE_STAFF_SQL),
    (plans.filter_compound, hr.RECENT_ENGINEERING_MARKETING_SQL),
    (plans.search_like, hr.SEARCH_LIKE_NG_SQL),
    (plans.search_ilike, hr.SEARCH_ILIKE_NGUY_SQL),
    (plans.filter_in, hr.ENGINEERING_AND_SALES_STAFF_SQL),
    (plans.filter_between, hr.HIRED_IN_2024_SQL),
    (plans.lookup_by_key, hr.FIRST_THOUSAND_DETAILS_SQL),
    (plans.sort_multi_key, hr.EMPLOYEES_BY_NAME_SQL),
    (plans.newest_employees, hr.NEWEST_TEN_EMPLOYEES_SQL),
    (plans.paginate, hr.FIRST_PAGE_BY_HIRE_DATE_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, plan, sql):
    assert_same(plan(spark, sf001), sf001, sql)


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, plan, sql):
    assert_same(plan(spark, odd), odd, sql)


def _emp(spark, rows):
    return spark.createDataFrame(rows, "id bigint, first_name string, last_name string, email string, "
                                       "department_id bigint, hire_date date, created_at timestamp, "
                                       "updated_at timestamp")


def _dept(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, created_at timestamp, updated_at timestamp")


T0 = dt.datetime(2020, 1, 1)


def test_like_term_escapes():
    assert like_term("Ng") == "Ng"
    assert like_term("a%b_c") == "a%b_c"
    assert like_term(r"50\%") == r"50\%"
    assert like_term(r"a\_b") == r"a\_b"
    assert like_term(r"a\\b") == r"a\\b"
    assert like_term(r"a\qb") == "aqb"
    assert like_term("end\\") == "end\\\\"


def test_search_terms_with_wildcards_and_backslashes(spark):
    # Names made up for the test.
    emps = _emp(spark, [
        (1, "Ann", "100%", "a@x", 1, None, T0, T0),
        (2, "Bob", "100x", "b@x", 1, None, T0, T0),
        (3, "Cy", "a_b", "c@x", 1, None, T0, T0),
        (4, "Di", "axb", "d@x", 1, None, T0, T0),
        (5, None, None, None, 1, None, T0, T0),
    ])
    got = {r.first_name for r in hr.search_like(emps, r"100\%").collect()}
    assert got == {"Ann"}
    assert {r.first_name for r in hr.search_like(emps, "100%").collect()} == {"Ann", "Bob"}
    assert {r.first_name for r in hr.search_like(emps, r"a\_b").collect()} == {"Cy"}
    assert {r.first_name for r in hr.search_like(emps, "a_b").collect()} == {"Cy", "Di"}
    assert {r.first_name for r in hr.search_like(emps, r"\D").collect()} == {"Di"}


def test_search_ilike_ignores_term_case(spark, sf001):
    lower = plans.search_ilike(spark, sf001, "nguy").collect()
    upper = plans.search_ilike(spark, sf001, "NGUY").collect()
    assert lower == upper and len(lower) > 0


def test_sort_orders_by_code_point_with_nulls_last(spark):
    emps = _emp(spark, [
        (1, "Minh", "Nguyễn", None, 1, None, T0, T0),
        (2, " Minh", "Nguyễn", None, 1, None, T0, T0),
        (3, "A", "NGUYỄN", None, 1, None, T0, T0),
        (4, "Z", None, None, 1, None, T0, T0),
    ])
    got = [(r.first_name, r.last_name) for r in hr.sort_multi_key(emps).collect()]
    assert got == [("A", "NGUYỄN"), (" Minh", "Nguyễn"), ("Minh", "Nguyễn"), ("Z", None)]


def test_newest_employees_puts_null_dates_first_and_breaks_ties_by_id(spark):
    d = _dept(spark, [(1, "Sales", T0, T0), (2, "Sales", T0, T0)])
    emps = _emp(spark, [
        (5, "e", "e", None, 1, dt.date(2024, 1, 1), T0, T0),
        (4, "d", "d", None, 2, dt.date(2024, 1, 1), T0, T0),
        (3, "c", "c", None, 1, None, T0, T0),
        (2, "b", "b", None, 1, dt.date(2023, 1, 1), T0, T0),
        (1, "a", "a", None, 9, dt.date(2030, 1, 1), T0, T0),
    ])
    got = [r.id for r in hr.newest_employees(emps, d, limit=3).collect()]
    assert got == [3, 4, 5]
    assert [r.id for r in hr.newest_employees(emps, d, limit=10, department_name="Sales").collect()] == [3, 4, 5, 2]


def test_paginate_validates_and_pages(spark):
    emps = _emp(spark, [(i, f"f{i}", f"l{i}", None, 1, dt.date(2024, 1, i % 3 + 1), T0, T0) for i in range(1, 8)])
    with pytest.raises(ValueError):
        hr.paginate(emps, sort_by="salary")
    with pytest.raises(ValueError):
        hr.paginate(emps, direction="sideways")
    page = [r.id for r in hr.paginate(emps, limit=3, offset=2, sort_by="hire_date", direction="asc").collect()]
    assert page == [1, 4, 7]
    assert hr.paginate(emps, limit=3, offset=50).count() == 0


def test_filter_in_with_empty_list_gives_no_rows(spark, sf001):
    assert plans.filter_in(spark, sf001, names=[]).count() == 0


def test_filter_between_with_start_after_end_is_empty(spark, sf001):
    assert plans.filter_between(spark, sf001, dt.date(2024, 6, 1), dt.date(2024, 1, 1)).count() == 0


def test_table_scan_rejects_unknown_columns(spark, sf001):
    with pytest.raises(ValueError):
        plans.table_scan(spark, sf001, columns=["id", "salary"])


def test_recent_hires_cutoff_counts_the_boundary_day(spark):
    d = _dept(spark, [(1, "Ops", T0, T0)])
    emps = _emp(spark, [
        (1, "a", "a", None, 1, dt.date(2024, 1, 1), T0, T0),
        (2, "b", "b", None, 1, dt.date(2023, 12, 31), T0, T0),
        (3, "c", "c", None, 1, dt.date(2024, 12, 1), T0, T0),
        (4, "d", "d", None, 1, dt.date(2026, 1, 1), T0, T0),
        (5, "e", "e", None, 1, None, T0, T0),
    ])
    row = hr.department_recent_hires(emps, d).first()
    assert (row.total_employees, row.hired_last_year, row.hired_last_month) == (5, 3, 2)


def test_window_report_figures_cover_whole_department(spark, sf001):
    df = plans.employee_department_window(spark, sf001)
    per_dept = df.groupBy("department_id").agg(
        F.countDistinct("dept_employee_count").alias("n"), F.count("*").alias("rows"),
        F.first("dept_employee_count").alias("c"))
    assert per_dept.filter("n != 1 OR rows != c").count() == 0


def test_cutoffs_ignore_the_driver_time_zone(spark, sf001):
    import os
    import time

    want = [tuple(r) for r in plans.department_recent_hires(spark, sf001).collect()]
    old = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Ho_Chi_Minh"
    time.tzset()
    try:
        got = [tuple(r) for r in plans.department_recent_hires(spark, sf001).select(
            "department_id", "hired_last_year", "hired_last_month").collect()]
    finally:
        if old is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = old
        time.tzset()
    assert got == [(w[0], w[5], w[6]) for w in want]


def test_staff_list_names_and_order(spark, sf001):
    import pandas as pd

    people, places = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("employees", "departments"))
    both = people.merge(places[["id", "name"]], left_on="department_id", right_on="id")
    want = both.sort_values(["name", "last_name", "id_x"])[["first_name", "last_name", "name"]]
    found = plans.staff_list(spark, sf001)
    assert found.columns == ["First Name", "Last Name", "Department"]
    assert [tuple(r) for r in found.collect()] == list(want.itertuples(index=False, name=None))
