"""Sales analytics: DuckDB agreement, exact rounding, partition pruning."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidewater.operators import sales
from tidewater.plans import sales as plans

CASES = [
    (plans.revenue_by_region_segment, sales.REVENUE_BY_REGION_SEGMENT_SQL),
    (plans.conversion_by_salesperson, sales.CONVERSION_BY_SALESPERSON_SQL),
    (plans.partitioned_table, sales.PARTITIONED_COPY_SQL),
    (plans.revenue_in_close_range, sales.REVENUE_IN_FIRST_HALF_2024_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_duckdb(spark, request, root_name, plan, sql):
    root = request.getfixturevalue(root_name)
    assert_same(plan(spark, root), root, sql)


def _opps(spark, flags, person="p"):
    # Opportunity rows made up for the test; only the closed flags vary.
    rows = [(dt.date(2024, 1, 1), person, "lead", "seg", "r", dt.date(2024, 1, 31), 1.0, "Lead", 0.1, f, None, None)
            for f in flags]
    return spark.createDataFrame(rows, "entry_date date, salesperson string, lead_name string, segment string, "
                                       "region string, target_close date, forecasted_monthly_revenue double, "
                                       "opportunity_stage string, weighted_revenue double, closed_opportunity boolean, "
                                       "active_opportunity boolean, latest_status_entry boolean")


@pytest.mark.parametrize("flags,closed,rate", [
    ([True, False, False], 1, 33.33),
    ([True, True, False], 2, 66.67),
    ([True] + [False] * 31, 1, 3.13),
    ([True] + [False] * 7, 1, 12.5),
    ([None, None], 0, None),
    ([True, None, None], 1, 33.33),
])
def test_conversion_rate_rounds_half_up_from_exact_ratio(spark, flags, closed, rate):
    row = sales.conversion_by_salesperson(_opps(spark, flags)).first()
    assert (row.total_leads, row.closed_leads, row.conversion_rate_percent) == (len(flags), closed, rate)


def test_close_range_reads_only_partitions_in_range(spark, sf001, capsys):
    stored = plans.partitioned_table(spark, sf001)
    report = sales.revenue_in_close_range(stored, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    report.explain("formatted")
    plan = capsys.readouterr().out
    scan = plan[plan.index("Scan parquet"):]
    partition_filters = [line for line in scan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "2024-01-01" in partition_filters and "2024-06-30" in partition_filters
    assert "weighted_revenue" in scan and "lead_name" not in scan.split("ReadSchema")[1].splitlines()[0]


def test_partitioned_table_is_replaced_not_appended(spark, sf001):
    n1 = plans.partitioned_table(spark, sf001, table="sales_copy_twice").count()
    n2 = plans.partitioned_table(spark, sf001, table="sales_copy_twice").count()
    assert n1 == n2 == spark.read.parquet(f"{sf001}/opportunities.parquet").count()


def test_empty_range_gives_no_rows(spark, sf001):
    stored = plans.partitioned_table(spark, sf001)
    assert sales.revenue_in_close_range(stored, dt.date(1990, 1, 1), dt.date(1990, 2, 1)).count() == 0
