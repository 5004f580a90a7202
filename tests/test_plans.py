"""Physical plans: top-N without a full sort, no Python in SQL-shaped reports,
filters and partial aggregation at the scan."""

from __future__ import annotations

import pytest

from tidewater.plans import customers, hr, quality, sales

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("plan", [
    hr.employee_directory, hr.department_stats, hr.department_recent_hires, hr.employee_department_window,
    hr.search_ilike, customers.customer_order_summary, quality.check_relationship, quality.value_counts,
    sales.revenue_by_region_segment, sales.conversion_by_salesperson,
])
def test_reports_run_without_python(spark, sf001, capsys, plan):
    text = _plan(plan(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_model_filters_at_the_scan_and_aggregates_map_side(spark, sf001, capsys):
    from tidewater.operators.customers import customer_order_summary

    model = customer_order_summary(spark.read.parquet(f"{sf001}/customers.parquet"),
                                   spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    text = _plan(model, capsys)
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,cancelled)), IsNotNull(customer_id)]" in text
    assert "partial_count" in text and "partial_sum" in text
    assert "ReadSchema: struct<customer_id:bigint,status:string,amount:decimal(18,2),created_at:timestamp>" in text


def test_hot_child_key_is_split_by_adaptive_execution(spark, capsys):
    from contextlib import contextmanager

    from pyspark.sql import functions as F

    from tidewater.operators.quality import check_relationship

    @contextmanager
    def settings(values):
        old = {k: spark.conf.get(k, None) for k in values}
        for k, v in values.items():
            spark.conf.set(k, v)
        try:
            yield
        finally:
            for k, v in old.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)

    small_cluster = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(small_cluster):
        # One customer places a third of all orders (made-up rows for the test).
        orders = spark.range(300000).select(
            F.col("id").alias("order_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("customer_id"))
        customers = spark.range(1, 4000).select(F.col("id").alias("customer_id"))
        orphans = check_relationship(orders, "customer_id", customers, "customer_id")
        assert len(orphans.collect()) == 40080
        orphans.explain()
        text = capsys.readouterr().out
    assert "SortMergeJoin(skew=true)" in text


def test_orders_are_not_sorted_to_look_up_their_customers(spark, capsys):
    from tidewater.operators.customers import sort_orders

    people = spark.range(200_000).withColumnRenamed("id", "customer_id")
    orders = spark.range(100_000).selectExpr("id % 50000 order_id", "id % 50000 * 5 customer_id", "'paid' status")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500000")
    try:
        found = sort_orders(orders, people)
        text = _plan(found, capsys)
        counts = {r.accepted: r["count"] for r in found.groupBy("accepted").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert counts == {True: 40_000, False: 10_000}
