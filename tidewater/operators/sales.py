"""Sales analytics over the CRM export ``opportunities`` (one row per status entry)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import safe_percent

#: Column renames of the partitioned sales copy.
PARTITIONED_RENAMES = {"entry_date": "created_date", "target_close": "target_close_date"}

#: Columns of the partitioned sales copy, in order.
PARTITIONED_COLUMNS = (
    "created_date", "salesperson", "lead_name", "segment", "region", "target_close_date",
    "forecasted_monthly_revenue", "opportunity_stage", "weighted_revenue", "closed_opportunity",
    "active_opportunity", "latest_status_entry",
)

#: Default target-close range of the revenue report.
DEFAULT_CLOSE_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def revenue_by_region_segment(opps: DataFrame) -> DataFrame:
    """Opportunity count and forecast and weighted revenue per (region, segment),
    highest forecast first (NULL last)."""
    return (
        opps.groupBy("region", "segment")
        .agg(F.count(F.lit(1)).alias("total_opportunities"),
             F.sum("forecasted_monthly_revenue").cast("double").alias("total_forecasted_revenue"),
             F.sum("weighted_revenue").cast("double").alias("total_weighted_revenue"))
        .orderBy(F.col("total_forecasted_revenue").desc_nulls_last())
    )


def conversion_by_salesperson(opps: DataFrame) -> DataFrame:
    """Rows, closed rows and closed share per salesperson, best first.

    The percentage is rounded half away from zero to two places from the exact
    ratio (:func:`safe_percent`). It is NULL when every flag of the salesperson
    is NULL.
    """
    closed = F.col("closed_opportunity")
    stats = opps.groupBy("salesperson").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(closed).alias("closed_leads"),
        F.sum(closed.cast("long")).alias("_closed_sum"),
    )
    rate = safe_percent(F.col("_closed_sum"), F.col("total_leads"))
    return (
        stats.select("salesperson", "total_leads", "closed_leads",
                     rate.alias("conversion_rate_percent"))
        .orderBy(F.col("conversion_rate_percent").desc_nulls_last())
    )


def partitioned_copy(opps: DataFrame) -> DataFrame:
    """The 12-column sales copy with entry_date and target_close renamed."""
    return opps.withColumnsRenamed(PARTITIONED_RENAMES).select(*PARTITIONED_COLUMNS)


def write_partitioned(copy: DataFrame, table: str | None = None, path: str | None = None) -> DataFrame:
    """Replace the partitioned table (one partition per target_close_date, NULL
    dates in their own); returns it read back.

    Rows are range-partitioned on the partition date and two text columns
    before writing, so each task writes few partitions and a date holding a
    large share of rows is split over several tasks instead of one.
    """
    spread = copy.repartitionByRange("target_close_date", "salesperson", "lead_name")
    writer = spread.write.mode("overwrite").partitionBy("target_close_date").format("parquet")
    spark = copy.sparkSession
    if table:
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        return spark.table(table).select(*PARTITIONED_COLUMNS)
    if not path:
        raise ValueError("give a table name or a path")
    writer.save(path)
    return spark.read.parquet(path).select(*PARTITIONED_COLUMNS)


def revenue_in_close_range(partitioned: DataFrame, start: dt.date = DEFAULT_CLOSE_RANGE[0],
                           end: dt.date = DEFAULT_CLOSE_RANGE[1]) -> DataFrame:
    """Count and weighted revenue per region for close dates in [start, end].

    The filter is on the partition column, so only partitions inside the range
    are listed and read.
    """
    return (
        partitioned.filter(F.col("target_close_date").between(F.lit(start), F.lit(end)))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("total_opportunities"),
             F.sum("weighted_revenue").cast("double").alias("total_weighted_revenue"))
        .orderBy(F.col("total_weighted_revenue").desc_nulls_last())
    )


# DuckDB statements of the sales reports over table ``opportunities``.

REVENUE_BY_REGION_SEGMENT_SQL = """
SELECT region, segment, COUNT(*) AS total_opportunities,
       SUM(forecasted_monthly_revenue) AS total_forecasted_revenue,
       SUM(weighted_revenue) AS total_weighted_revenue
FROM opportunities GROUP BY region, segment
ORDER BY total_forecasted_revenue DESC NULLS LAST
"""

CONVERSION_BY_SALESPERSON_SQL = """
SELECT salesperson, COUNT(*) AS total_leads,
       COUNT(CASE WHEN closed_opportunity THEN 1 END) AS closed_leads,
       CAST(CAST((SUM(CAST(closed_opportunity AS BIGINT)) * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(20,0))
            / 100 AS DOUBLE) AS conversion_rate_percent
FROM opportunities GROUP BY salesperson
ORDER BY conversion_rate_percent DESC NULLS LAST
"""

REVENUE_IN_FIRST_HALF_2024_SQL = """
SELECT region, COUNT(*) AS total_opportunities, SUM(weighted_revenue) AS total_weighted_revenue
FROM opportunities WHERE target_close BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY region ORDER BY total_weighted_revenue DESC NULLS LAST
"""

PARTITIONED_COPY_SQL = """
SELECT entry_date AS created_date, salesperson, lead_name, segment, region,
       target_close AS target_close_date, forecasted_monthly_revenue, opportunity_stage,
       weighted_revenue, closed_opportunity, active_opportunity, latest_status_entry
FROM opportunities
"""
