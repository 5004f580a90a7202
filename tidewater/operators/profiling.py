"""Table profiles: row counts and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: (table, row_count); an empty table gives 0.

    Each count is a global aggregate over the table's scan with no column
    read, so Parquet answers it from row-group metadata.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table"), F.col("row_count").cast("bigint").alias("row_count"))
        for name, df in tables.items()]
    if not parts:
        return SparkSession.active().createDataFrame([], "table string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is a group of its own)."""
    return (df.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("value").cast("string").alias("value"), "count"))


ROW_COUNTS_SQL = """
SELECT 'departments' AS "table", COUNT(*) AS row_count FROM departments
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'opportunities', COUNT(*) FROM opportunities
UNION ALL SELECT 'feed_responses', COUNT(*) FROM feed_responses
UNION ALL SELECT 'topic_messages', COUNT(*) FROM topic_messages
UNION ALL SELECT 'tracks', COUNT(*) FROM tracks
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT status AS value, COUNT(*) AS count FROM shop_orders GROUP BY status
"""
