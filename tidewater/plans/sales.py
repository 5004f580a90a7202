"""Sales analytics jobs over the ``opportunities`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import sales
from tidewater.session import job, table_location
from tidewater.sources.tables import read_table

#: Catalog table holding the partitioned sales copy.
PARTITIONED_TABLE = "opportunities_by_close_date"


@job
def revenue_by_region_segment(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_region_segment(read_table(spark, root, "opportunities"))


@job
def conversion_by_salesperson(spark: SparkSession, root: str) -> DataFrame:
    return sales.conversion_by_salesperson(read_table(spark, root, "opportunities"))


@job
def partitioned_table(spark: SparkSession, root: str, table: str = PARTITIONED_TABLE) -> DataFrame:
    """Replace the partitioned sales copy and return it read back."""
    copy = sales.partitioned_copy(read_table(spark, root, "opportunities"))
    return sales.write_partitioned(copy, table=table, path=table_location(spark, table))


@job
def revenue_in_close_range(spark: SparkSession, root: str,
                           start: dt.date = sales.DEFAULT_CLOSE_RANGE[0],
                           end: dt.date = sales.DEFAULT_CLOSE_RANGE[1],
                           table: str = PARTITIONED_TABLE) -> DataFrame:
    """Revenue per region for a close-date range, read from a freshly rebuilt
    partitioned table so that only the partitions in range are scanned."""
    stored = partitioned_table(spark, root, table)
    return sales.revenue_in_close_range(stored, start, end)
