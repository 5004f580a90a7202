"""Parquet tables kept one file (or folder) per table under a root folder."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The eight raw tables of the HR, shop, sales, feed, broker and catalog domains.
RAW_TABLES = (
    "departments",
    "employees",
    "customers",
    "shop_orders",
    "opportunities",
    "feed_responses",
    "topic_messages",
    "tracks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; a column list is pruned at the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, root: str, names: Sequence[str] = RAW_TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def point_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Make catalog table ``name`` read the Parquet files at ``location``, which hold the
    rows of ``df``; returns the table. A table of that name changes over at once and its
    earlier files stay where they are."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


class TableState(NamedTuple):
    existed: bool
    rows: int


def ensure_table(spark: SparkSession, name: str, schema: str, location: str | None = None) -> TableState:
    """Create the typed Parquet table ``name`` if it is absent (at ``location``
    when given); report whether it existed before and its row count."""
    existed = spark.catalog.tableExists(name)
    if not existed:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{where}")
    return TableState(existed, spark.table(name).count())


def latest_version(spark: SparkSession, path: str) -> tuple[int | None, DataFrame | None]:
    """The highest ``version=N`` snapshot under ``path`` and its rows (perhaps none),
    or (None, None) without any snapshot. The version comes from folder names, so
    earlier snapshots are not read."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return None, None
    versions = [int(found[1]) for name in files if (found := re.match(r".*/version=(\d+)/", name))]
    if not versions:
        return None, None
    return max(versions), spark.read.parquet(f"{path}/version={max(versions)}")


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as snapshot ``version=<version>`` under ``path`` (never over
    an existing one) and return it read back."""
    target = f"{path}/version={version}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)
