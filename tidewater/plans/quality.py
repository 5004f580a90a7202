"""Data-quality and profiling jobs over the shop tables and the posts feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import feeds, profiling, quality
from tidewater.session import exact_names, job, run_dir
from tidewater.sources.tables import RAW_TABLES, read_table
from tidewater.functions import json as J


@job
def row_count(spark: SparkSession, root: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    return profiling.row_counts({name: read_table(spark, root, name) for name in tables})


@job
def value_counts(spark: SparkSession, root: str, table: str = "shop_orders",
                 column: str = "status") -> DataFrame:
    return profiling.value_counts(read_table(spark, root, table), column)


@job
def check_unique(spark: SparkSession, root: str, table: str = "shop_orders",
                 column: str = "order_id") -> DataFrame:
    return quality.check_unique(read_table(spark, root, table), column)


@job
def check_not_null(spark: SparkSession, root: str, table: str = "customers",
                   column: str = "email") -> DataFrame:
    return quality.check_not_null(read_table(spark, root, table), column)


@job
def check_relationship(spark: SparkSession, root: str, child: str = "shop_orders",
                       child_column: str = "customer_id", parent: str = "customers",
                       parent_column: str = "customer_id") -> DataFrame:
    return quality.check_relationship(read_table(spark, root, child), child_column,
                                      read_table(spark, root, parent), parent_column)


@job
def check_non_negative(spark: SparkSession, root: str, table: str = "shop_orders",
                       column: str = "amount") -> DataFrame:
    return quality.check_non_negative(read_table(spark, root, table), column)


def posts_table(spark: SparkSession, root: str) -> DataFrame:
    """The posts records table: every record of every 200 'posts' response, one
    column per field seen anywhere (bigint when all values are integers)."""
    log = read_table(spark, root, "feed_responses")
    recs = J.unwrap(feeds.token_responses(log, "posts"), keep=("response_id",), with_raw=True)
    return feeds.records_table(recs.filter("status = 'ok'"))


@job
@exact_names
def check_required_columns(spark: SparkSession, root: str,
                           required: Sequence[str] = ("id", "title", "body")) -> DataFrame:
    return quality.check_required_columns(posts_table(spark, root), required)


@job
@exact_names
def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_ids(posts_table(spark, root))


@job
@exact_names
def check_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicate_rows(posts_table(spark, root))


@job
@exact_names
def check_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_types(posts_table(spark, root))


#: Columns of a validation report.
REPORT_SCHEMA = ("row_count bigint, column_count int, has_required_columns boolean, "
                 "no_empty_required boolean, unique_ids boolean, no_duplicates boolean, "
                 "valid_types boolean, status string")


@job
@exact_names
def validation_report(spark: SparkSession, root: str, required: Sequence[str] = ("id", "title", "body"),
                      report_path: str | None = None, fail_on_invalid: bool = False) -> DataFrame:
    """Validate the posts records table; the one-row report is written as JSON
    (to ``report_path``, by default a fresh folder of the shared checkpoint
    folder) and, with ``fail_on_invalid``, an invalid verdict raises after it."""
    path = report_path or run_dir(spark, "posts-validation")
    quality.validation_report(posts_table(spark, root), required).coalesce(1).write.mode(
        "errorifexists").json(path)
    report = spark.read.schema(REPORT_SCHEMA).json(path)
    if fail_on_invalid and not report.filter("status = 'valid'").count():
        raise quality.ChecksFailed(f"the posts records are invalid (report at {path})")
    return report

