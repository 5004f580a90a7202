"""Customer model jobs: build ``transformed_orders`` and run its data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import job, run_dir, table_location

from tidewater.operators import customers as model
from tidewater.operators.quality import ColumnTest, assert_passed, check_suite as run_suite
from tidewater.sources.tables import point_table, read_table

#: Name under which the customer model is kept for later models and tests.
MODEL_TABLE = "transformed_orders"

#: The 14 declared data tests of the customer model and its two sources.
MODEL_TESTS = (
    ColumnTest(MODEL_TABLE, "customer_id", "unique"),
    ColumnTest(MODEL_TABLE, "customer_id", "not_null"),
    ColumnTest(MODEL_TABLE, "name", "not_null"),
    ColumnTest(MODEL_TABLE, "email", "not_null"),
    ColumnTest(MODEL_TABLE, "email", "unique"),
    ColumnTest(MODEL_TABLE, "total_spent", "not_null"),
    ColumnTest(MODEL_TABLE, "total_spent", "non_negative"),
    ColumnTest(MODEL_TABLE, "order_count", "not_null"),
    ColumnTest(MODEL_TABLE, "order_count", "non_negative"),
    ColumnTest("customers", "customer_id", "unique"),
    ColumnTest("customers", "customer_id", "not_null"),
    ColumnTest("shop_orders", "order_id", "unique"),
    ColumnTest("shop_orders", "order_id", "not_null"),
    ColumnTest("shop_orders", "customer_id", "relationship", "customers", "customer_id"),
)


@job
def customer_order_summary(spark: SparkSession, root: str, table_name: str = MODEL_TABLE,
                           path: str | None = None) -> DataFrame:
    """Build the customer model from ``customers`` and ``shop_orders`` and keep it
    as table ``table_name`` (replacing an earlier build); returns the stored table."""
    built = model.customer_order_summary(read_table(spark, root, "customers"),
                                         read_table(spark, root, "shop_orders"))
    return model.materialize(built, table_name, "table", path or table_location(spark, table_name))


@job
def clean_orders(spark: SparkSession, root: str, orders: DataFrame | None = None, clean_table: str = "clean_orders",
                 reject_table: str = "rejected_orders") -> DataFrame:
    """Make the order source pass its declared tests: surplus copies are dropped, and
    orders of unknown customers go to table ``reject_table``. The others are kept as table
    ``clean_table``, on which the tests are run; it is returned. Both tables replace those
    of the last run. ``orders`` are the source's rows unless given."""
    orders, customers = read_table(spark, root, "shop_orders") if orders is None else orders, read_table(spark, root, "customers")
    folder = run_dir(spark, "clean-orders")
    # Each task keeps a file open for both values, so that it need not sort its orders by them.
    writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    try:
        model.sort_orders(orders, customers).write.partitionBy("accepted").parquet(folder)
    finally:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", writers)
    clean, _ = (point_table(orders, name, f"{folder}/accepted={value}") for name, value in ((clean_table, "true"), (reject_table, "false")))
    tests = [t for t in MODEL_TESTS if t.table == "shop_orders"]
    assert_passed(run_suite(tests, {"shop_orders": clean, "customers": customers}))
    return clean


@job
def check_suite(spark: SparkSession, root: str, fail_on_error: bool = False,
                path: str | None = None) -> DataFrame:
    """Build and store the model, then run all 14 tests; one row per test.

    With ``fail_on_error`` the run raises after computing the full report when
    any test failed.
    """
    stored = customer_order_summary(spark, root, MODEL_TABLE, path)
    tables = {
        MODEL_TABLE: stored,
        "customers": read_table(spark, root, "customers"),
        "shop_orders": read_table(spark, root, "shop_orders"),
    }
    report = run_suite(MODEL_TESTS, tables)
    if fail_on_error:
        report = report.cache()
        assert_passed(report)
    return report
