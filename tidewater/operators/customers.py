"""Customer model: order statistics per customer, kept as a named table.

The model aggregates orders before joining them to customers, so the join sees
one row per customer whatever the order volume. The partial (map-side)
aggregation collapses a wholesale account holding a tenth of all orders into one
row per task before the shuffle, so that account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir

#: Columns of the customer model, in output order.
SUMMARY_COLUMNS = (
    "customer_id", "name", "email", "order_count", "total_spent",
    "avg_order_value", "first_order_date", "most_recent_order",
)

#: The status that removes an order from the model. The comparison is exact, so
#: variants such as 'Cancelled' still count, and a NULL status drops the order.
CANCELLED = "cancelled"


def counted_orders(orders: DataFrame) -> DataFrame:
    """Orders that enter the model: status differs from 'cancelled' (NULL drops)."""
    return orders.filter((F.col("status") != F.lit(CANCELLED)) & F.col("customer_id").isNotNull())


def order_stats(orders: DataFrame) -> DataFrame:
    """Count, total, mean and first/last date of counted orders per customer_id."""
    return (
        counted_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_spent"),
            F.avg("amount").alias("avg_order_value"),
            F.min("created_at").alias("first_order_date"),
            F.max("created_at").alias("most_recent_order"),
        )
    )


def _zero_if_null(col: str, type_name: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(type_name).alias(col)


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with the statistics of their non-cancelled orders.

    Customers without counted orders get order_count 0 and total_spent 0, with
    NULL average and dates. Orders of unknown customers appear nowhere. The
    average is a decimal(22,6) rounded half up; the total is decimal(28,2).
    """
    stats = order_stats(orders)
    joined = customers.select("customer_id", "name", "email").join(stats, "customer_id", "left")
    return joined.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "name",
        "email",
        _zero_if_null("order_count", "bigint"),
        _zero_if_null("total_spent", "decimal(28,2)"),
        F.col("avg_order_value").cast("decimal(22,6)").alias("avg_order_value"),
        F.col("first_order_date").cast("timestamp").alias("first_order_date"),
        F.col("most_recent_order").cast("timestamp").alias("most_recent_order"),
    )


def sort_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` once per ``order_id``, with ``accepted``: whether the order has an id and
    its customer, if it names one, is in ``customers``. Rows that share an id are copies;
    orders without an id are all kept apart.

    The ids that orders name and ``customers`` lacks are written to the shared folder
    first, so that Spark knows how few they are and neither moves nor sorts the orders to
    look them up. Copies are dropped after the shuffle only, as most orders have none."""
    folder = run_dir(orders.sparkSession, "unknown-customers")
    named = orders.select("customer_id").filter("customer_id is not null").distinct()
    named.join(customers.select("customer_id"), "customer_id", "left_anti").write.parquet(folder)
    unknown = orders.sparkSession.read.parquet(folder).select(F.col("customer_id").alias("unknown"))
    once = (orders.filter("order_id is not null").repartition("order_id").dropDuplicates(["order_id"])
            .union(orders.filter("order_id is null")))
    accepted = F.col("order_id").isNotNull() & F.col("unknown").isNull()
    return once.join(unknown, F.col("customer_id") == F.col("unknown"), "left").select(*orders.columns, accepted.alias("accepted"))


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Keep ``df`` under ``name`` for later models to read with ``spark.table``.

    ``kind='table'`` replaces a catalog table (stored at ``path`` when given,
    else in the warehouse); ``kind='view'`` registers a temporary view.
    """
    spark: SparkSession = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.mode("overwrite").format("parquet")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    else:
        raise ValueError(f"unknown materialization {kind!r}; use 'table' or 'view'")
    return spark.table(name)


#: DuckDB statement of the customer model over tables ``customers`` and
#: ``shop_orders``. The mean is rounded half up in exact integer arithmetic on
#: cents, as the decimal average of the model does.
CUSTOMER_ORDER_SUMMARY_SQL = """
WITH stats AS (
  SELECT customer_id,
         COUNT(*) AS order_count,
         SUM(amount) AS total_spent,
         CAST(SUM(amount) * 100 AS HUGEINT) AS cents,
         COUNT(amount) AS n_amounts,
         MIN(created_at) AS first_order_date,
         MAX(created_at) AS most_recent_order
  FROM shop_orders
  WHERE status <> 'cancelled' AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT c.customer_id,
       c.name,
       c.email,
       CAST(COALESCE(s.order_count, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(s.total_spent, 0) AS DECIMAL(28,2)) AS total_spent,
       CAST(CASE WHEN s.n_amounts > 0 THEN
              CAST(SIGN(s.cents) * ((ABS(s.cents) * 20000 + s.n_amounts) // (2 * s.n_amounts)) AS DECIMAL(38,0))
              / 1000000 END AS DECIMAL(22,6)) AS avg_order_value,
       s.first_order_date,
       s.most_recent_order
FROM customers c LEFT JOIN stats s ON c.customer_id = s.customer_id
"""
