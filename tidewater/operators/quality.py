"""Data-quality checks.

Row checks (``check_unique``, ``check_not_null``, ``check_relationship``,
``check_non_negative``) return the offending rows; a check passes when its result
is empty. Table checks (``check_required_columns`` to ``validation_report``)
return one summary row. ``check_suite`` runs a declared list of column tests and
reports the failures of each, one row per test.

Every check is a lazy DataFrame: nothing is collected to the driver, and the
summaries are global aggregates, so they return one row even for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty or blank text is not NULL)."""
    return df.filter(F.col(column).isNull())


def check_relationship(child: DataFrame, child_column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (NULL keys pass).

    An anti join: the parent side is reduced to its distinct keys, and adaptive
    execution splits a skewed child key across tasks.
    """
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return (
        child.filter(F.col(child_column).isNotNull())
        .join(keys, F.col(child_column) == F.col("__parent_key"), "left_anti")
    )


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero; zero and NULL pass."""
    return df.filter(F.col(column) < 0)


def check_required_columns(df: DataFrame, required: Sequence[str] = ("id", "title", "body")) -> DataFrame:
    """One row: whether every required column exists, which are missing, and
    whether all exist without a NULL value. Names compare exactly."""
    missing = [c for c in required if c not in df.columns]
    present = [c for c in required if c in df.columns]
    null_rows = F.count_if(F.lit(False))
    for c in present:
        null_rows = null_rows + F.count_if(F.col(c).isNull())
    no_empty = F.lit(False) if missing else (null_rows == 0)
    return df.agg(
        F.lit(not missing).alias("has_required_columns"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing"),
        no_empty.alias("no_empty_required"),
    )


def check_unique_ids(df: DataFrame, id_column: str = "id") -> DataFrame:
    """One row: rows, distinct non-NULL ids, and whether every row has its own id.

    A NULL id or a missing id column fails.
    """
    if id_column not in df.columns:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.lit(None).cast("bigint").alias("distinct_ids"),
                      F.lit(False).alias("unique_ids"))
    ids = F.col(id_column)
    return (
        df.agg(F.count(F.lit(1)).alias("rows"),
               F.count_distinct(ids).alias("distinct_ids"),
               F.count_if(ids.isNull()).alias("_nulls"))
        .select("rows", "distinct_ids",
                ((F.col("_nulls") == 0) & (F.col("distinct_ids") == F.col("rows"))).alias("unique_ids"))
    )


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``__n``; NULL equals NULL in grouping."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows, and whether that is zero."""
    groups = _row_groups(df)
    dup = F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
    return groups.agg(dup.alias("duplicate_rows")).select(
        "duplicate_rows", (F.col("duplicate_rows") == 0).alias("no_duplicates"))


#: Columns that must hold numbers rather than text, where present.
TYPED_ID_COLUMNS = ("id", "userId")


def check_types(df: DataFrame, columns: Sequence[str] = TYPED_ID_COLUMNS) -> DataFrame:
    """One row per present column among ``columns``: its type and whether it is not text."""
    rows = [(c, df.schema[c].dataType.simpleString(), not isinstance(df.schema[c].dataType, T.StringType))
            for c in columns if c in df.columns]
    schema = "column string, type string, valid boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def validation_report(df: DataFrame, required: Sequence[str] = ("id", "title", "body"),
                      id_column: str = "id") -> DataFrame:
    """One row summarising shape and checks, with a verdict.

    All counts come from one grouping of the table by every column: row count,
    distinct rows, NULLs of the required columns and distinct ids. Only the
    required columns, missing values and duplicate rows decide ``status``.
    """
    missing = [c for c in required if c not in df.columns]
    present = [c for c in required if c in df.columns]
    groups = _row_groups(df)
    n = F.col("__n")
    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    ]
    null_rows = F.lit(0).cast("bigint")
    for c in present:
        null_rows = null_rows + F.coalesce(F.sum(F.when(F.col(f"`{c}`").isNull(), n)), F.lit(0))
    aggs.append(null_rows.alias("_null_required"))
    if id_column in df.columns:
        aggs += [F.count_distinct(F.col(f"`{id_column}`")).alias("_distinct_ids"),
                 F.coalesce(F.sum(F.when(F.col(f"`{id_column}`").isNull(), n)), F.lit(0)).alias("_null_ids")]
    summary = groups.agg(*aggs)
    has_required = F.lit(not missing)
    no_empty = F.lit(False) if missing else (F.col("_null_required") == 0)
    if id_column in df.columns:
        unique_ids = (F.col("_null_ids") == 0) & (F.col("_distinct_ids") == F.col("row_count"))
    else:
        unique_ids = F.lit(False)
    no_dup = F.col("_distinct_rows") == F.col("row_count")
    valid_types = F.lit(all(not isinstance(df.schema[c].dataType, T.StringType)
                            for c in TYPED_ID_COLUMNS if c in df.columns))
    return summary.select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        has_required.alias("has_required_columns"),
        no_empty.alias("no_empty_required"),
        unique_ids.alias("unique_ids"),
        no_dup.alias("no_duplicates"),
        valid_types.alias("valid_types"),
        F.when(has_required & no_empty & no_dup, "valid").otherwise("invalid").alias("status"),
    )


@dataclass(frozen=True)
class ColumnTest:
    """A declared column test: ``check`` is unique, not_null, non_negative or
    relationship (which also names the parent table and column)."""

    table: str
    column: str
    check: str
    parent_table: str | None = None
    parent_column: str | None = None


def failures(test: ColumnTest, tables: dict[str, DataFrame]) -> DataFrame:
    """One test on its own: (table, column, check, failures, passed)."""
    df = tables[test.table]
    if test.check == "unique":
        failing = check_unique(df, test.column)
    elif test.check == "not_null":
        failing = check_not_null(df, test.column)
    elif test.check == "non_negative":
        failing = check_non_negative(df, test.column)
    elif test.check == "relationship":
        failing = check_relationship(df, test.column, tables[test.parent_table], test.parent_column)
    else:
        raise ValueError(f"unknown check {test.check!r}")
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test.table).alias("table"), F.lit(test.column).alias("column"),
        F.lit(test.check).alias("check"), F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))


def _row(test: ColumnTest, failures: Column) -> Column:
    return F.struct(F.lit(test.table).alias("table"), F.lit(test.column).alias("column"),
                    F.lit(test.check).alias("check"), failures.cast("bigint").alias("failures"))


def check_suite(tests: Sequence[ColumnTest], tables: dict[str, DataFrame]) -> DataFrame:
    """Run every declared test; one row (table, column, check, failures, passed) each.

    Tests share scans: per table, the not_null and non_negative counts of
    columns without a unique test come from one aggregate; per tested column,
    unique and not_null come from one grouping by that column (the NULL group
    gives the NULL count); each relationship test is its own anti join. A
    failing test never stops the others.
    """
    parts: list[DataFrame] = []
    for table in dict.fromkeys(t.table for t in tests):
        df = tables[table]
        mine = [t for t in tests if t.table == table]
        unique_cols = list(dict.fromkeys(t.column for t in mine if t.check == "unique"))
        simple = [t for t in mine if t.check == "non_negative"
                  or (t.check == "not_null" and t.column not in unique_cols)]
        if simple:
            counts = [_row(t, F.count_if(F.col(t.column).isNull() if t.check == "not_null"
                                         else F.col(t.column) < 0)) for t in simple]
            parts.append(df.agg(F.array(*counts).alias("r")).select(F.explode("r").alias("r")))
        for col in unique_cols:
            groups = df.groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
            counts = [_row(t, F.count_if(F.col("__v").isNotNull() & (F.col("__n") > 1)) if t.check == "unique"
                           else F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), F.lit(0)))
                      for t in mine if t.column == col and t.check in ("unique", "not_null")]
            parts.append(groups.agg(F.array(*counts).alias("r")).select(F.explode("r").alias("r")))
        for t in mine:
            if t.check == "relationship":
                failing = check_relationship(df, t.column, tables[t.parent_table], t.parent_column)
                parts.append(failing.agg(_row(t, F.count(F.lit(1))).alias("r")))
            elif t.check not in ("unique", "not_null", "non_negative"):
                raise ValueError(f"unknown check {t.check!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    flat = out.select("r.*")
    order = {(t.table, t.column, t.check): i for i, t in enumerate(tests)}
    position = F.create_map(*[x for (tb, c, ch), i in order.items()
                              for x in (F.lit(f"{tb}\x00{c}\x00{ch}"), F.lit(i))])
    key = F.concat_ws("\x00", "table", "column", "check")
    return (flat.withColumn("passed", F.col("failures") == 0)
            .orderBy(F.element_at(position, key))
            .select("table", "column", "check", "failures", "passed"))


class ChecksFailed(AssertionError):
    """Raised after a full report when at least one check failed."""


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise :class:`ChecksFailed` listing the failed tests of a suite report."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['table']}.{r['column']}:{r['check']}={r['failures']}" for r in failed)
        raise ChecksFailed(f"{len(failed)} data tests failed: {names}")
    return report


# DuckDB statements of the row checks with their default tables and columns.

REPEATED_ORDER_IDS_SQL = """
SELECT order_id AS unique_field, COUNT(*) AS n_records FROM shop_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
"""

CUSTOMERS_WITHOUT_EMAIL_SQL = """
SELECT * FROM customers WHERE email IS NULL
"""

ORDERS_OF_UNKNOWN_CUSTOMERS_SQL = """
SELECT o.* FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

NEGATIVE_ORDER_AMOUNTS_SQL = """
SELECT * FROM shop_orders WHERE amount < 0
"""
