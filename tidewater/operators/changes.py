"""Bulk changes to a keyed table: inserts, updates, deletes.

Each operator takes the current table and a DataFrame of changes and returns a
:class:`Change`: the new table (a new snapshot to write, since Parquet files are
never updated in place) and the affected rows. Set-based joins replace the
one-row-per-statement changes of a transactional database.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import instant
from tidewater.operators.ids import assign_ids, max_id

#: Columns of the employees table.
EMPLOYEE_COLUMNS = ("id", "first_name", "last_name", "email", "department_id", "hire_date",
                    "created_at", "updated_at")


class Change(NamedTuple):
    table: DataFrame
    affected: DataFrame


class RejectedChanges(ValueError):
    """The batch of changes breaks a rule and nothing was changed."""


def _as_of(as_of: dt.datetime) -> Column:
    return instant(as_of)


def _require_unique(changes: DataFrame, key: str) -> None:
    repeated = changes.groupBy(key).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise RejectedChanges(f"{key} appears more than once in the changes")


def _insert(table: DataFrame, changes: DataFrame, as_of: dt.datetime) -> Change:
    """:func:`insert_rows` with all columns of the inserted rows."""
    stamp = _as_of(as_of)
    new_rows = changes.select(
        F.col("first_name").cast("string"), F.col("last_name").cast("string"),
        F.col("email").cast("string"), F.col("department_id").cast("bigint"),
        F.lit(None).cast("date").alias("hire_date"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
    numbered = assign_ids(new_rows, max_id(table) + 1).select(*EMPLOYEE_COLUMNS)
    return Change(table.select(*EMPLOYEE_COLUMNS).unionByName(numbered), numbered)


def insert_rows(table: DataFrame, changes: DataFrame, as_of: dt.datetime) -> Change:
    """Insert one row per change row (first_name, last_name, email,
    department_id) with fresh ids above every existing id, NULL hire_date and
    created_at = updated_at = ``as_of``. Returns the inserted (id, first_name,
    last_name)."""
    done = _insert(table, changes, as_of)
    return Change(done.table, done.affected.select("id", "first_name", "last_name"))


def insert_with_lookup(table: DataFrame, departments: DataFrame, changes: DataFrame,
                       as_of: dt.datetime) -> Change:
    """Insert employees given by department *name*: one row per department
    bearing that exact name (none for an unknown or NULL name). Returns the
    inserted (id, first_name, last_name, department_id)."""
    resolved = changes.join(
        departments.select(F.col("name").alias("department_name"), F.col("id").alias("department_id")),
        "department_name", "inner")
    done = _insert(table, resolved, as_of)
    return Change(done.table, done.affected.select("id", "first_name", "last_name", "department_id"))


def update_by_key(table: DataFrame, changes: DataFrame, as_of: dt.datetime,
                  key: str = "id", column: str = "email", new_column: str = "new_email") -> Change:
    """Set ``column`` from ``new_column`` for every row whose key is in the
    changes (a NULL new value sets NULL) and stamp updated_at = ``as_of``.

    A key given twice rejects the batch. Returns the changed rows after the
    change: (id, first_name, last_name, email).
    """
    _require_unique(changes, key)
    c = changes.select(F.col(key).alias("__key"), F.col(new_column).alias("__new"), F.lit(True).alias("__hit"))
    joined = table.join(c, table[key] == c["__key"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = []
    for name in table.columns:
        if name == column:
            cols.append(F.when(hit, F.col("__new")).otherwise(F.col(name)).alias(name))
        elif name == "updated_at":
            cols.append(F.when(hit, _as_of(as_of)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    new_table = joined.select(*cols, hit.alias("__changed"))
    changed = new_table.filter("__changed").select("id", "first_name", "last_name", "email")
    return Change(new_table.drop("__changed"), changed)


def update_with_lookup(table: DataFrame, departments: DataFrame, changes: DataFrame) -> Change:
    """Move employees to the department named in the changes (id,
    department_name): the one department with exactly that name, or NULL when
    none has it. A name matching several departments, or an id given twice,
    rejects the whole batch. updated_at is left as it was. Returns the changed
    rows (id, department_id, updated_at)."""
    _require_unique(changes, "id")
    per_name = departments.groupBy(F.col("name").alias("department_name")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("id").alias("__dept"))
    resolved = changes.join(per_name, "department_name", "left")
    ambiguous = resolved.filter(F.col("__n") > 1).select("department_name").distinct()
    if not ambiguous.isEmpty():
        names = [r[0] for r in ambiguous.limit(10).collect()]
        raise RejectedChanges(f"department names match several departments: {names}")
    c = resolved.select(F.col("id").alias("__key"), F.col("__dept").cast("bigint").alias("__new"),
                        F.lit(True).alias("__hit"))
    joined = table.join(c, table["id"] == c["__key"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = [F.when(hit, F.col("__new")).otherwise(F.col(n)).alias(n) if n == "department_id" else F.col(n)
            for n in table.columns]
    new_table = joined.select(*cols, hit.alias("__changed"))
    changed = new_table.filter("__changed").select("id", "department_id", "updated_at")
    return Change(new_table.drop("__changed"), changed)


def delete_by_key(table: DataFrame, ids: DataFrame, key: str = "id") -> Change:
    """Delete the rows whose key is in ``ids`` (column ``key``); unknown and
    repeated ids are harmless. Returns the deleted (id, first_name, last_name)."""
    keys = ids.select(F.col(key).alias("__key")).distinct()
    remaining = table.join(keys, table[key] == keys["__key"], "left_anti")
    deleted = table.join(keys, table[key] == keys["__key"], "left_semi")
    return Change(remaining, deleted.select("id", "first_name", "last_name"))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new table snapshot (never over an existing one); returns it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
