"""HR report jobs over the ``employees`` and ``departments`` tables of a folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import job

from tidewater.operators import hr
from tidewater.sources.tables import read_table


def _staff(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "employees"), read_table(spark, root, "departments")


@job
def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    return hr.employee_directory(*_staff(spark, root))


@job
def staff_list(spark: SparkSession, root: str) -> DataFrame:
    return hr.staff_list(*_staff(spark, root))


@job
def hire_date_range(spark: SparkSession, root: str) -> DataFrame:
    return hr.hire_date_range(read_table(spark, root, "employees"))


@job
def distinct_values(spark: SparkSession, root: str, table: str = "departments",
                    column: str = "name") -> DataFrame:
    return hr.distinct_values(read_table(spark, root, table), column)


@job
def department_stats(spark: SparkSession, root: str) -> DataFrame:
    return hr.department_stats(*_staff(spark, root))


@job
def headcount_by_department(spark: SparkSession, root: str) -> DataFrame:
    return hr.headcount_by_department(*_staff(spark, root))


@job
def headcount_by_name(spark: SparkSession, root: str) -> DataFrame:
    return hr.headcount_by_name(*_staff(spark, root))


@job
def department_profile(spark: SparkSession, root: str) -> DataFrame:
    return hr.department_profile(*_staff(spark, root))


@job
def department_recent_hires(spark: SparkSession, root: str,
                            as_of: dt.datetime = hr.DEFAULT_AS_OF) -> DataFrame:
    return hr.department_recent_hires(*_staff(spark, root), as_of=as_of)


@job
def employee_department_window(spark: SparkSession, root: str) -> DataFrame:
    return hr.employee_department_window(*_staff(spark, root))


@job
def table_scan(spark: SparkSession, root: str, table: str = "employees",
               columns: Sequence[str] | None = ("id", "first_name", "last_name", "email")) -> DataFrame:
    return hr.table_scan(read_table(spark, root, table), columns)


@job
def filter_equals(spark: SparkSession, root: str, department_id: int = 1) -> DataFrame:
    return hr.filter_equals(read_table(spark, root, "employees"), department_id)


@job
def filter_compound(spark: SparkSession, root: str) -> DataFrame:
    return hr.filter_compound(*_staff(spark, root))


@job
def search_like(spark: SparkSession, root: str, term: str = "Ng") -> DataFrame:
    return hr.search_like(read_table(spark, root, "employees"), term)


@job
def search_ilike(spark: SparkSession, root: str, term: str = "nguy") -> DataFrame:
    return hr.search_ilike(*_staff(spark, root), term=term)


@job
def filter_in(spark: SparkSession, root: str,
              names: Sequence[str] = ("Engineering", "Sales")) -> DataFrame:
    return hr.filter_in(*_staff(spark, root), names=names)


@job
def filter_between(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return hr.filter_between(read_table(spark, root, "employees"), start, end)


@job
def lookup_by_key(spark: SparkSession, root: str,
                  ids: Sequence[int] = tuple(range(1, 1001))) -> DataFrame:
    return hr.lookup_by_key(*_staff(spark, root), ids=ids)


@job
def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    return hr.sort_multi_key(read_table(spark, root, "employees"))


@job
def newest_employees(spark: SparkSession, root: str, limit: int = 10,
                     department_name: str | None = None) -> DataFrame:
    return hr.newest_employees(*_staff(spark, root), limit=limit, department_name=department_name)


@job
def paginate(spark: SparkSession, root: str, limit: int = 100, offset: int = 0,
             sort_by: str = "hire_date", direction: str = "desc") -> DataFrame:
    return hr.paginate(read_table(spark, root, "employees"), limit, offset, sort_by, direction)
