"""HR reporting over ``employees`` and ``departments``.

Employees reference departments through ``department_id``; a NULL or unknown id
belongs to no department. Department figures are aggregated from employees
first and only then joined to departments, so the join sees one row per
department: staff skewed towards a few departments never concentrate in one
join task, and the partial aggregation runs map-side.

Text orders compare by Unicode code point (Spark's binary string order), with
NULLs last, as the source database sorts them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.patterns import any_like
from tidewater.functions.time import instant

#: as_of default of the HR reports: 2025-01-01 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _asc(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def _desc(col: str) -> Column:
    return F.col(col).desc_nulls_first()


def _with_department(employees: DataFrame, departments: DataFrame, how: str = "inner") -> DataFrame:
    """Employees joined to their department, department columns prefixed ``d_``."""
    d = departments.select(
        F.col("id").alias("d_id"),
        F.col("name").alias("d_name"),
        F.col("created_at").alias("d_created_at"),
        F.col("updated_at").alias("d_updated_at"),
    )
    return employees.join(d, employees["department_id"] == d["d_id"], how)


def department_figures(employees: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Headcount and first/last hire per department_id (NULL ids dropped).

    With ``as_of``, also the hires on or after as_of minus one calendar year and
    minus one calendar month (``hired_last_year``, ``hired_last_month``).
    """
    aggs = [
        F.count(F.lit(1)).alias("employee_count"),
        F.min("hire_date").alias("earliest_hire"),
        F.max("hire_date").alias("latest_hire"),
    ]
    if as_of is not None:
        hired_at = F.col("hire_date").cast("timestamp")
        as_of_lit = instant(as_of)
        year_cut = as_of_lit - F.expr("INTERVAL 1 YEAR")
        month_cut = as_of_lit - F.expr("INTERVAL 1 MONTH")
        aggs += [
            F.count_if(hired_at >= year_cut).alias("hired_last_year"),
            F.count_if(hired_at >= month_cut).alias("hired_last_month"),
        ]
    return (
        employees.filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(*aggs)
    )


def _departments_with_figures(employees: DataFrame, departments: DataFrame,
                              as_of: dt.datetime | None = None) -> DataFrame:
    figures = department_figures(employees, as_of)
    joined = departments.join(figures, departments["id"] == figures["department_id"], "left")
    counts = ["employee_count"] + (["hired_last_year", "hired_last_month"] if as_of is not None else [])
    cols = [departments[c] for c in departments.columns]
    cols += [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    cols += [F.col("earliest_hire"), F.col("latest_hire")]
    return joined.select(*cols)


def employee_directory(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with their department name: eight columns in id order."""
    return (
        _with_department(employees, departments)
        .select("id", "first_name", "last_name", "email",
                F.col("d_name").alias("department_name"),
                "hire_date", "created_at", "updated_at")
        .orderBy(_asc("id"))
    )


def staff_list(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """A list for readers: "First Name", "Last Name" and "Department" of everyone who has a
    department, by department and last name."""
    return (_with_department(employees, departments).orderBy(_asc("d_name"), _asc("last_name"), _asc("id"))
            .select(F.col("first_name").alias("First Name"), F.col("last_name").alias("Last Name"), F.col("d_name").alias("Department")))


def hire_date_range(employees: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL hire date over all employees (one row)."""
    return employees.agg(F.min("hire_date").alias("earliest_hire"),
                         F.max("hire_date").alias("latest_hire"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` in code-point order, NULL last."""
    return df.select(column).distinct().orderBy(_asc(column))


def department_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and first/last hire per department, largest first."""
    return (
        _departments_with_figures(employees, departments)
        .select(F.col("name").alias("department_name"), "employee_count",
                "earliest_hire", "latest_hire")
        .orderBy(F.col("employee_count").desc())
    )


def headcount_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount of each department row, in department name order."""
    return (
        _departments_with_figures(employees, departments)
        .select(F.col("name").alias("department"), "employee_count")
        .orderBy(_asc("department"))
    )


def headcount_by_name(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount per department name, namesakes merged; largest first."""
    return (
        _departments_with_figures(employees, departments)
        .groupBy("name")
        .agg(F.sum("employee_count").cast("bigint").alias("employee_count"))
        .orderBy(F.col("employee_count").desc())
    )


def department_profile(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department with headcount, first/last hire and audit times, in id order."""
    return (
        _departments_with_figures(employees, departments)
        .select(F.col("id").cast("bigint").alias("id"), "name", "employee_count",
                "earliest_hire", "latest_hire", "created_at", "updated_at")
        .orderBy(_asc("id"))
    )


def department_recent_hires(employees: DataFrame, departments: DataFrame,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Department profile plus hires in the last year and month before ``as_of``.

    A hire date counts as midnight; there is no upper bound, so hires after
    ``as_of`` count too.
    """
    return (
        _departments_with_figures(employees, departments, as_of)
        .select(F.col("id").cast("bigint").alias("department_id"),
                F.col("name").alias("department_name"),
                F.col("employee_count").alias("total_employees"),
                "earliest_hire", "latest_hire", "hired_last_year", "hired_last_month",
                "created_at", "updated_at")
        .orderBy(_asc("department_name"))
    )


def employee_department_window(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every matched employee with their department's headcount and hire range.

    The department figures cover the whole department (not a running frame).
    They come from one aggregate per department joined back on the department
    id, which gives the same values as an unordered window partitioned by
    department but never gathers a large department into a single task.
    """
    figures = department_figures(employees, None).select(
        F.col("department_id").alias("f_department_id"),
        F.col("employee_count").alias("dept_employee_count"),
        F.col("earliest_hire").alias("dept_earliest_hire"),
        F.col("latest_hire").alias("dept_latest_hire"),
    )
    matched = _with_department(employees, departments)
    return (
        matched.join(figures, matched["department_id"] == figures["f_department_id"], "inner")
        .select(
            F.col("id").alias("employee_id"), "first_name", "last_name", "email", "hire_date",
            F.col("d_id").cast("bigint").alias("department_id"),
            F.col("d_name").alias("department_name"),
            "dept_employee_count", "dept_earliest_hire", "dept_latest_hire",
            F.col("created_at").alias("employee_created_at"),
            F.col("updated_at").alias("employee_updated_at"),
            F.col("d_created_at").alias("department_created_at"),
            F.col("d_updated_at").alias("department_updated_at"),
        )
        .orderBy(_asc("department_name"), _asc("last_name"), _asc("first_name"))
    )


def table_scan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """All rows, with all columns or the listed ones (an unknown name raises)."""
    if not columns:
        return df
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"not columns of the table: {unknown}")
    return df.select(*columns)


def filter_equals(employees: DataFrame, department_id: int = 1) -> DataFrame:
    """First name, last name and email of the employees of one department."""
    return employees.filter(F.col("department_id") == F.lit(department_id)).select(
        "first_name", "last_name", "email")


def filter_compound(employees: DataFrame, departments: DataFrame,
                    names: Sequence[str] = ("Engineering", "Marketing"),
                    hired_since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Employees of the named departments hired on or after ``hired_since``."""
    return (
        _with_department(employees.filter(F.col("hire_date") >= F.lit(hired_since)),
                         departments.filter(F.col("name").isin(list(names))))
        .select("first_name", "last_name", F.col("d_name").alias("department"))
    )


def search_like(employees: DataFrame, term: str = "Ng") -> DataFrame:
    """Employees whose first name, last name or email contains ``term`` (case counts)."""
    return employees.filter(any_like(["first_name", "last_name", "email"], term)).select(
        "first_name", "last_name", "email")


def search_ilike(employees: DataFrame, departments: DataFrame, term: str = "nguy") -> DataFrame:
    """Case-insensitive search with department name, ordered by last then first name."""
    hits = employees.filter(any_like(["first_name", "last_name", "email"], term, ignore_case=True))
    return (
        _with_department(hits, departments)
        .select("id", "first_name", "last_name", "email", F.col("d_name").alias("department_name"))
        .orderBy(_asc("last_name"), _asc("first_name"))
    )


def filter_in(employees: DataFrame, departments: DataFrame,
              names: Sequence[str] = ("Engineering", "Sales")) -> DataFrame:
    """Employees of the departments bearing any listed name; empty list, no rows."""
    wanted = departments.filter(F.col("name").isin(list(dict.fromkeys(names))) if names else F.lit(False))
    return (
        _with_department(employees, wanted)
        .select("first_name", "last_name", F.col("d_name").alias("department"))
        .orderBy(_asc("department"), _asc("last_name"))
    )


def filter_between(employees: DataFrame, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Employees hired between ``start`` and ``end``, both included, by hire date."""
    return (
        employees.filter(F.col("hire_date").between(F.lit(start), F.lit(end)))
        .select("first_name", "last_name", "hire_date")
        .orderBy(_asc("hire_date"))
    )


def lookup_by_key(employees: DataFrame, departments: DataFrame,
                  ids: Sequence[int] | DataFrame = tuple(range(1, 1001))) -> DataFrame:
    """Details of the employees with the given ids (a list, or a DataFrame of ``id``).

    A short list becomes an ``IN`` filter pushed to the scan; a DataFrame of ids
    is applied as a semi join, so each employee appears once however often its
    id is given.
    """
    if isinstance(ids, DataFrame):
        wanted = employees.join(ids.select("id"), "id", "left_semi")
    else:
        wanted = employees.filter(F.col("id").isin(list(dict.fromkeys(ids))))
    return (
        _with_department(wanted, departments)
        .select("id", "first_name", "last_name", "email", F.col("d_name").alias("department_name"),
                "hire_date", "created_at", "updated_at")
    )


def sort_multi_key(employees: DataFrame) -> DataFrame:
    """All employees' names and email by last name, then first name."""
    return employees.select("first_name", "last_name", "email").orderBy(
        _asc("last_name"), _asc("first_name"))


def newest_employees(employees: DataFrame, departments: DataFrame, limit: int = 10,
                     department_name: str | None = None) -> DataFrame:
    """The ``limit`` latest hires (NULL dates first, then id), optionally of one department.

    ``orderBy(...).limit(n)`` plans as a per-partition top-N merged once, so no
    full sort of the table happens.
    """
    depts = departments if department_name is None else departments.filter(
        F.col("name") == F.lit(department_name))
    return (
        _with_department(employees, depts)
        .select("id", "first_name", "last_name", "email",
                F.col("d_name").alias("department_name"), "hire_date")
        .orderBy(_desc("hire_date"), _asc("id"))
        .limit(limit)
    )


def paginate(df: DataFrame, limit: int = 100, offset: int = 0, sort_by: str = "hire_date",
             direction: str = "desc", key: str = "id") -> DataFrame:
    """One page of ``df`` ordered by ``sort_by`` with ``key`` as tie-break.

    NULLs sort last ascending and first descending. The sort column is checked
    against the schema and never pasted into SQL text.
    """
    if sort_by not in df.columns:
        raise ValueError(f"cannot sort by {sort_by!r}: not a column")
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    order = _asc(sort_by) if direction == "asc" else _desc(sort_by)
    ordering = [order] if sort_by == key else [order, _asc(key)]
    return df.orderBy(*ordering).offset(offset).limit(limit)


# DuckDB statements of the HR reports with their default parameters, over
# tables ``employees`` and ``departments``; tests compare the operators with them.

EMPLOYEE_DIRECTORY_SQL = """
SELECT e.id, e.first_name, e.last_name, e.email, d.name AS department_name,
       e.hire_date, e.created_at, e.updated_at
FROM employees e JOIN departments d ON e.department_id = d.id
ORDER BY e.id
"""

HIRE_DATE_RANGE_SQL = """
SELECT MIN(hire_date) AS earliest_hire, MAX(hire_date) AS latest_hire FROM employees
"""

DISTINCT_DEPARTMENT_NAMES_SQL = """
SELECT DISTINCT name FROM departments ORDER BY name NULLS LAST
"""

DEPARTMENT_STATS_SQL = """
SELECT d.name AS department_name, COUNT(e.id) AS employee_count,
       MIN(e.hire_date) AS earliest_hire, MAX(e.hire_date) AS latest_hire
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.id, d.name
ORDER BY employee_count DESC
"""

HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT d.name AS department, COUNT(e.id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.id, d.name
ORDER BY department
"""

HEADCOUNT_BY_NAME_SQL = """
SELECT d.name, COUNT(e.id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.name
ORDER BY employee_count DESC
"""

DEPARTMENT_PROFILE_SQL = """
SELECT CAST(d.id AS BIGINT) AS id, d.name, COUNT(e.id) AS employee_count,
       MIN(e.hire_date) AS earliest_hire, MAX(e.hire_date) AS latest_hire,
       d.created_at, d.updated_at
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.id, d.name, d.created_at, d.updated_at
ORDER BY d.id
"""

DEPARTMENT_RECENT_HIRES_SQL = """
SELECT CAST(d.id AS BIGINT) AS department_id, d.name AS department_name,
       COUNT(e.id) AS total_employees,
       MIN(e.hire_date) AS earliest_hire, MAX(e.hire_date) AS latest_hire,
       COUNT(CASE WHEN CAST(e.hire_date AS TIMESTAMP) >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 YEAR
                  THEN 1 END) AS hired_last_year,
       COUNT(CASE WHEN CAST(e.hire_date AS TIMESTAMP) >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 MONTH
                  THEN 1 END) AS hired_last_month,
       d.created_at, d.updated_at
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.id, d.name, d.created_at, d.updated_at
ORDER BY department_name
"""

EMPLOYEE_DEPARTMENT_WINDOW_SQL = """
SELECT e.id AS employee_id, e.first_name, e.last_name, e.email, e.hire_date,
       CAST(d.id AS BIGINT) AS department_id, d.name AS department_name,
       COUNT(*) OVER (PARTITION BY e.department_id) AS dept_employee_count,
       MIN(e.hire_date) OVER (PARTITION BY e.department_id) AS dept_earliest_hire,
       MAX(e.hire_date) OVER (PARTITION BY e.department_id) AS dept_latest_hire,
       e.created_at AS employee_created_at, e.updated_at AS employee_updated_at,
       d.created_at AS department_created_at, d.updated_at AS department_updated_at
FROM employees e JOIN departments d ON e.department_id = d.id
ORDER BY department_name, e.last_name, e.first_name
"""

EMPLOYEE_COLUMNS_SCAN_SQL = """
SELECT id, first_name, last_name, email FROM employees
"""

DEPARTMENT_ONE_STAFF_SQL = """
SELECT first_name, last_name, email FROM employees WHERE department_id = 1
"""

RECENT_ENGINEERING_MARKETING_SQL = """
SELECT e.first_name, e.last_name, d.name AS department
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE d.name IN ('Engineering', 'Marketing') AND e.hire_date >= DATE '2024-01-01'
"""

SEARCH_LIKE_NG_SQL = r"""
SELECT first_name, last_name, email FROM employees
WHERE first_name LIKE '%Ng%' ESCAPE '\' OR last_name LIKE '%Ng%' ESCAPE '\'
   OR email LIKE '%Ng%' ESCAPE '\'
"""

SEARCH_ILIKE_NGUY_SQL = r"""
SELECT e.id, e.first_name, e.last_name, e.email, d.name AS department_name
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE lower(e.first_name) LIKE '%nguy%' ESCAPE '\' OR lower(e.last_name) LIKE '%nguy%' ESCAPE '\'
   OR lower(e.email) LIKE '%nguy%' ESCAPE '\'
ORDER BY e.last_name, e.first_name
"""

ENGINEERING_AND_SALES_STAFF_SQL = """
SELECT e.first_name, e.last_name, d.name AS department
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE d.name IN ('Engineering', 'Sales')
ORDER BY department, e.last_name
"""

HIRED_IN_2024_SQL = """
SELECT first_name, last_name, hire_date FROM employees
WHERE hire_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY hire_date
"""

FIRST_THOUSAND_DETAILS_SQL = """
SELECT e.id, e.first_name, e.last_name, e.email, d.name AS department_name,
       e.hire_date, e.created_at, e.updated_at
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE e.id BETWEEN 1 AND 1000
"""

EMPLOYEES_BY_NAME_SQL = """
SELECT first_name, last_name, email FROM employees
ORDER BY last_name NULLS LAST, first_name NULLS LAST
"""

NEWEST_TEN_EMPLOYEES_SQL = """
SELECT e.id, e.first_name, e.last_name, e.email, d.name AS department_name, e.hire_date
FROM employees e JOIN departments d ON e.department_id = d.id
ORDER BY e.hire_date DESC NULLS FIRST, e.id
LIMIT 10
"""

FIRST_PAGE_BY_HIRE_DATE_SQL = """
SELECT * FROM employees ORDER BY hire_date DESC NULLS FIRST, id LIMIT 100 OFFSET 0
"""
