"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both inputs, duplicates kept, columns matched by name.

    Column types are widened to a common type, so a column that holds only
    NULL on one side takes the other side's type (NULL and 1 give an integer
    column).
    """
    return first.unionByName(second)
