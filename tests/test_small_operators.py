"""Small operators: union, percentages and table creation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.numeric import safe_percent
from tidewater.operators.quality import check_not_null, check_unique
from tidewater.operators.sets import union_all
from tidewater.sources.tables import ensure_table


def test_union_all_keeps_duplicates_and_widens_null(spark):
    one = spark.sql("SELECT 1 AS id")
    null = spark.sql("SELECT NULL AS id")
    both = union_all(one, null)
    assert dict(both.dtypes)["id"] == "int"
    assert sorted(r.id for r in both.collect() if r.id is not None) == [1] and both.count() == 2
    assert check_unique(both, "id").count() == 0
    assert check_not_null(both, "id").count() == 1
    assert union_all(one, one).count() == 2


@pytest.mark.parametrize("part,whole,want", [
    (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (1, 32, 3.13), (0, 5, 0.0), (5, 5, 100.0),
    (1, 0, None), (None, 4, None), (-1, 32, -3.13),
])
def test_safe_percent(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(safe_percent(F.col("p"), F.col("w")).alias("r")).first().r == want


def test_ensure_table_creates_once(spark, scratch):
    first = ensure_table(spark, "tokens_probe", "id bigint, address string", f"{scratch}/tokens")
    assert first == (False, 0)
    spark.createDataFrame([(1, "a")], "id bigint, address string").write.insertInto("tokens_probe")
    assert ensure_table(spark, "tokens_probe", "id bigint, address string") == (True, 1)
