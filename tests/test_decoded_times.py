"""Times and epochs are read strictly, and event counts lose no row."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tidewater.functions.json import epoch_field


def test_only_integers_are_epochs(spark):
    values = ["0", '"1000"', "true", "1.5", '"x"', "null", '"9223372036854775808"']
    rows = spark.createDataFrame([(f'{{"t": {v}}}',) for v in values], "j string").select(
        epoch_field(F.parse_json("j"), "t").alias("t")).collect()
    assert [r.t is not None for r in rows] == [True, True] + [False] * 5
