"""Daily market figures of the tokens in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_days(records: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing market cap per token and UTC day, from the
    records of :func:`tidewater.operators.feeds.token_records`.

    ``growth`` is the close divided by that of the token's day before, however long ago;
    it is NULL on the first day and after a close of 0. Records without an address, market
    cap or fetch time count nowhere. Records are reduced to days before they are shuffled,
    so a popular token costs one row per task and day.
    """
    order = F.struct("requested_at", "response_id", "pos")
    days = (records.filter("address is not null and market_cap is not null and fetch_time is not null")
            .groupBy("address", F.to_date("fetch_time").alias("day")).agg(
                F.min_by("market_cap", order).alias("open"), F.max("market_cap").alias("high"),
                F.min("market_cap").alias("low"), F.max_by("market_cap", order).alias("close"),
                F.count(F.lit(1)).alias("records")))
    before = F.lag("close").over(Window.partitionBy("address").orderBy("day"))
    return days.withColumn("growth", F.when(before != 0, F.col("close") / before))
