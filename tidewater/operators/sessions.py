"""Sessions: each user's events cut wherever the user pauses.

Events within one slot of time as long as the pause always belong together, so events are
first summed up by user and slot, on the side of the reader. Sessions are then found over
these few sums: a user who holds a third of all events is spread over as many tasks as
there are slots, and only one small row for each slot meets in a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause than this ends a session.
PAUSE = dt.timedelta(minutes=30)


def click_sessions(clicks: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Sessions of ``clicks`` (``user_id string, timestamp_dt timestamp, url string``).

    An event more than ``pause`` after the user's one before starts a session; a pause of
    exactly that length does not. Returns ``user_id``, ``session_start`` and
    ``session_end`` (first and last event), ``clicks`` (its events, repeated rows
    included) and ``urls`` (distinct ones, NULL not counted). Events without a user or a
    time belong to no session. The order of the rows of ``clicks`` has no influence.
    """
    length = max(pause // dt.timedelta(microseconds=1), 1)
    own = ["user_id", "slot"]
    pages = (clicks.filter("user_id is not null and timestamp_dt is not null")
             .groupBy("user_id", F.expr(f"floor(unix_micros(timestamp_dt) / {length}D)").alias("slot"), "url")
             .agg(F.min("timestamp_dt").alias("first"), F.max("timestamp_dt").alias("last"), F.count("*").alias("clicks")))
    slots = pages.groupBy(*own).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    rest = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(F.coalesce(rest > F.lit(pause // dt.timedelta(microseconds=1)), F.lit(True)), F.col("first")))
    known = starts.select(*own, F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (pages.join(known, own).groupBy("user_id", "session_start", "url")
            .agg(F.max("last").alias("last"), F.sum("clicks").alias("clicks"))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("clicks").alias("clicks"), F.count("url").alias("urls")))
