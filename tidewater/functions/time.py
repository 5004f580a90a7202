"""Instants given by Python datetimes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(value: dt.datetime) -> dt.datetime:
    """``value`` as an aware UTC datetime; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for ``value`` (naive means UTC), whatever the
    driver's own time zone."""
    return F.lit(as_utc(value)).cast("timestamp")


def collected_utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp (naive, in the driver's own time zone) as a naive
    UTC datetime."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
