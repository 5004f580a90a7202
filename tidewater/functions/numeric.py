"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``places`` decimals,
    from the exact ratio of two integer counts; NULL when either is NULL or the
    whole is zero.

    The rounding is integer arithmetic on the counts, so a double that sits just
    below a half never rounds the wrong way.
    """
    scale = 10 ** places
    num = part.cast("decimal(38,0)") * F.lit(100 * scale * 2)
    den = whole.cast("decimal(38,0)") * F.lit(2)
    sign = F.signum(part) * F.signum(whole)
    rounded = F.floor((F.abs(num) + F.abs(whole.cast("decimal(38,0)"))) / F.abs(den))
    return F.when(whole != 0, (sign * rounded).cast("decimal(38,0)") / F.lit(scale)).cast("double")
