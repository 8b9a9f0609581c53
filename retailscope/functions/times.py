"""Calendar months of points in time, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 24 * 60 * 60


def utc_month(timestamp: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    days = F.floor(F.unix_seconds(timestamp) / _DAY).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
