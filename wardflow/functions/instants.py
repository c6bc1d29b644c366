"""Calendar days of instants, independent of the session time zone.

``to_date(timestamp)`` uses the session's time zone, so the same instant
could fall on different days for callers configured differently. The UTC
calendar day is computed from the instant itself instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar day of a timestamp (NULL for NULL)."""
    column = F.col(instant) if isinstance(instant, str) else instant
    days = F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(instant: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(instant), "month")
