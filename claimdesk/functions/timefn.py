"""Time parameters and trailing windows.

Every time-dependent job takes ``as_of``, the moment it treats as now.
Cut-offs keep the time of day and have no upper bound, so rows later than
``as_of`` still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Moment the snapshot tables were taken.
SNAPSHOT_AS_OF = "2024-12-01 00:00:00"


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal, read in the session time zone (UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def days_before(as_of, days: int) -> Column:
    """``as_of`` minus whole days, time of day kept."""
    return ts_lit(as_of) - F.make_dt_interval(days=F.lit(int(days)))


def months_before(as_of, months: int) -> Column:
    """``as_of`` minus calendar months, time kept, day clamped to month end."""
    return ts_lit(as_of) - F.make_ym_interval(months=F.lit(int(months)))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("HOUR", s, e)
