"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_start(day: dt.date) -> Column:
    """Midnight UTC at the start of a given day, as a constant that filters can push down."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def utc_hour_start(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(later, earlier) -> Column:
    """later - earlier in seconds, with microsecond precision, as a double."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
