"""Calendar parts and elapsed time, read without any time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; 2021-01-01 is in week 53)."""
    return F.weekofyear(d).cast("int")


def week_monday(d: Column) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "week")


def month_start(d: Column) -> Column:
    return F.trunc(F.to_date(d), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def hour_start(ts: Column) -> Column:
    """The start of the clock hour of a timestamp, with no time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
