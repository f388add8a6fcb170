"""Time expressions on zone-less UTC timestamps.

Durations are taken in exact microseconds with ``timestamp_diff`` and only
then turned into hours, so that means are not distorted by rounding.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (``F.lit`` of a datetime would be zoned)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | date) -> Column:
    return F.lit(str(value)).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours, from exact microseconds; negative values kept."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def add_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def in_range(ts: Column, start: Column | None, end: Column | None) -> Column:
    """``start <= ts < end``; an absent bound imposes nothing. NULL ts fails."""
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= start)
    if end is not None:
        cond = cond & (ts < end)
    return cond


def monday_week_label(ts: Column) -> Column:
    """Year and the number of Mondays of that year on or before the date.

    Days before the year's first Monday are week 00; this is not the ISO week.
    ``weekday`` counts Monday as 0.
    """
    d = F.to_date(ts)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def bucket_label(ts: Column, grouping: str) -> Column:
    """Text bucket of a timestamp: daily ``yyyy-MM-dd``, weekly year-week, monthly ``yyyy-MM``.

    Any grouping other than weekly or monthly means daily.
    """
    if grouping == "weekly":
        return monday_week_label(ts)
    if grouping == "monthly":
        return F.date_format(ts, "yyyy-MM")
    return F.date_format(ts, "yyyy-MM-dd")


def closing_sunday(ts: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``ts``."""
    d = F.to_date(ts)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer floor division on longs, exact for values below 2**53."""
    b_col = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, b_col)) / b_col).cast("long")
