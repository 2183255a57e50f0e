"""Date and time expressions.

Event times are stored as ``timestamp_ntz`` so that a row's day never depends on
the session time zone. Day filters are written as half-open timestamp ranges so
that Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "str | dt.date"


def as_date(value) -> dt.date:
    """Accept ``'2024-11-01'`` or a ``date``; return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """Accept ``'2024-11-01 00:00:00'``, a ``datetime`` or a ``date``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal (a plain Python datetime would become a
    zoned timestamp and shift with the session time zone)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def day_of(ts: str | Column) -> Column:
    """The calendar day of an event time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def date_id(day: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date: stable across reloads."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_start(day: str | Column) -> Column:
    """The Monday that starts the ISO week of a date or timestamp."""
    d = F.to_date(F.col(day) if isinstance(day, str) else day)
    return F.date_sub(d, F.weekday(d))


def day_range_filter(ts: str, start, end) -> Column:
    """Rows whose event time falls on a day in ``[start, end]``.

    Written as ``start <= ts < end + 1 day`` so the predicate reaches the scan.
    """
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    c = F.col(ts)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def days_between(start, end) -> int:
    return (as_date(end) - as_date(start)).days + 1


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, on the wall clock.

    Casting to a zoned timestamp first would make gaps depend on the session
    time zone and its daylight-saving shifts.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour an event time falls in, as ``timestamp_ntz`` (no time-zone round trip)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def calendar_attributes(day: str | Column) -> dict[str, Column]:
    """Derived calendar columns of a date: year, quarter, month, English month
    and day names, ISO weekday (Monday = 1), weekend flag, and no holidays."""
    d = F.col(day) if isinstance(day, str) else day
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week": F.weekday(d) + 1,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= 5,
        "is_holiday": F.lit(False),
    }


def days_of_span(first: Column, last: Column) -> Column:
    """Every date from ``first`` to ``last`` inclusive, as an array (empty when reversed)."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
