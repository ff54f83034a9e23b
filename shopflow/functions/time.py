"""Time expressions over wall-clock ``TIMESTAMP_NTZ`` columns.

All of them build timestamps from calendar fields, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw event times look like '2023-11-05 12:34:56 UTC'.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def parse_event_time(text: Column | str) -> Column:
    """Strict parse of 'YYYY-MM-DD HH:MM:SS UTC' to a wall-clock TIMESTAMP_NTZ.

    NULL when the text is missing, has any other shape, or names a date or time
    that does not exist (2023-11-31, hour 24, second 60, year 0).
    """
    text = F.col(text) if isinstance(text, str) else text
    # The cast knows which dates and times exist, but takes year 0 and other shapes, too.
    shaped = text.rlike(EVENT_TIME_REGEX) & ~text.startswith("0000")
    return F.when(shaped, F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Start of the enclosing ``minutes`` bucket; ``minutes`` must divide an hour."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError("minutes must divide 60")
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.floor(F.minute(ts) / minutes) * minutes, F.lit(0))


def floor_hours(ts: Column | str, hours: int = 1) -> Column:
    """Start of the enclosing ``hours`` bucket; ``hours`` must divide a day."""
    if hours <= 0 or 24 % hours:
        raise ValueError("hours must divide 24")
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.floor(F.hour(ts) / hours) * hours, F.lit(0), F.lit(0))


def floor_time(ts: Column | str, interval_minutes: int) -> Column:
    """Floor to a bucket of ``interval_minutes`` (dividing an hour, or whole hours dividing a day)."""
    if interval_minutes < 60:
        return floor_minutes(ts, interval_minutes)
    if interval_minutes % 60:
        raise ValueError("intervals of an hour or more must be whole hours")
    return floor_hours(ts, interval_minutes // 60)


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", minutes, ts)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", start, end)


def time_spine(start: Column | str, stop: Column | str, interval_minutes: int) -> Column:
    """Array of timestamps from ``start`` to ``stop`` inclusive, ``interval_minutes`` apart."""
    start = F.col(start) if isinstance(start, str) else start
    stop = F.col(stop) if isinstance(stop, str) else stop
    return F.sequence(start, stop, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(interval_minutes)))
