"""Zone-free time expressions over ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without zone.

    Passing a ``datetime`` to ``lit`` makes a zoned timestamp that later
    casts shift by the session zone; going through text does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC wall-clock timestamp without zone."""
    return F.timestamp_add("SECOND", _c(seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """``ts`` plus a whole number of hours (constant or column)."""
    h = F.lit(hours) if isinstance(hours, int) else _c(hours)
    return F.timestamp_add("HOUR", h, _c(ts))


def add_seconds(ts: Column | str, seconds: Column | str | int) -> Column:
    s = F.lit(seconds) if isinstance(seconds, int) else _c(seconds)
    return F.timestamp_add("SECOND", s, _c(ts))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp.

    Built from ``unix_timestamp`` and the seconds field, both of which read a
    zoneless timestamp as it is.  (``timestamp_diff`` goes through the session
    zone and is wrong across a daylight-saving gap.)
    """
    c = _c(ts)
    fraction = (F.extract(F.lit("SECOND"), c) * F.lit(1000000)).cast("long") % F.lit(1000000)
    return F.unix_timestamp(c) * F.lit(1000000) + fraction


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(1000000)).cast("long")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds included."""
    return micros_between(start, end) / F.lit(1e6)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp (whole seconds)."""
    return F.unix_timestamp(_c(ts))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, still without zone."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c),
                                F.hour(c), F.lit(0), F.lit(0))


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_c(ts))
