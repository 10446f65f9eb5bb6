"""Wall-clock time helpers. Trip times are ``timestamp_ntz`` (no zone), so none of
these depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def on_month_day(ts: Column | str, month: int, day: int) -> Column:
    """True when ``ts`` falls on the given month and day of any year."""
    c = _c(ts)
    return (F.month(c) == F.lit(month)) & (F.dayofmonth(c) == F.lit(day))


def period_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a time."""
    return F.left(_c(ts).cast("string"), F.lit(7))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to its clock hour, still a wall-clock ``timestamp_ntz``
    (``date_trunc`` would turn it into a zoned timestamp)."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (negative when ``end`` precedes ``start``)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes."""
    return duration_micros(start, end) / F.lit(60_000_000.0)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional hours."""
    return duration_micros(start, end) / F.lit(3_600_000_000.0)
