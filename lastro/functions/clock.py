"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``column`` is in ``[start, end)``; None leaves that side unbounded."""
    start_condition = F.lit(True) if start is None else F.col(column) >= instant(start)
    return (
        start_condition
        if end is None
        else start_condition & (F.col(column) < instant(end))
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_ticks(column: str, unit: timedelta = timedelta(microseconds=1)) -> Column:
    """Convert a ``timestamp_ntz`` to whole ``unit``s since Monday 0001-01-01; never negative."""
    elapsed = f"`{column}` - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return F.expr(f"({elapsed}) div INTERVAL {to_micros(unit)} MICROSECOND")


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_days(start: str, end: str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; no rows if either is null."""
    return F.explode(F.sequence(start, end))


def explode_months(start: str, end: str) -> Column:
    """Generate the first day of each month from ``start`` to ``end``; no rows if either is null."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.explode(
        F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))
    )
