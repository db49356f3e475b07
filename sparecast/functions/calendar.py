"""Helpers for weeks, months and arrival timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparecast.settings import DateRange

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_SECONDS_PER_DAY = 86_400


def week_end(day: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week. A Sunday maps to itself."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def add_weeks(day: Column | str, weeks: Column) -> Column:
    """Add `weeks` weeks to a date. Negative values subtract."""
    return F.date_add(day, weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks between two week-ending Sundays."""
    return F.floor(F.datediff(end, start) / 7).cast("int")


def month_label(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(day, "yyyy-MM")


def in_date_range(column: str, date_range: DateRange) -> Column:
    """Check whether a date column is within the inclusive range. Null dates return false, never null."""
    day = F.col(column)
    condition = day.isNotNull()
    if date_range.first:
        condition &= day >= date_range.first
    if date_range.last:
        condition &= day <= date_range.last
    return condition


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def arrived_between(
    column: str, since: int | None = None, before: int | None = None
) -> Column:
    """Check whether an arrival timestamp is in `[since, before)`, with both bounds in epoch microseconds."""
    condition = F.lit(True)
    if since is not None:
        condition &= F.col(column) >= F.timestamp_micros(F.lit(since))
    if before is not None:
        condition &= F.col(column) < F.timestamp_micros(F.lit(before))
    return condition
