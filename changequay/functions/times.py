"""Epoch-millisecond arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def day_start_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the Python and JVM time zones."""
    return F.lit(day.isoformat()).cast("date")


def floor_to(epoch_ms: Column, width_ms: int) -> Column:
    """Round ``epoch_ms`` down to a multiple of ``width_ms``, including for timestamps before 1970."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(width_ms))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def local_date(epoch_ms: Column, time_zone: str | None) -> Column:
    """Convert epoch milliseconds to a date in ``time_zone``, or in the session time zone if ``None``."""
    if time_zone is None:
        return F.timestamp_millis(epoch_ms).cast("date")
    return utc_date(
        F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), time_zone))
    )


def hour_of_day(epoch_ms: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.floor(F.pmod(epoch_ms, F.lit(DAY_MS)) / HOUR_MS)


def is_weekend(epoch_ms: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(epoch_ms)) >= 5


def hour_starts(start_date: date, end_date: date) -> Column:
    """Return an array of UTC hour starts, in epoch milliseconds, from ``start_date`` to ``end_date`` inclusive."""
    start_ms = day_start_ms(start_date)
    end_ms = day_start_ms(end_date) + DAY_MS - HOUR_MS
    return F.sequence(
        F.lit(start_ms).cast("long"),
        F.lit(end_ms).cast("long"),
        F.lit(HOUR_MS).cast("long"),
    )
