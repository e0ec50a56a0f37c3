"""Epoch milliseconds and calendar fields. Always UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds, covering 292,000 years either side of 1970.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def valid_ms_or_null(ms: Column | str) -> Column:
    """Return ``ms``, or null if outside the timestamp range, so an overflow cannot fail a job."""
    return F.when(
        _to_column(ms).between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), _to_column(ms)
    )


def to_time(ms: Column | str) -> Column:
    """Convert epoch milliseconds to ``TIMESTAMP_NTZ``, preserving fractional seconds.

    Out-of-range values, such as epoch nanoseconds, become null. Compare, group and deduplicate
    on the raw milliseconds, and convert only the final output.
    """
    return F.expr(_EPOCH) + F.expr(_MILLISECOND) * valid_ms_or_null(ms)


def to_ms(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch milliseconds."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_EPOCH), F.expr(_MILLISECOND)
    )


def to_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(floor_div(valid_ms_or_null(ms), DAY_MS).cast("int"))


def floor_to(ms: Column | str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``."""
    return floor_div(valid_ms_or_null(ms), interval_ms) * interval_ms


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date or ``TIMESTAMP_NTZ``."""
    return F.trunc(_to_column(date).cast("date"), "week")


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the calendar attributes of a ``TIMESTAMP_NTZ``, keyed by column name.

    ``week`` is the ISO week while ``year`` is the calendar year, so 2024-12-30 is week 1 of
    2024. ``weekday`` runs from 0 for Sunday to 6 for Saturday.
    """
    date = _to_column(timestamp).cast("date")
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "weekday": F.dayofweek(date) - 1,
    }


def datetime_to_ms(dt: datetime) -> int:
    """Convert a Python datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )
