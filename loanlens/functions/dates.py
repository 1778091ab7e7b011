"""Date and timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    lit,
    make_date,
    month,
    trunc,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def in_utc(timestamp: datetime | None = None) -> datetime:
    """Convert `timestamp` (default: now) to a naive UTC datetime. Naive input is treated as UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal for comparison with ingestion timestamps."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_index(day: Column | str) -> Column:
    """Return a sequential calendar month index, where consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from `start` to `end`; January 31 to February 1 counts as one."""
    return month_index(end) - month_index(start)


def month_key(day: Column | str) -> Column:
    """Return the month as a YYYYMM integer, the partition key for stored tables."""
    return year(day) * 100 + month(day)


def month_label(day: Column | str) -> Column:
    """Format the month as a YYYY-MM string."""
    return date_format(day, "yyyy-MM")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(day, "quarter")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a `timestamp_ntz` column in UTC to microseconds since the Unix epoch."""
    elapsed = col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")
