"""Filters that keep the recent end of a table. Their bounds are literals, so scans can prune."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, desc, lit, row_number

from loanlens.functions.dates import timestamp_ntz_literal
from loanlens.settings import DEFAULTS


def filter_by_lookback(
    rows: DataFrame, column: str, as_of: date, days: int | None = None
) -> DataFrame:
    """Rows dated `days` before `as_of` or later. Missing or zero days mean the usual look-back."""
    return rows.filter(
        col(column) >= date_sub(lit(as_of), days or DEFAULTS.lookback_days)
    )


def get_cutoff_date(
    stored: DataFrame, column: str, *, months: int = 0, days: int = 0
) -> date | None:
    """The day a buffer of `months` and `days` before the newest date in `stored`, if it has one."""
    return stored.agg(date_sub(add_months(F.max(column), -months), days)).first()[0]


def filter_incremental(
    rows: DataFrame, stored: DataFrame, column: str, *, months: int = 0, days: int = 0
) -> DataFrame:
    """Rows from the `cut_off` of `stored` onward. Without one the run is full, and all are kept."""
    first_day = get_cutoff_date(stored, column, months=months, days=days)
    return rows if first_day is None else rows.filter(col(column) >= first_day)


def filter_received_by(rows: DataFrame, moment: datetime) -> DataFrame:
    """Rows whose `received_at` is no later than `moment`."""
    return rows.filter(col("received_at") <= timestamp_ntz_literal(moment))


def get_latest_periods(trend: DataFrame, column: str, count: int) -> DataFrame:
    """The `count` rows with the greatest `column`, numbered oldest first in `period_no`."""
    newest = trend.orderBy(desc(column)).limit(count)
    return newest.withColumn("period_no", row_number().over(Window.orderBy(column)))
