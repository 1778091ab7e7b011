"""Transform the small, aggregated dashboard datasets into chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from loanlens.dashboard.datasets import province_order
from loanlens.functions.numbers import percent
from loanlens.operators.date_filters import get_latest_periods

CHART_PERIODS = 12

# Minimum delinquency rates, in percent, for a province to be graded high or medium severity.
HIGH_SEVERITY_THRESHOLD = 30
MEDIUM_SEVERITY_THRESHOLD = 22

# Distribution chart label for each count column, in display order.
_BAR_LABELS = {
    "current_count": "Current",
    "dpd_30_count": "DPD 1-30",
    "dpd_60_count": "DPD 31-60",
    "dpd_90_count": "DPD 61-90",
    "serious_delinq_count": "90+ / C-O",
}


def _build_trend_series(
    name: str, trend: DataFrame, total_col: str, rate_col: str, periods: int
) -> DataFrame:
    return get_latest_periods(trend, "month", periods).select(
        lit(name).alias("trend"),
        "month",
        "period_no",
        col(total_col).alias("total"),
        col(rate_col).cast("decimal(6,3)").alias("rate_pct"),
    )


def recent_trends(
    delinquency: DataFrame, nsf: DataFrame, periods: int = CHART_PERIODS
) -> DataFrame:
    """Union the latest `periods` months with data from each trend, using a common schema."""
    return _build_trend_series(
        "delinquency", delinquency, "total_accounts", "delinquency_rate_pct", periods
    ).unionByName(
        _build_trend_series("nsf", nsf, "total_payments", "nsf_rate_pct", periods)
    )


def latest_distribution(delinquency: DataFrame) -> DataFrame:
    """Unpivot the latest month of the delinquency trend into five bars, scaled to the largest."""
    max_count = greatest(*_BAR_LABELS)
    bars = [
        struct(
            lit(bucket_no).alias("bucket_no"),
            lit(label).alias("label"),
            col(count_col).alias("account_count"),
            percent(count_col, max_count, "decimal(4,1)").alias("pct_of_largest"),
        )
        for bucket_no, (count_col, label) in enumerate(_BAR_LABELS.items(), start=1)
    ]
    return delinquency.orderBy(desc("month")).limit(1).select(inline(array(bars)))


def add_province_severity(breakdown: DataFrame) -> DataFrame:
    """Add severity, percentage of the highest rate and display order to the province breakdown."""
    rate = col("delinquency_rate_pct")
    display_window = Window.orderBy(*province_order())
    full_window = display_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return breakdown.withColumns(
        {
            "severity": (
                when(rate >= HIGH_SEVERITY_THRESHOLD, "high")
                .when(rate >= MEDIUM_SEVERITY_THRESHOLD, "medium")
                .otherwise("low")
            ),
            "pct_of_highest": percent(
                rate, F.max(rate).over(full_window), "decimal(4,1)"
            ),
            "display_no": row_number().over(display_window),
        }
    )
