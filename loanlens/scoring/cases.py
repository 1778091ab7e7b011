"""Training examples for default risk: performing statements labelled with their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from loanlens.functions.credit import DEFAULT_AFTER_DAYS
from loanlens.risk.returns import calendar_month_window, with_trailing_payments
from loanlens.settings import DEFAULTS, Settings

HORIZON_MONTHS = 6
_LOOKBACK_MONTHS = 12


def default_cases(
    latest_statements: DataFrame,
    latest_payments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return performing statements whose outcome horizon is fully observed.

    The `defaulted` label marks accounts that defaulted within the horizon. All other columns are
    backward-looking: trailing payment metrics and the previous twelve months of history.
    """
    horizon = calendar_month_window(1, HORIZON_MONTHS)
    lookback = calendar_month_window(-_LOOKBACK_MONTHS, -1)
    dpd = col("days_past_due")
    paid_in_full = (col("amount_paid_cad") >= col("statement_balance_cad")).cast("int")
    labelled = with_trailing_payments(latest_statements, latest_payments).withColumns(
        {
            "defaulted": (F.max(dpd).over(horizon) > DEFAULT_AFTER_DAYS).eqNullSafe(
                True
            ),
            "worst_days_before": F.max(dpd).over(lookback),
            "late_months_before": count_if(dpd > 0).over(lookback),
            "paid_full_share_before": avg(paid_in_full).over(lookback),
        }
    )
    is_fully_observed = col("statement_month") <= settings.month_start(HORIZON_MONTHS)
    return labelled.filter(is_fully_observed & dpd.between(0, DEFAULT_AFTER_DAYS))
