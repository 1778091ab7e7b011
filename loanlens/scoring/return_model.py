"""Payment return probability model, using only features available at payment time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    last,
    last_day,
    struct,
    unix_date,
    when,
)

from loanlens.functions.numbers import coalesce_zero, safe_divide
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import Warehouse
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.scoring.scorecard import ScorecardJob, BinnedFeature
from loanlens.storage.scratch import materialize

SCORED_MONTHS = 6

# Prior pseudocounts used to smooth each account's return rate.
_PRIOR_RETURNS, _PRIOR_PAYMENTS = 0.5, 7

RETURN_MODEL = ScorecardJob(
    name="payment_return",
    key=("payment_id",),
    outcome="returned",
    probability="return_probability",
    signals=(
        BinnedFeature("payment_method", codes=("eft", "interac", "pad", "manual")),
        BinnedFeature("payment_amount_cad", edges=(20, 50, 150, 500)),
        BinnedFeature("return_rate_before", edges=(0.02, 0.04, 0.07, 0.11, 0.17, 0.25)),
        BinnedFeature("days_since_return", edges=(4, 15, 45, 120)),
        BinnedFeature("last_days_past_due", edges=(1, 31, 91)),
        BinnedFeature("last_utilization", edges=(0.3, 0.6, 0.9)),
        BinnedFeature("multiple_of_minimum", edges=(0.9, 1.1, 3)),
    ),
)


def _daily_account_features(
    outcomes_df: DataFrame, latest_statements: DataFrame
) -> DataFrame:
    """Compute point-in-time features per account and payment date, as of the previous day.

    Payments are pre-aggregated by day so that pooled accounts do not skew the window partitions.
    Each statement is dated to the last day of its month.
    """
    daily_counts_df = (
        outcomes_df.filter(col("account_id").isNotNull())
        .groupBy("account_id", "payment_date")
        .agg(count("*").alias("payments"), count_if("returned").alias("returns"))
    )
    statements_df = latest_statements.select(
        "account_id",
        last_day("statement_month").alias("payment_date"),
        struct("days_past_due", "utilization_rate", "minimum_payment_cad").alias(
            "statement"
        ),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    prior_days = account_window.rangeBetween(Window.unboundedPreceding, -1)
    returns, payments = (
        coalesce_zero(F.sum(name).over(prior_days)) for name in ("returns", "payments")
    )
    last_return_date = F.max(when(col("returns") > 0, col("payment_date"))).over(
        prior_days
    )
    events_df = union_by_name([daily_counts_df, statements_df]).withColumn(
        "day", unix_date("payment_date")
    )
    features_df = events_df.select(
        "account_id",
        "payment_date",
        "payments",
        ((returns + _PRIOR_RETURNS) / (payments + _PRIOR_PAYMENTS)).alias(
            "return_rate_before"
        ),
        datediff("payment_date", last_return_date).alias("days_since_return"),
        last("statement", ignorenulls=True).over(prior_days).alias("statement"),
    )
    return features_df.filter(col("payments").isNotNull()).drop("payments")


def return_features(
    latest_payments: DataFrame, latest_statements: DataFrame
) -> DataFrame:
    """Build features and the `returned` label for settled or returned payments that have a date."""
    status = col("payment_status")
    is_eligible = status.isin("settled", "returned") & col("payment_date").isNotNull()
    outcomes_df = latest_payments.filter(is_eligible).withColumn(
        "returned", status == "returned"
    )
    history_df = _daily_account_features(outcomes_df, latest_statements)
    payment_ratio = safe_divide(
        "payment_amount_cad", "statement.minimum_payment_cad", default=None
    )
    statement_features = {
        "last_days_past_due": col("statement.days_past_due"),
        "last_utilization": col("statement.utilization_rate"),
        "multiple_of_minimum": payment_ratio,
    }
    enriched_df = lookup_join(
        outcomes_df, history_df, ["account_id", "payment_date"], "left"
    )
    return enriched_df.withColumns(statement_features).select(
        "payment_date", *RETURN_MODEL.columns
    )


def score_returns(portfolio: Portfolio, warehouse: Warehouse) -> DataFrame:
    """Score the last six months of payments with a model trained on all earlier payments."""
    features_df = materialize(
        return_features(portfolio.latest_payments, portfolio.latest_statements)
    )
    is_holdout = col("payment_date") > portfolio.settings.month_end(SCORED_MONTHS)
    return RETURN_MODEL.run(
        warehouse, features_df.filter(~is_holdout), features_df.filter(is_holdout)
    )
