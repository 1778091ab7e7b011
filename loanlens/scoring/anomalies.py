"""Payment anomaly detection that flags outlier accounts for fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from loanlens.functions.numbers import coalesce_zero
from loanlens.storage.scratch import materialize

# Maps each account feature to the reason code reported for a high value.
REASONS = {
    "return_share": "frequent_returns",
    "busiest_day_payments": "payment_bursts",
    "largest_payment_to_limit": "payment_beyond_limit",
    "returned_to_limit": "large_returns",
    "unreported_to_limit": "payments_not_on_statements",
}
LEAD_SCORE_THRESHOLD = 4.0

# Pseudocount of successful payments, so a single return does not make a new account an outlier.
_SMOOTHING_COUNT = 5


def payment_patterns(
    latest_payments: DataFrame, latest_statements: DataFrame
) -> DataFrame:
    """Compute the features in `REASONS` for each account with payments.

    Credit limit ratios are null when none of the account's statements has a positive limit.
    """
    status = col("payment_status")
    amount = col("payment_amount_cad")
    payment_stats = (
        latest_payments.filter(col("account_id").isNotNull())
        .groupBy("account_id", "payment_date")
        .agg(
            count("*").alias("payments"),
            count("payment_date").alias("dated"),
            count_if(status == "returned").alias("returns"),
            F.max(amount).alias("largest"),
            F.sum(when(status == "returned", amount)).alias("returned"),
            F.sum(when(status == "settled", amount)).alias("settled"),
        )
        .groupBy("account_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("payments", "returns", "returned", "settled")
            ],
            F.max("dated").alias("busiest_day_payments"),
            F.max("largest").alias("largest"),
        )
    )
    limit = col("credit_limit_cad")
    statement_stats = latest_statements.groupBy("account_id").agg(
        F.max(when(limit > 0, limit)).alias("limit"),
        F.sum("amount_paid_cad").alias("stated"),
    )

    def limit_ratio(value: Column) -> Column:
        return greatest(value, lit(0)).cast("double") / col("limit").cast("double")

    return payment_stats.join(statement_stats, "account_id", "left").select(
        "account_id",
        col("payments").alias("payment_count"),
        (col("returns") / (col("payments") + _SMOOTHING_COUNT)).alias("return_share"),
        "busiest_day_payments",
        limit_ratio(col("largest")).alias("largest_payment_to_limit"),
        limit_ratio(col("returned")).alias("returned_to_limit"),
        limit_ratio(coalesce_zero("settled") - coalesce_zero("stated")).alias(
            "unreported_to_limit"
        ),
    )


def anomaly_scores(features: DataFrame) -> DataFrame:
    """Add the `anomaly_score`, `main_reason` and `is_lead` columns.

    Each feature is log-transformed, so one extreme account cannot mask other outliers, and then
    standardized across the portfolio. Negative z-scores are clipped to zero because values below
    the mean are not suspicious. The score is the Euclidean norm of the clipped z-scores.
    """
    features = materialize(features)
    stat_exprs = [
        struct(avg(log1p(name)), stddev_pop(log1p(name))).alias(name)
        for name in REASONS
    ]
    feature_stats = features.agg(*stat_exprs).first()

    def clipped_z_score(name: str) -> Column:
        mean, stddev = feature_stats[name]
        if not stddev:
            return lit(0.0)
        return greatest((log1p(name) - mean) / stddev, lit(0.0))

    score = sqrt(sum(F.pow(clipped_z_score(name), 2) for name in REASONS))
    reason_scores = [
        struct(clipped_z_score(name).alias("excess"), lit(reason).alias("reason"))
        for name, reason in REASONS.items()
    ]
    return features.withColumns(
        {
            "anomaly_score": score,
            "main_reason": when(score > 0, greatest(*reason_scores)["reason"]),
            "is_lead": score >= LEAD_SCORE_THRESHOLD,
        }
    )
