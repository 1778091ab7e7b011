"""Aggregations of the reporting table for the weekly risk review."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
)

from loanlens.functions.columns import alias_columns
from loanlens.functions.credit import ALL_BUCKETS, is_charged_off
from loanlens.functions.dates import calendar_months_between, quarter_start
from loanlens.functions.numbers import MONEY_TOTAL, money_sum, safe_divide

VINTAGE_MONTHS = 24

_GROUP_KEYS = ["snapshot_month", "product_type"]


def _count_distinct_accounts(df: DataFrame) -> DataFrame:
    """Count distinct accounts per month and product, overall and by DPD bucket.

    An account can appear in two buckets in one month, so `total_accounts` is not the sum of the
    per-bucket counts in the `accounts_in` map. Flagging each account's buckets first gives both
    from a single shuffle of little more than the account ID.
    """
    bucket_flags = [
        bool_or(col("dpd_bucket") == bucket).alias(bucket) for bucket in ALL_BUCKETS
    ]
    counts = array([count_if(bucket) for bucket in ALL_BUCKETS])
    return (
        df.groupBy(*_GROUP_KEYS, "account_id")
        .agg(*bucket_flags)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("total_accounts"),
            map_from_arrays(lit(list(ALL_BUCKETS)), counts).alias("accounts_in"),
        )
    )


def summary_groups(reporting: DataFrame) -> GroupedData:
    """Group reporting rows by month, product and DPD bucket, excluding null products."""
    return reporting.filter(col("product_type").isNotNull()).groupBy(
        *_GROUP_KEYS, "dpd_bucket"
    )


def portfolio_risk_summary(reporting: DataFrame) -> DataFrame:
    """Aggregate volumes, roll counts, payment behaviour and losses by month, product and bucket.

    Also computes each bucket's share of its product's portfolio for the month. Rows with a null
    product belong to no portfolio and are excluded.
    """
    row_count = count("*")
    direction = col("roll_direction")
    utilization = col("utilization_rate")
    measures = {
        "total_balance_cad": money_sum("statement_balance_cad"),
        "avg_utilization_rate": safe_divide(
            F.sum(utilization), count(utilization), default=None
        ),
        "accounts_rolled_worse": count_if(direction == "roll_worse"),
        "accounts_rolled_better": count_if(direction == "roll_better"),
        "accounts_stable": count_if(direction == "stable"),
        "pct_paid_minimum": count_if("paid_at_least_minimum") / row_count,
        "pct_paid_full": count_if("paid_in_full") / row_count,
        "pct_no_payment": count_if("made_no_payment") / row_count,
        "avg_nsf_per_account": avg("monthly_return_count"),
        "high_nsf_risk_accounts": count_if("is_high_nsf_risk"),
        "total_estimated_loss_cad": money_sum("estimated_loss_exposure_cad"),
        "total_payment_shortfall_cad": money_sum("payment_shortfall_cad"),
        "thin_file_account_count": count_if("is_thin_file"),
    }
    bucket_metrics = summary_groups(reporting).agg(*alias_columns(measures))

    account_count = col("accounts_in")[col("dpd_bucket")]
    portfolio_balance = (
        F.sum("total_balance_cad")
        .over(Window.partitionBy(*_GROUP_KEYS))
        .cast(MONEY_TOTAL)
    )
    return bucket_metrics.join(_count_distinct_accounts(reporting), _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "dpd_bucket",
        account_count.alias("account_count"),
        *measures,
        "total_accounts",
        portfolio_balance.alias("portfolio_total_balance_cad"),
        safe_divide(account_count, "total_accounts").alias("pct_of_portfolio_by_count"),
        safe_divide("total_balance_cad", portfolio_balance).alias(
            "pct_of_portfolio_by_balance"
        ),
        safe_divide("accounts_rolled_worse", account_count).alias("roll_worse_rate"),
        safe_divide("total_estimated_loss_cad", "total_balance_cad").alias("ecl_rate"),
    )


def vintage_curve(reporting: DataFrame, max_months: int = VINTAGE_MONTHS) -> DataFrame:
    """Compute charged-off exposure over balance by opening quarter and months on book (`mob`).

    Each row is a point-in-time view of the cohort at that age. The `cumulative_` columns are not
    running totals: they accumulate only because charged-off accounts keep reporting.
    """
    with_vintage = reporting.withColumns(
        {
            "vintage_quarter": quarter_start("account_opened_at"),
            "mob": calendar_months_between("account_opened_at", "snapshot_month"),
        }
    )
    cohort_metrics = (
        with_vintage.filter(col("mob").between(0, max_months))
        .groupBy("vintage_quarter", "mob")
        .agg(
            count_distinct("account_id").alias("accounts_in_cohort"),
            count_if(is_charged_off()).alias("charged_off_count"),
            money_sum("estimated_loss_exposure_cad").alias("cumulative_loss_cad"),
            money_sum("statement_balance_cad").alias("cohort_balance_cad"),
        )
    )
    loss_rate = safe_divide("cumulative_loss_cad", "cohort_balance_cad")
    return cohort_metrics.withColumn("cumulative_co_rate", loss_rate)
