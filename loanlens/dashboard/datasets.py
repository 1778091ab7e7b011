"""The five dashboard datasets, computed directly from the staged feeds.

Duplicate feed rows are counted as in the reporting table. Each dataset pre-aggregates its inputs
by account before joining, so duplicates become weights instead of causing join fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from loanlens.functions.credit import CHARGE_OFF, CURRENT, expected_loss, is_charged_off
from loanlens.functions.dates import month_label, month_start
from loanlens.functions.numbers import MONEY_TOTAL, coalesce_zero, percent
from loanlens.operators.joins import lookup_join
from loanlens.settings import DEFAULTS, Settings

# First months shown by the trend charts and by the product roll-up.
TRENDS_START_DATE = date(2023, 1, 1)
ROLLUP_START_DATE = date(2024, 1, 1)


def _mean(column: str) -> Column:
    """Average a decimal column at much higher precision than any reported metric."""
    return try_divide(F.sum(column), count(column)).cast("decimal(26,16)")


def _weighted_sum(column: str) -> Column:
    """Sum a decimal column, weighting each row by `copies`."""
    return F.sum(col(column) * col("copies").cast("decimal(11,0)"))


def kpis(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute one row of KPIs. Balance and utilization use each account's lifetime mean."""
    status = col("account_status")
    conditions = {
        "in_arrears": col("is_delinquent"),
        "current_accounts": status == "current",
        "delinquent_accounts": status.startswith("delinquent"),
        "charged_off_accounts": col("is_charged_off"),
    }
    account_counts = accounts.groupBy("account_id").agg(
        count("*").alias("copies"),
        *[count_if(cond).alias(n) for n, cond in conditions.items()],
    )
    account_means = statements.groupBy("account_id").agg(
        _mean("statement_balance_cad").alias("balance"),
        _mean("utilization_rate").alias("rate"),
    )
    borrowers = accounts.select("borrower_id").distinct()
    facts = account_counts.join(account_means, "account_id", "left").unionByName(
        borrowers, True
    )

    # Sums of repeating decimals can fall just below a rounding tie; the inner round corrects this.
    balance = F.round(F.round(_weighted_sum("balance"), 10), 2)
    rate_weight = F.sum(when(col("rate").isNotNull(), col("copies")))
    avg_utilization = (
        F.round(_weighted_sum("rate"), 12).cast("decimal(28,12)") / rate_weight
    )
    status_cols = ("current_accounts", "delinquent_accounts", "charged_off_accounts")
    return facts.agg(
        count("account_id").alias("total_accounts"),
        count("borrower_id").alias("total_borrowers"),
        balance.cast("double").alias("total_portfolio_balance"),
        (avg_utilization * 100).cast("decimal(6,1)").alias("avg_utilization_pct"),
        percent(F.sum("in_arrears"), F.sum("copies"), "decimal(5,2)").alias(
            "delinquency_rate_pct"
        ),
        percent(F.sum("charged_off_accounts"), F.sum("copies"), "decimal(5,2)").alias(
            "charge_off_rate_pct"
        ),
        *[coalesce_zero(F.sum(name)).alias(name) for name in status_cols],
    )


def delinquency_count_conditions() -> dict[str, Column]:
    """Return the statement-level condition for each account count in the delinquency trend."""
    bucket = col("dpd_bucket")
    return {
        "current_count": bucket == CURRENT,
        "dpd_30_count": bucket == "dpd_1_30",
        "dpd_60_count": bucket == "dpd_31_60",
        "dpd_90_count": bucket == "dpd_61_90",
        "serious_delinq_count": bucket.isin("dpd_91_180", CHARGE_OFF),
        "total_accounts": lit(True),
        "not_current": bucket != CURRENT,
    }


def format_delinquency_trend(counts: DataFrame) -> DataFrame:
    """Format monthly `delinquency_count_conditions` counts and add the delinquency rate."""
    rate = percent("not_current", "total_accounts", "decimal(5,2)")
    formatted = counts.withColumns(
        {"month": month_label("month"), "delinquency_rate_pct": rate}
    )
    return formatted.drop("not_current")


def delinquency_trend(
    statements: DataFrame, start_date: date = TRENDS_START_DATE
) -> DataFrame:
    """Count distinct accounts per month and DPD bucket, with the percentage that is not current.

    Seven distinct counts would shuffle every statement seven times. Pre-aggregating to boolean
    flags per account and month needs only one shuffle of a few columns.
    """
    conditions = delinquency_count_conditions()
    counts = (
        statements.filter(col("snapshot_month") >= start_date)
        .groupBy(month_start("snapshot_month").alias("month"), "account_id")
        .agg(*[bool_or(cond).alias(name) for name, cond in conditions.items()])
        .groupBy("month")
        .agg(*[count_if(name).alias(name) for name in conditions])
    )
    return format_delinquency_trend(counts)


def portfolio_summary(
    statements: DataFrame,
    accounts: DataFrame,
    settings: Settings = DEFAULTS,
    start_date: date = ROLLUP_START_DATE,
) -> DataFrame:
    """Aggregate accounts, balances and payment behaviour by month, product and DPD bucket.

    Unlike in the reporting table, the loss is rounded once per group and not per statement.
    """
    account_months = (
        statements.filter(col("snapshot_month") >= start_date)
        .groupBy(
            "account_id", month_start("snapshot_month").alias("month"), "dpd_bucket"
        )
        .agg(
            F.sum("statement_balance_cad").alias("balance"),
            F.sum("utilization_rate").alias("rate_sum"),
            count("utilization_rate").alias("rated"),
            count_if("made_no_payment").alias("unpaid"),
            count_if("paid_in_full").alias("paid_full"),
        )
    )
    products = accounts.groupBy("account_id", "product_type").agg(
        count("*").alias("copies")
    )

    weight = col("copies")
    balance = _weighted_sum("balance").cast(MONEY_TOTAL)
    rate = percent(
        _weighted_sum("rate_sum"), F.sum(col("rated") * weight), "decimal(6,1)"
    )
    loss = when(is_charged_off(), expected_loss(balance, settings)).otherwise(0)
    summary = (
        account_months.join(products, "account_id")
        .groupBy("month", "product_type", "dpd_bucket")
        .agg(
            count("*").alias("account_count"),
            balance.alias("total_balance_cad"),
            rate.alias("avg_utilization_pct"),
            F.sum(col("unpaid") * weight).alias("no_payment_count"),
            F.sum(col("paid_full") * weight).alias("paid_full_count"),
            loss.cast(MONEY_TOTAL).alias("estimated_loss_cad"),
        )
    )
    return summary.withColumn("month", month_label("month"))


def format_nsf_trend(counts: DataFrame) -> DataFrame:
    """Format `month` and add the NSF rate computed from `nsf_count` and `total_payments`."""
    rate = percent("nsf_count", "total_payments", "decimal(6,3)")
    return counts.withColumns({"month": month_label("month"), "nsf_rate_pct": rate})


def nsf_trend(payments: DataFrame, start_date: date = TRENDS_START_DATE) -> DataFrame:
    """Compute monthly NSF returns as a percentage of all payments, regardless of method."""
    counts = (
        payments.filter(col("payment_date") >= start_date)
        .groupBy(col("payment_month").alias("month"))
        .agg(
            count("*").alias("total_payments"),
            count_if("is_nsf_return").alias("nsf_count"),
        )
    )
    return format_nsf_trend(counts)


def province_breakdown(accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Count accounts by borrower province, with the percentage in a delinquent status."""
    provinces = borrowers.groupBy("borrower_id", "province_code").agg(
        count("*").alias("copies")
    )
    account_statuses = accounts.select("account_id", "borrower_id", "is_delinquent")
    num_delinquent = coalesce_zero(F.sum(when(col("is_delinquent"), col("copies"))))
    return (
        lookup_join(account_statuses, provinces, ["borrower_id"])
        .groupBy("province_code")
        .agg(
            count_distinct("account_id").alias("account_count"),
            percent(num_delinquent, F.sum("copies"), "decimal(5,2)").alias(
                "delinquency_rate_pct"
            ),
        )
    )


def province_order() -> list[Column]:
    """Return the province sort keys: account count descending, then province code."""
    return [desc("account_count"), asc_nulls_last("province_code")]
