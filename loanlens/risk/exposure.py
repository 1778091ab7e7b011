"""Borrower exposure, concentration metrics and the delinquency watch list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from loanlens.functions.credit import CURRENT, DEFAULT_AFTER_DAYS, DELINQUENT_AFTER_DAYS
from loanlens.functions.numbers import (
    MONEY_TOTAL,
    ceil_divide,
    money_total,
    safe_divide,
)
from loanlens.operators.joins import lookup_join
from loanlens.operators.ranking import top_n_per_key
from loanlens.operators.running import cumulative_counts
from loanlens.storage.scratch import materialize

WATCH_LIST_LENGTH = 20


def borrower_exposure(
    latest_statements: DataFrame, account_master: DataFrame
) -> DataFrame:
    """Aggregate account exposure by borrower and month.

    When one account is in default, the borrower's accounts that are still current are also at
    risk. Their total balance is reported as `cross_default_balance_cad`.
    """
    balance = money_total("statement_balance_cad")
    limit = money_total("credit_limit_cad")
    current_bucket_balance = money_total(
        "statement_balance_cad", where=col("dpd_bucket") == CURRENT
    )
    max_days_past_due = F.max("days_past_due")
    cross_default_balance = (
        when(max_days_past_due > DEFAULT_AFTER_DAYS, current_bucket_balance)
        .otherwise(0)
        .cast(MONEY_TOTAL)
    )
    return (
        latest_statements.join(
            account_master.select("account_id", "borrower_id"), "account_id"
        )
        .groupBy("borrower_id", "statement_month")
        .agg(
            count("*").alias("account_count"),
            balance.alias("total_balance_cad"),
            limit.alias("total_limit_cad"),
            safe_divide(balance, limit).alias("utilization"),
            max_days_past_due.alias("worst_days_past_due"),
            cross_default_balance.alias("cross_default_balance_cad"),
        )
    )


def concentration_metrics(exposures: DataFrame) -> DataFrame:
    """Compute each month's exact median balance, top shares, Herfindahl index and Gini coefficient.

    Borrowers with equal balances have consecutive ranks, so each metric is a closed-form aggregate
    over distinct balances. This avoids sorting a whole month in a single partition.
    """
    balances = exposures.select(
        "statement_month", col("total_balance_cad").alias("balance")
    )
    balance_counts = cumulative_counts(
        balances.filter(col("balance") > 0),
        ["statement_month"],
        "balance",
        holders=count("*"),
    )
    balance = col("balance")
    frequency = col("holders")
    count_below = col("holders_below")
    total_count = col("holders_total")
    count_above = total_count - count_below - frequency
    total_balance = F.sum(balance * frequency)

    def top_quantile_share(num_quantiles: int) -> Column:
        count_in_top = greatest(
            lit(0),
            least(frequency, ceil_divide(total_count, num_quantiles) - count_above),
        )
        return safe_divide(F.sum(balance * count_in_top), total_balance)

    sum_of_squares = F.sum(balance * balance * frequency)
    rank_weighted_sum = F.sum(balance * frequency * (count_below - count_above))
    return balance_counts.groupBy("statement_month").agg(
        F.sum(frequency).alias("borrower_count"),
        total_balance.cast(MONEY_TOTAL).alias("total_balance_cad"),
        F.max(when(count_below < ceil_divide(total_count, 2), balance)).alias(
            "median_balance_cad"
        ),
        top_quantile_share(100).alias("top_1pct_share"),
        top_quantile_share(10).alias("top_10pct_share"),
        safe_divide(sum_of_squares, F.pow(total_balance, 2)).alias("herfindahl"),
        safe_divide(rank_weighted_sum, total_balance * F.sum(frequency)).alias("gini"),
    )


def watch_list(
    latest_statements: DataFrame,
    account_master: DataFrame,
    top_n: int = WATCH_LIST_LENGTH,
) -> DataFrame:
    """Return the top delinquent balances per month and province, with shares of that group's total."""
    balance = col("statement_balance_cad")
    days_past_due = col("days_past_due")
    group_keys = ["statement_month", "province_code"]
    output_cols = [
        "account_id",
        "borrower_id",
        "statement_balance_cad",
        "days_past_due",
    ]
    candidates = materialize(
        latest_statements.filter(
            (days_past_due > DELINQUENT_AFTER_DAYS) & (balance > 0)
        )
        .join(
            account_master.select("account_id", "borrower_id", "province_code"),
            "account_id",
        )
        .select(*group_keys, *output_cols)
    )
    order_cols = [balance.desc(), days_past_due.desc(), "account_id"]
    top_accounts = top_n_per_key(candidates, group_keys, order_cols, top_n, "place")
    totals = candidates.groupBy(*group_keys).agg(F.sum(balance).alias("delinquent"))
    return lookup_join(top_accounts, totals, group_keys).select(
        *group_keys,
        "place",
        *output_cols,
        safe_divide(balance, "delinquent").alias("share_of_delinquent"),
    )
