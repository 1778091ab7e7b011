"""Behavioural features per statement: changes since the previous one and payment activity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    struct,
    when,
)

from loanlens.functions.credit import dpd_bucket
from loanlens.functions.dates import month_start
from loanlens.functions.numbers import MONEY_TOTAL, money_total, coalesce_zero
from loanlens.marts.staging import STATEMENT_MEASURES, statement_flags
from loanlens.operators.joins import union_by_name
from loanlens.operators.previous_row import with_previous, with_previous_in_slices
from loanlens.operators.skew import find_hot_keys
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import materialize

ACCOUNT_ATTRIBUTES = (
    "product_type",
    "opened_at",
    "account_age_months",
    "account_status",
)

FEATURE_COLUMNS = (
    "balance_id",
    "account_id",
    "borrower_id",
    "snapshot_month",
    "snapshot_month_key",
    *ACCOUNT_ATTRIBUTES,
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "minimum_payment_cad",
    "days_past_due",
    "dpd_bucket",
    "prev_dpd_bucket",
    "prev_days_past_due",
    "roll_direction",
    "paid_at_least_minimum",
    "paid_in_full",
    "made_no_payment",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
    "utilization_delta_mom",
)

STATEMENT_ORDER = ("snapshot_month", "balance_id", *STATEMENT_MEASURES)
_COMPARISON_COLUMNS = ("days_past_due", "utilization_rate")
_PAYMENT_TOTALS = ("settled_amount", "return_count", "nsf_trailing_3m")
TRAILING_PAYMENT_MONTHS = 3


def monthly_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate staged payments by account and month, without deduplicating."""
    return payments.groupBy("account_id", "payment_month").agg(
        money_total("payment_amount_cad", where=col("is_settled")).alias(
            "settled_amount"
        ),
        count_if("is_returned").alias("return_count"),
        count_if("is_nsf_return").alias("nsf_count"),
        count("*").alias("total_payment_attempts"),
    )


def combine_payment_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge `monthly_payment_totals` results computed over disjoint sets of payments."""
    count_cols = ("return_count", "nsf_count", "total_payment_attempts")
    return partial_totals.groupBy("account_id", "payment_month").agg(
        money_total("settled_amount").alias("settled_amount"),
        *[F.sum(name).alias(name) for name in count_cols],
    )


def with_trailing_nsf(totals: DataFrame) -> DataFrame:
    """Add `nsf_trailing_3m` to monthly totals.

    The window covers the account's last three months *with payments*, even if not consecutive. It
    runs over aggregated totals, so even a pooled collection account has only one row per month.
    """
    trailing_window = (
        Window.partitionBy("account_id")
        .orderBy(asc_nulls_last("payment_month"))
        .rowsBetween(1 - TRAILING_PAYMENT_MONTHS, Window.currentRow)
    )
    return totals.withColumn(
        "nsf_trailing_3m", F.sum("nsf_count").over(trailing_window)
    )


@cache
def _statement_features(settings: Settings) -> dict[str, Column]:
    """Return features derived from a statement and its month's payment totals."""
    return {
        **statement_flags(settings),
        "monthly_settled_amount": coalesce_zero("paid.settled_amount").cast(
            MONEY_TOTAL
        ),
        "monthly_return_count": coalesce_zero("paid.return_count"),
        "nsf_trailing_3m": coalesce_zero("paid.nsf_trailing_3m"),
    }


@cache
def _lag_features(settings: Settings) -> dict[str, Column]:
    """Return features that compare a statement with the account's `previous` statement."""
    is_first = col("previous").isNull()
    dpd = col("days_past_due")
    prev_dpd = col("previous.days_past_due")
    utilization = col("utilization_rate")
    return {
        "prev_dpd_bucket": when(~is_first, dpd_bucket(prev_dpd, settings)),
        "prev_days_past_due": prev_dpd,
        "roll_direction": (
            when(is_first, "new_account")
            .when(dpd > coalesce_zero(prev_dpd), "roll_worse")
            .when(dpd < coalesce_zero(prev_dpd), "roll_better")
            .otherwise("stable")
        ),
        "utilization_delta_mom": utilization
        - coalesce("previous.utilization_rate", utilization),
    }


def _join_payments_and_accounts(
    statements: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join statements to monthly payments and accounts, allowing AQE skew join optimization.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle.
    """
    return (
        statements.withColumn("payment_month", month_start("snapshot_month"))
        .join(payments.hint("rebalance"), ["account_id", "payment_month"], "left")
        .drop("payment_month")
        .join(accounts, "account_id")
    )


def _join_regular_accounts(
    statements: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the previous statement, payments and account attributes, shuffling statements once.

    The lag window leaves statements partitioned and sorted by account, so the sort-merge joins
    need no further shuffle or sort of them. Adding the month as a join key would break that, so
    payment totals are collected into one map per account, keyed by each month with payments.
    """
    payment_maps = payments.groupBy("account_id").agg(
        map_from_entries(collect_list(struct("payment_month", "paid"))).alias(
            "calendar"
        )
    )
    return (
        with_previous(statements, ["account_id"], STATEMENT_ORDER, _COMPARISON_COLUMNS)
        .join(payment_maps.hint("merge"), "account_id", "left")
        .withColumn("paid", col("calendar")[month_start("snapshot_month")])
        .drop("calendar")
        .join(accounts.hint("merge"), "account_id")
    )


def _join_hot_accounts(
    statements: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the same rows as `_join_regular_accounts`, for accounts too large for one task.

    Their account rows and payment totals are usually small. Materializing them gives Spark size
    statistics, so it can broadcast them if they are small and split the skewed join otherwise.
    """
    lagged = with_previous_in_slices(
        statements, ["account_id"], STATEMENT_ORDER, _COMPARISON_COLUMNS
    )
    return _join_payments_and_accounts(
        lagged, materialize(accounts), materialize(payments)
    )


def _join_with_previous_statement(
    inputs: Sequence[DataFrame], hot_key_rows: int
) -> DataFrame:
    """Join statements, accounts and payments and add `previous`, handling hot keys separately."""
    account_ids = union_by_name(df.select("account_id") for df in inputs[:2])
    hot_keys = find_hot_keys(account_ids, "account_id", hot_key_rows)
    if hot_keys is None:
        return _join_regular_accounts(*inputs)
    regular = _join_regular_accounts(
        *(df.join(hot_keys, "account_id", "left_anti") for df in inputs)
    )
    skewed = _join_hot_accounts(
        *(df.join(hot_keys, "account_id", "left_semi") for df in inputs)
    )
    return regular.unionByName(skewed)


def enrich_statements(
    statements: DataFrame,
    accounts: DataFrame,
    payment_months: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    with_movement: bool = True,
) -> DataFrame:
    """Join staged statements to `accounts` and add the behavioural features.

    `accounts` contains `account_id` and any attributes to include in the result.
    `payment_months` is the output of `with_trailing_nsf`. Statements with no matching account are
    dropped, and duplicate rows on either side fan out.

    Lag features are added only if `with_movement` is set. In that case, hot accounts are detected
    by sampling and handled separately, and statements are shuffled once. Only their keys and
    measures are shuffled; flags and labels are recomputed afterwards.
    """
    measures = statements.select("account_id", *STATEMENT_ORDER)
    payments = payment_months.dropna(subset="payment_month").select(
        "account_id", "payment_month", struct(*_PAYMENT_TOTALS).alias("paid")
    )
    if not with_movement:
        # Force sort-merge joins: Spark overestimates the size of the joined accounts and would
        # otherwise broadcast the statements.
        joined = _join_payments_and_accounts(
            measures, accounts.hint("merge"), payments.hint("merge")
        )
        return joined.withColumns(_statement_features(settings))
    joined = _join_with_previous_statement(
        [measures, accounts, payments], settings.hot_key_rows
    )
    return joined.withColumns(_statement_features(settings) | _lag_features(settings))


def risk_features(
    statements: DataFrame,
    accounts: DataFrame,
    payment_months: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature table: statements with account attributes and behavioural features."""
    attributes = accounts.select("account_id", "borrower_id", *ACCOUNT_ATTRIBUTES)
    enriched = enrich_statements(statements, attributes, payment_months, settings)
    return enriched.select(*FEATURE_COLUMNS)
