"""Deduplication of statements, payments and accounts from feeds that resend and reissue rows.

The most recently received row is kept in full. Ties are broken by the remaining columns, so the
result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import add_months, col, count, lead, lit, when

from loanlens.functions.credit import dpd_bucket
from loanlens.functions.dates import month_start
from loanlens.marts.staging import STATEMENT_MEASURES, is_nsf_return
from loanlens.operators.joins import lookup_join
from loanlens.operators.ranking import max_row_per_key
from loanlens.settings import DEFAULTS, Settings

STATEMENT_RANKING = ("received_at", "balance_id", "snapshot_month", *STATEMENT_MEASURES)
PAYMENT_RANKING = (
    "received_at",
    "payment_status",
    "account_id",
    "payment_date",
    "payment_amount_cad",
    "payment_method",
)
_ACCOUNT_RANKING = (
    "received_at",
    "borrower_id",
    "product_type",
    "opened_at",
    "closed_at_raw",
    "credit_limit_cad",
    "account_status",
    "closed_at",
)
_BORROWER_ATTRIBUTES = ("province_code", "onboarded_at", "credit_score_band")


def latest_statements(
    statements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest staged statement per account and calendar month (`statement_month`).

    The result has at most one row per account and month, so windows partitioned by account are
    safe from skew regardless of how many rows the feed has for an account.
    """
    keys = ["account_id", "statement_month"]
    monthly = statements.withColumn("statement_month", month_start("snapshot_month"))
    return max_row_per_key(monthly, keys, STATEMENT_RANKING).select(
        *keys,
        "balance_id",
        *STATEMENT_MEASURES,
        dpd_bucket("days_past_due", settings).alias("dpd_bucket"),
    )


def latest_payments(payments: DataFrame) -> DataFrame:
    """Return the latest record per staged payment, with the number of times it was delivered."""
    latest = max_row_per_key(
        payments, ["payment_id"], PAYMENT_RANKING, delivery_count=count("*")
    )
    return latest.select(
        "payment_id",
        "account_id",
        "payment_date",
        "payment_amount_cad",
        "payment_method",
        "payment_status",
        is_nsf_return().eqNullSafe(True).alias("is_nsf"),
        "delivery_count",
    )


def account_master(accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return the latest record per account, left-joined to its borrower's latest record."""
    current_accounts = max_row_per_key(accounts, ["account_id"], _ACCOUNT_RANKING)
    current_borrowers = max_row_per_key(
        borrowers, ["borrower_id"], ["received_at", *_BORROWER_ATTRIBUTES]
    ).select("borrower_id", *_BORROWER_ATTRIBUTES, lit(True).alias("found"))
    return lookup_join(
        current_accounts, current_borrowers, ["borrower_id"], "left"
    ).select(
        "account_id",
        "borrower_id",
        "product_type",
        "opened_at",
        "closed_at",
        "credit_limit_cad",
        "account_status",
        *_BORROWER_ATTRIBUTES,
        col("found").isNotNull().alias("borrower_known"),
    )


def account_timeline_window() -> WindowSpec:
    """Return a window over `latest_statements`, partitioned by account and ordered by month."""
    return Window.partitionBy("account_id").orderBy("statement_month")


def adjacent_month_value(column: Column | str, offset: int) -> Column:
    """Return the account's `column` for the next (+1) or previous (-1) calendar month, or null."""
    window = account_timeline_window()
    month = col("statement_month")
    is_adjacent = lead(month, offset).over(window) == add_months(month, offset)
    return when(is_adjacent, lead(column, offset).over(window))
