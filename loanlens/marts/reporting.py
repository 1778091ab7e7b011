"""The wide monthly account table used for regulatory reports, credit bureau files and audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, greatest, lit, when

from loanlens.functions.columns import surrogate_key
from loanlens.functions.credit import expected_loss, is_charged_off
from loanlens.functions.numbers import MONEY_TOTAL
from loanlens.marts.features import ACCOUNT_ATTRIBUTES
from loanlens.marts.staging import LOADED_AT
from loanlens.settings import DEFAULTS, Settings

REPORTING_COLUMNS = (
    "snapshot_id",
    "account_id",
    "borrower_id",
    "province_code",
    "product_type",
    "snapshot_month",
    "snapshot_month_key",
    "account_opened_at",
    "account_age_months",
    "account_status",
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "utilization_delta_mom",
    "days_past_due",
    "dpd_bucket",
    "prev_dpd_bucket",
    "roll_direction",
    "paid_at_least_minimum",
    "paid_in_full",
    "made_no_payment",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
    "credit_score_risk_label",
    "is_thin_file",
    "is_high_nsf_risk",
    "payment_shortfall_cad",
    "estimated_loss_exposure_cad",
)


def reportable_accounts(
    accounts: DataFrame, borrowers: DataFrame, bands: DataFrame
) -> DataFrame:
    """Inner-join staged accounts to borrowers, adding province, risk label and thin-file flag.

    Borrowers are joined to accounts because the statements table has dozens of times more rows.
    """
    risk_labels = bands.select(
        col("band_name").alias("credit_score_band"),
        col("risk_label").alias("credit_score_risk_label"),
    )
    borrower_attributes = borrowers.join(
        risk_labels, "credit_score_band", "left"
    ).select("borrower_id", "province_code", "credit_score_risk_label", "is_thin_file")
    account_attributes = accounts.select(
        "account_id", "borrower_id", *ACCOUNT_ATTRIBUTES
    )
    return account_attributes.join(borrower_attributes, "borrower_id")


@cache
def _measures(settings: Settings) -> dict[str, Column]:
    shortfall = col("minimum_payment_cad") - col("monthly_settled_amount")
    loss = when(
        is_charged_off(), expected_loss("statement_balance_cad", settings)
    ).otherwise(0)
    return {
        "snapshot_id": surrogate_key("account_id", "snapshot_month"),
        "account_opened_at": col("opened_at"),
        "is_high_nsf_risk": col("nsf_trailing_3m") >= settings.high_nsf_count,
        "payment_shortfall_cad": greatest(shortfall, lit(0)).cast(MONEY_TOTAL),
        "estimated_loss_exposure_cad": loss.cast("decimal(14,2)"),
    }


def reporting_rows(
    enriched_statements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build reporting rows from statements enriched with `reportable_accounts`.

    `snapshot_id` is a surrogate key for the account and statement date. Duplicate feed rows
    produce duplicate keys, which are left for the data quality checks to report.
    """
    report = enriched_statements.withColumns(_measures(settings))
    return report.select([name for name in REPORTING_COLUMNS if name in report.columns])


def _audit_columns(run_id: str, settings: Settings) -> dict[str, Column]:
    return {
        "run_as_of": lit(settings.as_of),
        LOADED_AT: current_timestamp(),
        "run_id": lit(run_id),
    }


def with_audit_columns(
    df: DataFrame, run_id: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the audit columns for persisted rows: `run_as_of`, `loaded_at` and `run_id`."""
    return df.withColumns(_audit_columns(run_id, settings))


def derived_columns(
    run_id: str,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = REPORTING_COLUMNS,
) -> dict[str, Column]:
    """Return expressions for columns that can be dropped before a shuffle and recomputed after.

    These are the audit columns, plus `snapshot_id` if `columns` includes it and its source columns.
    """
    derived = _audit_columns(run_id, settings)
    if {"snapshot_id", "account_id", "snapshot_month"} <= set(columns):
        derived["snapshot_id"] = _measures(settings)["snapshot_id"]
    return derived
