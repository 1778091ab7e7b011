"""Staging transformations that cast the raw feeds to typed columns and add derived flags.

Staging is row-level, so the same functions work for batch and streaming. Only rows with missing
identifiers are dropped; duplicates and invalid codes are left for the data quality checks. Codes
are case-normalized but never trimmed. Every row gets a `loaded_at` timestamp.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    datediff,
    lit,
    lower,
    upper,
    when,
)

from loanlens.functions.columns import alias_columns, translate_code
from loanlens.functions.credit import dpd_bucket
from loanlens.functions.dates import month_key, month_start, calendar_months_between
from loanlens.functions.parsing import (
    parse_date,
    parse_flag,
    parse_int,
    parse_money,
    parse_rate,
)
from loanlens.settings import DEFAULTS, Settings

LOADED_AT = "loaded_at"

# The regulatory tier for each account status, and the fallback tier for unrecognized statuses.
STATUS_TIERS = {
    "current": 0,
    "delinquent_30": 1,
    "delinquent_60": 2,
    "delinquent_90": 3,
    "charged_off": 4,
    "closed": -1,
}
UNKNOWN_TIER = -99

# Statement measure columns, in tie-breaking order.
STATEMENT_MEASURES = (
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "minimum_payment_cad",
    "amount_paid_cad",
    "days_past_due",
)


class _StagingRules:
    """Staging rules for one feed: a `row_filter`, `typed` columns and `derived` columns.

    Nearly every job uses these expressions, and building them takes many JVM calls, so the
    functions that define each feed's rules are cached.
    """

    def __init__(
        self,
        row_filter: Column,
        typed: dict[str, Column],
        derived: dict[str, Column],
        stamp: str = "received_at",
    ) -> None:
        self._keep = row_filter
        self._typed = [*alias_columns(typed), col(stamp)]
        load_time = current_timestamp().alias(LOADED_AT)
        self._staged = [
            *map(col, typed),
            *alias_columns(derived),
            col(stamp),
            load_time,
        ]

    def apply(self, raw: DataFrame) -> DataFrame:
        return raw.filter(self._keep).select(self._typed).select(self._staged)


@cache
def _borrower_rules(settings: Settings, stamp: str) -> _StagingRules:
    typed = {
        "borrower_id": col("borrower_id"),
        "province_code": upper("province_code"),
        "onboarded_at": parse_date("onboarded_at"),
        "credit_score_band": lower("credit_score_band"),
        "is_active": parse_flag("is_active"),
    }
    as_of = col(stamp) if stamp == "extract_date" else lit(settings.as_of)
    tenure_days = datediff(as_of, "onboarded_at")
    derived = {
        "days_since_onboarding": tenure_days,
        "is_thin_file": (tenure_days < settings.lookback_days).eqNullSafe(True),
    }
    return _StagingRules(col("borrower_id").isNotNull(), typed, derived, stamp)


def stage_borrowers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage borrowers with their tenure, flagging tenure below the lookback period as thin-file."""
    return _borrower_rules(settings, "received_at").apply(raw)


def stage_borrower_extracts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage full borrower extracts, evaluating each row as of its own `extract_date`."""
    return _borrower_rules(settings, "extract_date").apply(raw)


@cache
def _account_rules(settings: Settings) -> _StagingRules:
    typed = {
        "account_id": col("account_id"),
        "borrower_id": col("borrower_id"),
        "product_type": upper("product_type"),
        "opened_at": parse_date("opened_at"),
        "closed_at_raw": when(col("closed_at") != "", col("closed_at")),
        "credit_limit_cad": parse_money("credit_limit_cad"),
        "account_status": lower("account_status"),
        "cycle_due_day": parse_int("cycle_due_day"),
        "closed_at": parse_date("closed_at"),
    }
    status = col("account_status")
    end_date = coalesce("closed_at", lit(settings.as_of))
    derived = {
        "account_age_months": calendar_months_between("opened_at", end_date),
        "delinquency_bucket": translate_code(status, STATUS_TIERS, UNKNOWN_TIER),
        "is_delinquent": status.isin(
            [name for name, tier in STATUS_TIERS.items() if tier > 0]
        ),
        "is_charged_off": status == "charged_off",
    }
    has_required_ids = col("account_id").isNotNull() & col("borrower_id").isNotNull()
    return _StagingRules(has_required_ids, typed, derived)


def stage_accounts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage accounts with their delinquency tier and age in months at closure or the as-of date."""
    return _account_rules(settings).apply(raw)


@cache
def is_usable_statement() -> Column:
    """Check that a raw statement has an id, an account id and a parseable month. Never null."""
    has_required_ids = col("balance_id").isNotNull() & col("account_id").isNotNull()
    return has_required_ids & parse_date("snapshot_month").isNotNull()


def statement_flags(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the payment flags, delinquency bucket and month key derived from a typed statement."""
    amount_paid = col("amount_paid_cad")
    return {
        "paid_at_least_minimum": amount_paid >= col("minimum_payment_cad"),
        "paid_in_full": amount_paid >= col("statement_balance_cad"),
        "made_no_payment": amount_paid == 0,
        "dpd_bucket": dpd_bucket("days_past_due", settings),
        "snapshot_month_key": month_key("snapshot_month"),
    }


@cache
def _statement_rules(settings: Settings) -> _StagingRules:
    typed = {
        "balance_id": col("balance_id"),
        "account_id": col("account_id"),
        "snapshot_month": parse_date("snapshot_month"),
        "statement_balance_cad": parse_money("statement_balance_cad"),
        "credit_limit_cad": parse_money("credit_limit_cad"),
        "utilization_rate": parse_rate("utilization_rate"),
        "minimum_payment_cad": parse_money("minimum_payment_cad"),
        "amount_paid_cad": parse_money("amount_paid_cad"),
        "days_past_due": parse_int("days_past_due"),
    }
    return _StagingRules(is_usable_statement(), typed, statement_flags(settings))


def stage_statements(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage monthly statements or their corrections with payment flags and a delinquency bucket."""
    return _statement_rules(settings).apply(raw)


@cache
def is_nsf_return() -> Column:
    """Check whether a staged payment is an insufficient funds (NSF) return, i.e. a returned EFT."""
    return (col("payment_status") == "returned") & (col("payment_method") == "eft")


@cache
def _payment_rules() -> _StagingRules:
    typed = {
        "payment_id": col("payment_id"),
        "account_id": col("account_id"),
        "payment_date": parse_date("payment_date"),
        "payment_amount_cad": parse_money("payment_amount_cad"),
        "payment_method": lower("payment_method"),
        "payment_status": lower("payment_status"),
    }
    status = col("payment_status")
    derived = {
        f"is_{name}": status == name for name in ("settled", "returned", "pending")
    }
    derived |= {
        "is_nsf_return": is_nsf_return(),
        "payment_month": month_start("payment_date"),
    }
    return _StagingRules(col("payment_id").isNotNull(), typed, derived)


def stage_payments(raw: DataFrame) -> DataFrame:
    """Stage payment attempts with status flags, keeping returns as the earliest risk signal."""
    return _payment_rules().apply(raw)
