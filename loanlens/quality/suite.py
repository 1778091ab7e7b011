"""Data quality check definitions and failure reports for the staged and reporting tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from loanlens.marts import names
from loanlens.marts.staging import STATUS_TIERS, UNKNOWN_TIER
from loanlens.operators.joins import union_by_name
from loanlens.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Assertion,
    Check,
    NotNull,
    Relationship,
    RowCheck,
    TableSource,
    Unique,
    ValueCheck,
)

# Allowed codes: Canada's provinces and territories, score bands, risk labels, payment statuses.
PROVINCES = (
    "AB",
    "BC",
    "MB",
    "NB",
    "NL",
    "NS",
    "NT",
    "NU",
    "ON",
    "PE",
    "QC",
    "SK",
    "YT",
)
SCORE_BANDS = ("poor", "fair", "good", "very_good", "excellent")
RISK_LABELS = ("high", "medium_high", "medium", "low_medium", "low")
PAYMENT_STATUSES = ("settled", "returned", "pending")

# Primary key column of each table.
ROW_IDS = {
    names.BORROWERS: "borrower_id",
    names.ACCOUNTS: "account_id",
    names.STATEMENTS: "balance_id",
    names.PAYMENTS: "payment_id",
    names.REPORTING: "snapshot_id",
    names.RISK_BANDS: "band_id",
}

STANDARD_CHECKS: tuple[Check, ...] = (
    *(Unique(table, column) for table, column in ROW_IDS.items()),
    Unique(names.RISK_BANDS, "band_name"),
    *(NotNull(table, column) for table, column in ROW_IDS.items()),
    NotNull(names.BORROWERS, "province_code"),
    NotNull(names.BORROWERS, "is_active"),
    NotNull(names.ACCOUNTS, "borrower_id"),
    NotNull(names.ACCOUNTS, "credit_limit_cad"),
    NotNull(names.STATEMENTS, "account_id"),
    NotNull(names.REPORTING, "snapshot_month"),
    NotNull(names.REPORTING, "account_id"),
    NotNull(names.SUMMARY, "snapshot_month"),
    NotNull(names.SUMMARY, "product_type"),
    AcceptedValues(names.BORROWERS, "province_code", PROVINCES),
    AcceptedValues(names.BORROWERS, "credit_score_band", SCORE_BANDS),
    AcceptedValues(
        names.ACCOUNTS, "delinquency_bucket", (*STATUS_TIERS.values(), UNKNOWN_TIER)
    ),
    AcceptedValues(names.PAYMENTS, "payment_status", PAYMENT_STATUSES),
    AcceptedValues(names.RISK_BANDS, "band_name", SCORE_BANDS),
    AcceptedValues(names.RISK_BANDS, "risk_label", RISK_LABELS),
    Relationship(names.ACCOUNTS, "borrower_id", parent=names.BORROWERS),
    Relationship(names.STATEMENTS, "account_id", parent=names.ACCOUNTS),
    Assertion(
        names.REPORTING,
        "payment_shortfall_cad",
        title="no_negative_shortfall",
        violated_when="payment_shortfall_cad < 0",
    ),
    Assertion(
        names.REPORTING,
        "estimated_loss_exposure_cad",
        title="chargeoff_exposure",
        violated_when="dpd_bucket = 'charge_off' AND estimated_loss_exposure_cad <= 0",
    ),
)

# Plausible ranges. Builds skip these checks because valid accounts can fail them, e.g. if overpaid.
RANGE_CHECKS = (
    AcceptedRange(names.ACCOUNTS, "cycle_due_day", 1, 28),
    AcceptedRange(names.ACCOUNTS, "credit_limit_cad", Decimal("0.01")),
    AcceptedRange(names.STATEMENTS, "utilization_rate", 0, 1),
    AcceptedRange(names.STATEMENTS, "statement_balance_cad", 0),
    AcceptedRange(names.STATEMENTS, "amount_paid_cad", 0),
    AcceptedRange(names.STATEMENTS, "days_past_due", 0),
    AcceptedRange(names.PAYMENTS, "payment_amount_cad", Decimal("0.01")),
)


def get_standard_checks(check_type: type[Check]) -> list[Check]:
    """Return the standard checks of the given type."""
    return [check for check in STANDARD_CHECKS if isinstance(check, check_type)]


def _check_labels(check: Check) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
    ]


def _group_by_table(checks: Sequence[Check]) -> Iterator[tuple[str, Iterator[Check]]]:
    get_table_name = attrgetter("table")
    return groupby(sorted(checks, key=get_table_name), get_table_name)


def _aggregate_check_metrics(
    checks: Sequence[Check],
    get_table: TableSource,
    build_metrics: Callable[[Check], list[Column]],
) -> DataFrame:
    """Return one row of aggregate metrics per check, scanning each table once."""
    dfs = []
    for table_name, table_checks in _group_by_table(checks):
        results = array(
            [
                struct(*_check_labels(check), *build_metrics(check))
                for check in table_checks
            ]
        )
        dfs.append(
            get_table(table_name)
            .agg(results.alias("results"))
            .select(inline("results"))
        )
    return union_by_name(dfs)


def find_failing_values(
    checks: Sequence[ValueCheck], get_table: TableSource
) -> DataFrame:
    """Return each value that fails a check, with its table, column and row count."""
    return union_by_name(
        check.failing(get_table).select(*_check_labels(check), "*") for check in checks
    )


def find_orphans(checks: Sequence[Relationship], get_table: TableSource) -> DataFrame:
    """Return the primary key and unmatched foreign key of each row whose parent is missing."""
    return union_by_name(
        check.failing(get_table).select(
            *_check_labels(check),
            col(ROW_IDS[check.table]).alias("row_id"),
            col(check.column).alias("failing_value"),
        )
        for check in checks
    )


def find_violations(
    checks: Sequence[RowCheck], get_table: TableSource, columns: Sequence[str]
) -> DataFrame:
    """Return the check name and `columns` for each failing row, once per failed check."""
    dfs = []
    for table_name, table_checks in _group_by_table(checks):
        failed_checks = array(
            [when(check.fails(), check.name) for check in table_checks]
        )
        dfs.append(
            get_table(table_name).select(
                explode(failed_checks).alias("check_name"), *columns
            )
        )
    return union_by_name(dfs).dropna(subset="check_name")


def null_counts(checks: Sequence[NotNull], get_table: TableSource) -> DataFrame:
    """Return the row count and null count for each required column."""

    def build_metrics(check: NotNull) -> list[Column]:
        return [
            count("*").alias("row_count"),
            count_if(check.fails()).alias("null_count"),
        ]

    return _aggregate_check_metrics(checks, get_table, build_metrics)


def range_counts(checks: Sequence[AcceptedRange], get_table: TableSource) -> DataFrame:
    """Count the values below and above each range, and report the observed min and max."""

    def build_metrics(check: AcceptedRange) -> list[Column]:
        return [
            count(check.column).alias("checked_count"),
            count_if(check.too_low()).alias("below_count"),
            count_if(check.too_high()).alias("above_count"),
            F.min(check.column).cast("decimal(14,4)").alias("min_value"),
            F.max(check.column).cast("decimal(14,4)").alias("max_value"),
            (count_if(check.fails()) == 0).alias("passed"),
        ]

    return _aggregate_check_metrics(checks, get_table, build_metrics)
