"""Data quality report queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.marts import names
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.summary import summary_groups
from loanlens.quality import checks, profiles, reconciliation, suite
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.schemas import FEED_COLUMNS
from loanlens.storage.scratch import materialize, transient_scratch

_VIOLATION_COLUMNS = (
    "snapshot_id",
    "account_id",
    "snapshot_month",
    "dpd_bucket",
    "payment_shortfall_cad",
    "estimated_loss_exposure_cad",
)


def _tables_with_shared_reporting(portfolio: Portfolio) -> checks.TableSource:
    """Return a table source whose reporting and summary tables share one materialized result."""
    reporting_df = materialize(
        portfolio.positions.select(*_VIOLATION_COLUMNS, "product_type")
    )
    overrides = {
        names.REPORTING: reporting_df,
        names.SUMMARY: summary_groups(reporting_df).count(),
    }
    return lambda name: overrides[name] if name in overrides else portfolio.table(name)


def _tables_without_lag_features(portfolio: Portfolio) -> checks.TableSource:
    """Return a table source that skips the reporting table's lag features, which no check reads."""
    return lambda name: (
        portfolio.positions if name == names.REPORTING else portfolio.table(name)
    )


def run_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all standard checks, log the overall result and return the failure count per check."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    with transient_scratch(spark):
        report = checks.evaluate(
            suite.STANDARD_CHECKS, _tables_with_shared_reporting(portfolio)
        )
    report.log_verdict()
    return report.to_frame(spark)


def check_unique(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate values in columns that must be unique."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return suite.find_failing_values(
        suite.get_standard_checks(checks.Unique),
        _tables_without_lag_features(portfolio),
    )


def check_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls in each required column."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return suite.null_counts(
        suite.get_standard_checks(checks.NotNull),
        _tables_with_shared_reporting(portfolio),
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return codes outside each column's accepted values, with their row counts."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return suite.find_failing_values(
        suite.get_standard_checks(checks.AcceptedValues), portfolio.table
    )


def check_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orphaned accounts and statements, which are excluded from reporting."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return suite.find_orphans(
        suite.get_standard_checks(checks.Relationship), portfolio.table
    )


def check_reporting_assertions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reporting rows with an invalid payment shortfall or loss exposure."""
    get_table = _tables_without_lag_features(Portfolio.open(spark, data_dir, settings))
    return suite.find_violations(
        suite.get_standard_checks(checks.Assertion), get_table, _VIOLATION_COLUMNS
    )


def check_accepted_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the staged values below or above each column's accepted range."""
    return suite.range_counts(
        suite.RANGE_CHECKS, Portfolio.open(spark, data_dir, settings).table
    )


def raw_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the completeness and cardinality of each string column in the four raw feeds."""
    feeds = Portfolio.open(spark, data_dir, settings).feeds
    return profiles.profile_columns({name: feeds[name] for name in FEED_COLUMNS})


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feed's arrival delay in months to show what incremental runs will miss."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return profiles.profile_arrivals(
        portfolio.statements, portfolio.corrections, portfolio.payments, settings
    )


def statement_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ranges of months with no statement during each account's lifetime."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return reconciliation.find_statement_gaps(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return account-months where the statement does not reconcile with the payment feed."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return reconciliation.find_payment_breaks(
        portfolio.latest_statements, portfolio.latest_payments
    )


def reporting_tie_out(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each month's reported row count and balance with the statement feed."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return reconciliation.reporting_tie_out(
        portfolio.statements, portfolio.accounts, portfolio.borrowers
    )


def account_status_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts whose status conflicts with their latest statement."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return reconciliation.find_status_conflicts(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def double_payment_suspects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return suspected duplicate payments recorded under different IDs."""
    return reconciliation.find_duplicate_payments(
        Portfolio.open(spark, data_dir, settings).latest_payments
    )
