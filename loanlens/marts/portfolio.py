"""Access to the tables derived from a lender's feeds with a given set of settings."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.parsing import min_date_prefilter
from loanlens.marts import (
    corrections,
    features,
    history,
    latest,
    names,
    reporting,
    staging,
    summary,
)
from loanlens.operators.date_filters import filter_received_by
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.feeds import Feeds

_ATTRIBUTE_OF_TABLE = {
    names.BORROWERS: "borrowers",
    names.ACCOUNTS: "accounts",
    names.STATEMENTS: "statements",
    names.PAYMENTS: "payments",
    names.RISK_BANDS: "risk_bands",
    names.REPORTING: "reporting",
    names.SUMMARY: "summary",
    names.HISTORY: "borrower_history",
}


@dataclass(frozen=True)
class Portfolio:
    """The base tables for most jobs, exposed as DataFrames over the raw feeds.

    No data is persisted or cached, so Spark reads only the feeds and columns that a job actually
    uses.

    Attributes:
        feeds: The raw tables.
        settings: The as-of date and the credit policy.
        known_by: If set, statements and payments received after this timestamp are excluded.
        apply_corrections: Whether corrections replace the original statements.
    """

    feeds: Feeds
    settings: Settings = DEFAULTS
    known_by: datetime | None = None
    apply_corrections: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Portfolio:
        """Create a portfolio from the raw tables in `data_dir`."""
        return cls(Feeds(spark, data_dir), settings)

    def as_known_on(self, as_of: date) -> Portfolio:
        """Return a point-in-time view of the portfolio at the end of the `as_of` date."""
        settings = replace(self.settings, as_of=as_of)
        return replace(
            self, settings=settings, known_by=datetime.combine(as_of, time.max)
        )

    def corrected(self) -> Portfolio:
        """Return a copy of the portfolio with balance corrections applied."""
        return replace(self, apply_corrections=True)

    def known(self, feed: str) -> DataFrame:
        """Return a feed's raw rows, excluding those received after `known_by` if it is set."""
        raw = self.feeds[feed]
        return filter_received_by(raw, self.known_by) if self.known_by else raw

    @cached_property
    def borrowers(self) -> DataFrame:
        """Staged borrowers."""
        return staging.stage_borrowers(self.feeds["raw_borrowers"], self.settings)

    @cached_property
    def accounts(self) -> DataFrame:
        """Staged accounts."""
        return staging.stage_accounts(self.feeds["raw_accounts"], self.settings)

    @cached_property
    def statements(self) -> DataFrame:
        """Staged monthly statements."""
        staged = staging.stage_statements(
            self.known("raw_monthly_balances"), self.settings
        )
        if self.apply_corrections:
            return corrections.upsert_corrections(staged, self.corrections)
        return staged

    @cached_property
    def corrections(self) -> DataFrame:
        """Staged statement corrections."""
        return staging.stage_statements(
            self.known("raw_balance_corrections"), self.settings
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Staged payments."""
        return staging.stage_payments(self.known("raw_payments"))

    def statements_from(self, start_date: date) -> DataFrame:
        """Return staged statements dated on or after `start_date`.

        The filter is pushed down to the scan unless corrections apply, as they can change dates.
        """
        is_in_range = col("snapshot_month") >= start_date
        if self.apply_corrections:
            return self.statements.filter(is_in_range)
        raw = self.known("raw_monthly_balances").filter(
            min_date_prefilter("snapshot_month", start_date)
        )
        return staging.stage_statements(raw, self.settings).filter(is_in_range)

    def payments_from(self, start_date: date) -> DataFrame:
        """Return staged payments dated on or after `start_date`, using predicate pushdown."""
        raw = self.known("raw_payments").filter(
            min_date_prefilter("payment_date", start_date)
        )
        return staging.stage_payments(raw).filter(col("payment_date") >= start_date)

    @cached_property
    def borrower_extracts(self) -> DataFrame:
        """Staged full borrower extracts."""
        return staging.stage_borrower_extracts(
            self.feeds["raw_borrower_extracts"], self.settings
        )

    @cached_property
    def risk_bands(self) -> DataFrame:
        """Lookup table mapping score bands to risk labels."""
        return self.feeds["risk_bands"]

    @cached_property
    def latest_statements(self) -> DataFrame:
        """The latest statement per account and month."""
        return latest.latest_statements(self.statements, self.settings)

    @cached_property
    def latest_payments(self) -> DataFrame:
        """The latest record per payment."""
        return latest.latest_payments(self.payments)

    @cached_property
    def account_master(self) -> DataFrame:
        """The latest record per account."""
        return latest.account_master(self.accounts, self.borrowers)

    @cached_property
    def payment_months(self) -> DataFrame:
        """Payment totals by account and month, with the trailing NSF count."""
        return features.with_trailing_nsf(
            features.monthly_payment_totals(self.payments)
        )

    @cached_property
    def reportable_accounts(self) -> DataFrame:
        """Accounts that have a matching borrower, with the attributes needed for reporting."""
        return reporting.reportable_accounts(
            self.accounts, self.borrowers, self.risk_bands
        )

    @cached_property
    def reporting(self) -> DataFrame:
        """The monthly reporting table."""
        return self._reporting()

    @cached_property
    def positions(self) -> DataFrame:
        """Reporting rows without the lag features, which require sorting each account's history."""
        return self._reporting(with_movement=False)

    def _reporting(self, **options) -> DataFrame:
        inputs = self.statements, self.reportable_accounts, self.payment_months
        enriched = features.enrich_statements(*inputs, self.settings, **options)
        return reporting.reporting_rows(enriched, self.settings)

    @cached_property
    def borrower_history(self) -> DataFrame:
        """The full SCD2 history of borrower profiles."""
        extracts = self.borrower_extracts
        dates = history.extract_dates(self.feeds["raw_borrower_extracts"])
        return history.profile_versions(extracts, dates)

    @cached_property
    def summary(self) -> DataFrame:
        """The reporting rows rolled up by month, product and bucket."""
        return summary.portfolio_risk_summary(self.reporting)

    def table(self, name: str) -> DataFrame:
        """Return a table by its public name, such as `stg_payments`."""
        return getattr(self, _ATTRIBUTE_OF_TABLE[name])
