"""Queries that compute the core tables from a directory of raw tables without persisting them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loanlens.marts import summary
from loanlens.marts.features import risk_features
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.staging import LOADED_AT
from loanlens.operators.date_filters import filter_by_lookback
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.schemas import FEED_COLUMNS


def stg_borrowers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged borrowers, with recently onboarded ones flagged as thin-file."""
    return Portfolio.open(spark, data_dir, settings).borrowers.drop(LOADED_AT)


def stg_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged accounts with their age and regulatory status tier."""
    return Portfolio.open(spark, data_dir, settings).accounts.drop(LOADED_AT)


def stg_monthly_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged statements with payment flags and a delinquency bucket."""
    return Portfolio.open(spark, data_dir, settings).statements.drop(LOADED_AT)


def stg_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return staged payment attempts, flagging those returned for insufficient funds (NSF)."""
    return Portfolio.open(spark, data_dir, settings).payments.drop(LOADED_AT)


def latest_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest statement per account and month, deduplicating resends and reissues."""
    return Portfolio.open(spark, data_dir, settings).latest_statements


def latest_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most recently received record for each payment."""
    return Portfolio.open(spark, data_dir, settings).latest_payments


def account_master(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest record for each account, with borrower attributes where available."""
    return Portfolio.open(spark, data_dir, settings).account_master


def account_month_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return settled amounts, return counts and trailing NSF counts by account and month."""
    return Portfolio.open(spark, data_dir, settings).payment_months


def account_monthly_risk_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each statement with features from the previous statement and the month's payments."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return risk_features(
        portfolio.statements, portfolio.accounts, portfolio.payment_months, settings
    )


def vintage_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return loss exposure by origination quarter and age, to compare underwriting over time."""
    return summary.vintage_curve(Portfolio.open(spark, data_dir, settings).positions)


def rolling_lookback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: int | None = None,
    date_column: str = "payment_date",
) -> DataFrame:
    """Return payments dated within or after the lookback window.

    If `days` is None or 0, `settings.lookback_days` is used (90 by default).
    """
    portfolio = Portfolio.open(spark, data_dir, settings)
    days = days or settings.lookback_days
    if date_column == "payment_date":
        recent_payments = portfolio.payments_from(settings.as_of - timedelta(days))
    else:
        recent_payments = filter_by_lookback(
            portfolio.payments, date_column, settings.as_of, days
        )
    return recent_payments.select(*FEED_COLUMNS["raw_payments"])
