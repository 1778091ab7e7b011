"""Dashboard queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.dashboard import charts, datasets, document
from loanlens.marts.portfolio import Portfolio
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import scratch_folder


def dash_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return portfolio size and credit quality KPIs as a single row."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return datasets.kpis(portfolio.accounts, portfolio.statements)


def dash_delinquency_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly account counts by days-past-due (DPD) bucket."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return datasets.delinquency_trend(
        portfolio.statements_from(datasets.TRENDS_START_DATE)
    )


def dash_portfolio_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent balances, utilization and losses by month, product and DPD bucket."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    recent_statements = portfolio.statements_from(datasets.ROLLUP_START_DATE)
    return datasets.portfolio_summary(recent_statements, portfolio.accounts, settings)


def dash_nsf_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly rate of payments returned for insufficient funds (NSF)."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return datasets.nsf_trend(portfolio.payments_from(datasets.TRENDS_START_DATE))


def dash_province_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the account count and delinquency rate for each province."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return datasets.province_breakdown(portfolio.accounts, portfolio.borrowers)


def trend_last_n(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest twelve data points of both the delinquency and NSF trends."""
    return charts.recent_trends(
        dash_delinquency_trend(spark, data_dir, settings),
        dash_nsf_trend(spark, data_dir, settings),
    )


def dpd_distribution_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of accounts across DPD buckets for the latest month."""
    return charts.latest_distribution(dash_delinquency_trend(spark, data_dir, settings))


def province_severity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each province's severity and its delinquency rate relative to the highest rate."""
    return charts.add_province_severity(
        dash_province_breakdown(spark, data_dir, settings)
    )


def export_dashboard_json(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all dashboard data as `data.json` and return one row per value in the file."""
    sections = document.build_dashboard_sections(
        Portfolio.open(spark, data_dir, settings)
    )
    path = document.write_document(
        spark, sections, output_dir or scratch_folder(spark, "site")
    )
    return document.read_document(spark, sections, path)
