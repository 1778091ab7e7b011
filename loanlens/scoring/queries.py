"""Model training and validation queries over a directory of raw tables.

Queries that persist output write to the `models` layer of `output_dir`, or to a new directory in
the shared scratch space if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import Warehouse
from loanlens.scoring import anomalies, segments, stability, validation
from loanlens.scoring.cases import default_cases
from loanlens.scoring.default_model import score_defaults
from loanlens.scoring.next_balance import fit_next_balance
from loanlens.scoring.return_model import score_returns
from loanlens.settings import DEFAULTS, Settings


def default_probability_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a default scorecard, then score a six-month holdout of statements."""
    return score_defaults(
        Portfolio.open(spark, data_dir, settings), Warehouse(spark, output_dir)
    )


def payment_return_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a payment return scorecard, then score a six-month holdout of payments."""
    return score_returns(
        Portfolio.open(spark, data_dir, settings), Warehouse(spark, output_dir)
    )


def next_balance_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-product regression coefficients for predicting next month's balance."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return fit_next_balance(portfolio.latest_statements, portfolio.account_master)


def behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster established accounts into five segments, ordered from low to high utilization."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    centroid_table = Warehouse(spark, output_dir).table("models", "segment_centres")
    return segments.segment_accounts(
        segments.behaviour_profiles(portfolio.latest_statements), centroid_table
    )


def signal_weight_of_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weight of evidence for each delinquency, utilization and NSF count bin."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    cases_df = default_cases(
        portfolio.latest_statements, portfolio.latest_payments, settings
    )
    return validation.weight_of_evidence(cases_df)


def signal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest how well each raw feature ranks defaults in each quarter."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    cases_df = default_cases(
        portfolio.latest_statements, portfolio.latest_payments, settings
    )
    return validation.backtest(cases_df)


def population_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure monthly drift in utilization and balances relative to the baseline year."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return stability.population_stability(portfolio.latest_statements)


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-account payment anomaly scores, with reasons, for the fraud review queue."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    patterns_df = anomalies.payment_patterns(
        portfolio.latest_payments, portfolio.latest_statements
    )
    return anomalies.anomaly_scores(patterns_df)
