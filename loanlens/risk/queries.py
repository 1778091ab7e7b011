"""Credit risk query entry points that read from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.marts.history import extract_dates
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import Warehouse
from loanlens.risk import (
    cube,
    delinquency,
    exposure,
    losses,
    returns,
    roll_rates,
    score_bands,
    sketches,
    vintages,
)
from loanlens.settings import DEFAULTS, Settings

TRIAL_SETTINGS = Settings(
    dpd_30_edge=15, dpd_60_edge=45, dpd_90_edge=95, charge_off_edge=150
)


def dpd_threshold_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trial: Settings = TRIAL_SETTINGS,
) -> DataFrame:
    """Summarize how statements would change DPD bucket under the `trial` thresholds."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return roll_rates.threshold_impact(portfolio.statements, trial)


def roll_rate_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute roll rates between DPD buckets, by account count and by balance."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return roll_rates.roll_rate_matrix(
        portfolio.latest_statements, portfolio.account_master
    )


def delinquency_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast accounts per DPD bucket for the next twelve months at constant roll rates."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return roll_rates.delinquency_forecast(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def roll_to_loss_provision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the provision for past-due balances from historical roll-to-loss rates."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return roll_rates.roll_to_loss_provision(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def stress_test_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project twelve-month charge-offs on current balances under stressed roll rates."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return roll_rates.stress_test(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def vintage_cumulative_charge_off(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build quarterly vintage loss curves, counting only each account's first charge-off."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return vintages.cumulative_charge_off(
        portfolio.latest_statements, portfolio.account_master, settings
    )


def charge_off_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability of surviving without a charge-off, by product and account age."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return vintages.charge_off_survival(
        portfolio.latest_statements, portfolio.account_master
    )


def early_default_by_origination_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute first-year default rates by score band and thin-file status at origination."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return vintages.early_default_rates(
        portfolio.latest_statements,
        portfolio.account_master,
        portfolio.borrower_history,
        settings,
    )


def impairment_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize monthly balances and loss coverage for the three impairment stages."""
    return losses.impairment_stages(Portfolio.open(spark, data_dir, settings).positions)


def loss_exposure_rollforward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split monthly loss exposure changes into new charge-offs, revaluation, cures and exits."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return losses.exposure_rollforward(portfolio.latest_statements, settings)


def charge_off_recovery_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute actual recoveries after charge-off to validate the assumed recovery rate."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return losses.recovery_rates(
        portfolio.latest_statements,
        portfolio.latest_payments,
        portfolio.account_master,
        settings,
    )


def borrower_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each borrower's monthly balance and exposure at default across accounts."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return exposure.borrower_exposure(
        portfolio.latest_statements, portfolio.account_master
    )


def exposure_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the borrower concentration of each month's balance."""
    return exposure.concentration_metrics(borrower_exposure(spark, data_dir, settings))


def top_exposures_by_province(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the twenty highest-priority delinquent accounts per province and month."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return exposure.watch_list(portfolio.latest_statements, portfolio.account_master)


def portfolio_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly totals and subtotals by product, province and risk label for drill-down."""
    return cube.portfolio_cube(Portfolio.open(spark, data_dir, settings).positions)


def delinquency_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's delinquency episodes with their severity, spacing and outcome."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return delinquency.find_episodes(portfolio.latest_statements).drop(
        "months_to_charge_off"
    )


def cure_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build curves of the time to cure or charge-off, used to time collections activity."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return delinquency.cure_curves(
        delinquency.find_episodes(portfolio.latest_statements)
    )


def arrears_carry_forward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's arrears amount after each statement."""
    return delinquency.compute_arrears(
        Portfolio.open(spark, data_dir, settings).latest_statements
    )


def nsf_trailing_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate payments and returns over each statement's trailing three calendar months."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return returns.trailing_payment_metrics(
        portfolio.latest_statements, portfolio.latest_payments, settings
    )


def nsf_repeat_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return alerts for accounts with multiple NSF returns within the lookback window."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return returns.repeat_nsf_alerts(portfolio.latest_payments, settings)


def returned_payment_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each returned payment to its recovery payment, if any, with the days to recover."""
    return returns.match_recoveries(
        Portfolio.open(spark, data_dir, settings).latest_payments
    )


def credit_reporting_point_in_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reporting rows with the point-in-time score band and the current risk label."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    return score_bands.reporting_point_in_time(
        portfolio.positions, portfolio.borrower_history, portfolio.risk_bands
    )


def score_band_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count borrower upgrades, downgrades, entries and exits between extracts."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    dates = extract_dates(portfolio.feeds["raw_borrower_extracts"])
    return score_bands.band_migration(portfolio.borrower_extracts, dates)


def approx_paying_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly payer sketches and use them to estimate distinct payers over longer periods."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    table = Warehouse(spark, output_dir).table("sketches", "monthly_payers")
    table.replace(sketches.monthly_payer_sketches(portfolio.payments))
    return sketches.estimate_paying_accounts(table.read())


def approx_utilization_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate utilization and balance percentiles by month and DPD bucket."""
    return sketches.statement_quantiles(
        Portfolio.open(spark, data_dir, settings).statements
    )


def approx_heavy_payers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter accounts with enough volume to skew quarterly payment or return rates."""
    return sketches.find_heavy_payers(
        Portfolio.open(spark, data_dir, settings).payments
    )
