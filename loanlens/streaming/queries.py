"""Query entry points that run the streaming jobs over a directory of raw tables.

Each backfills a new job: it replays the stored feeds in several deliveries, restarting the job
between them, and returns the job's final table. The job's data is stored in the `streams` layer
of `output_dir`, or by default in a new directory in shared scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.marts.portfolio import Portfolio
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.feeds import Feeds
from loanlens.storage.scratch import materialize
from loanlens.streaming.payments import NsfTrend, PaymentIngest, ReturnRateWindows
from loanlens.streaming.replay import replay
from loanlens.streaming.reporting import LiveReporting
from loanlens.streaming.statements import AccountDelinquencyStatus, DelinquencyTrend
from loanlens.streaming.watches import PendingResolution, ReturnBursts


def stream_payment_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the deduplicated payment rows, each with its earliest arrival time."""
    return replay(PaymentIngest(spark, output_dir, settings), Feeds(spark, data_dir))


def stream_nsf_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the monthly NSF rate, updated as payment statuses change."""
    return replay(NsfTrend(spark, output_dir, settings), Feeds(spark, data_dir))


def stream_return_rate_windows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute sliding seven-day return rates per payment method to detect failing channels early."""
    return replay(
        ReturnRateWindows(spark, output_dir, settings), Feeds(spark, data_dir)
    )


def stream_pending_resolution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each pending payment's outcome, time to resolution and overdue status."""
    return replay(
        PendingResolution(spark, output_dir, settings), Feeds(spark, data_dir)
    )


def stream_return_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find accounts with several returned payments in quick succession."""
    return replay(ReturnBursts(spark, output_dir, settings), Feeds(spark, data_dir))


def stream_delinquency_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the dashboard's delinquency trend, updated with every delivery of statements."""
    return replay(DelinquencyTrend(spark, output_dir, settings), Feeds(spark, data_dir))


def stream_account_delinquency_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each account's current delinquency status and duration, for collections."""
    return replay(
        AccountDelinquencyStatus(spark, output_dir, settings), Feeds(spark, data_dir)
    )


def stream_credit_reporting(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the reporting table with no reprocessing limit, so all late-arriving rows apply."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    accounts = materialize(portfolio.reportable_accounts)
    return replay(LiveReporting(spark, output_dir, accounts, settings), portfolio.feeds)
