"""Jobs that write tables, exposed as queries over a directory of raw tables.

Each job runs one warehouse scenario, starting from the initial load, and returns the final stored
result. The warehouse is located at `output_dir`, or by default in a new directory in the shared
scratch space. Earlier runs are replayed using the feeds' arrival timestamps.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from loanlens.functions.columns import alias_columns
from loanlens.functions.dates import timestamp_ntz_literal
from loanlens.functions.numbers import money_sum, money_total, coalesce_zero
from loanlens.marts import names
from loanlens.marts.history import extract_dates
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.reporting import REPORTING_COLUMNS
from loanlens.marts.staging import LOADED_AT, stage_borrowers
from loanlens.marts.warehouse import LAYERS, MONTH_KEY, Warehouse
from loanlens.operators.date_filters import filter_incremental
from loanlens.operators.joins import union_by_name
from loanlens.plans.build import build, scheduled_run
from loanlens.plans.correction_runs import merge_corrections, store_statements
from loanlens.plans.history_runs import apply_extracts, take_snapshot
from loanlens.plans.publishing import SCHEMAS, compute_control_totals, publish_tables
from loanlens.plans.reporting_runs import FINISHED_RUNS, backfill, update_reporting
from loanlens.plans.restatement import find_restatements
from loanlens.plans.screened_build import build_validated
from loanlens.plans.summary_runs import rebuild_summary, refresh_summary
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.feeds import Feeds
from loanlens.sources.schemas import FEED_COLUMNS
from loanlens.storage.table import Commit


def _as_of_previous_quarter(portfolio: Portfolio) -> Portfolio:
    return portfolio.as_known_on(portfolio.settings.month_end(months_back=3))


def _feeds_by_run_time(feeds: Feeds, settings: Settings) -> dict[datetime, Feeds]:
    """Return feeds for the previous quarter-end night and the as-of date's morning and night.

    The borrower feed has no history, so the first two runs use that day's extract instead.
    """

    def feeds_from_extract(run_at: datetime) -> Feeds:
        extract = feeds["raw_borrower_extracts"].filter(
            col("extract_date") == run_at.date()
        )
        return feeds.with_frames(
            raw_borrowers=extract.withColumn(
                "received_at", timestamp_ntz_literal(run_at)
            )
        )

    morning, night = time(8), time(23, 45)
    earlier_run_times = datetime.combine(
        settings.month_end(3), night
    ), datetime.combine(settings.as_of, morning)
    return {ts: feeds_from_extract(ts) for ts in earlier_run_times} | {
        datetime.combine(settings.as_of, night): feeds
    }


def _read_reporting_with_run_date(warehouse: Warehouse) -> DataFrame:
    return warehouse.reporting().read().select(*REPORTING_COLUMNS, "run_as_of")


def _aggregate_by_bucket(
    table_name: str, df: DataFrame, amount_column: str
) -> DataFrame:
    return df.groupBy(lit(table_name).alias("table_name"), "dpd_bucket").agg(
        count("*").alias("row_count"),
        money_sum(amount_column).alias("total_balance_cad"),
    )


def credit_reporting_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the regulatory reporting table from all feeds, one row per account and statement."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    update_reporting(warehouse.reporting(), portfolio, full_refresh=True)
    return warehouse.reporting().read().select(*REPORTING_COLUMNS)


def portfolio_risk_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the reporting table and its rollup by month, product and delinquency bucket."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    update_reporting(warehouse.reporting(), portfolio, full_refresh=True)
    rebuild_summary(warehouse)
    return warehouse.summary().read()


def credit_reporting_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the table as of the previous quarter end, then merge new and corrected records."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    update_reporting(warehouse.reporting(), _as_of_previous_quarter(portfolio))
    update_reporting(warehouse.reporting(), portfolio.corrected())
    return _read_reporting_with_run_date(warehouse)


def credit_reporting_full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the table as of the previous quarter end, then rebuild it with all corrections."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    update_reporting(warehouse.reporting(), _as_of_previous_quarter(portfolio))
    update_reporting(warehouse.reporting(), portfolio.corrected(), full_refresh=True)
    return _read_reporting_with_run_date(warehouse)


def credit_reporting_new_column(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    new_columns: tuple[str, ...] = ("utilization_delta_mom", "is_high_nsf_risk"),
) -> DataFrame:
    """Add `new_columns` through schema evolution on merge; they are null for unmerged months."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    old_columns = [name for name in REPORTING_COLUMNS if name not in new_columns]
    update_reporting(
        warehouse.reporting(), _as_of_previous_quarter(portfolio), columns=old_columns
    )
    update_reporting(warehouse.reporting(), portfolio.corrected())
    return _read_reporting_with_run_date(warehouse)


def credit_reporting_restart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate recovery: backfill four month ends, fail the third before commit, then resume."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    run_dates = [
        settings.month_end(3),
        settings.month_end(2),
        settings.month_end(1),
        settings.as_of,
    ]

    def interrupt_third_run(commit: Commit) -> None:
        if run_dates[2].isoformat() in commit.notes[FINISHED_RUNS]:
            raise InterruptedError(f"rehearsed stop of the run as of {run_dates[2]}")

    with suppress(InterruptedError):
        backfill(warehouse.reporting(approve=interrupt_third_run), portfolio, run_dates)
    backfill(warehouse.reporting(), portfolio, run_dates)
    return _read_reporting_with_run_date(warehouse)


def portfolio_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load and then merge the reporting table, refreshing only the affected summary months."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    for run_portfolio in (_as_of_previous_quarter(portfolio), portfolio.corrected()):
        update_reporting(warehouse.reporting(), run_portfolio)
        refresh_summary(warehouse, run_portfolio.settings)
    return warehouse.summary().read().drop(MONTH_KEY)


def restatement_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report rows of the merged table left stale by data arriving after the lookback window."""
    stored_df = credit_reporting_incremental(spark, data_dir, settings, output_dir)
    return find_restatements(
        stored_df, Portfolio.open(spark, data_dir, settings).corrected().positions
    )


def borrower_profile_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill borrower versions from the older extracts, then apply the latest incrementally."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    table = Warehouse(spark, output_dir).borrower_history()
    dates = extract_dates(portfolio.feeds["raw_borrower_extracts"])
    apply_extracts(table, portfolio.borrower_extracts, dates[:-1])
    apply_extracts(table, portfolio.borrower_extracts, dates[-1:])
    return table.read()


def apply_balance_corrections(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the statements and upsert their corrections, flagging updated and inserted rows."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    table = warehouse.table("ledger", "statements", partition_by=MONTH_KEY)
    quarantine = warehouse.table("quarantine", "balance_corrections")
    store_statements(table, portfolio.statements)
    merge_corrections(
        table, quarantine, portfolio.feeds["raw_balance_corrections"], settings
    )
    return table.read().drop(LOADED_AT)


def payments_incremental_window(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    buffer_days: int = 3,
    date_column: str = "payment_date",
) -> DataFrame:
    """Return the next incremental batch of payments after a load as of the previous quarter end."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    table = Warehouse(spark, output_dir).table("ledger", "payments")
    table.replace(_as_of_previous_quarter(portfolio).payments)
    pending_payments = filter_incremental(
        portfolio.payments, table.read(), date_column, days=buffer_days
    )
    return pending_payments.select(*FEED_COLUMNS["raw_payments"], "received_at")


def build_all(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build all tables except snapshots and report row counts, control totals and failed checks."""
    folder = Warehouse(spark, output_dir).folder
    repeatable_tables = LAYERS.keys() - {names.SNAPSHOTS}
    return build(
        Feeds(spark, data_dir), folder, settings, select=repeatable_tables
    ).overview()


def build_selected_with_overrides(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    dpd_90_edge: int = 95,
) -> DataFrame:
    """Rebuild the reporting table with a new bucket boundary and compare it to the old summary."""
    warehouse = Warehouse(spark, output_dir)
    feeds = Feeds(spark, data_dir)
    build(feeds, warehouse.folder, settings, select=["marts"], checks=())
    override_settings = settings.overridden({"dpd_90_edge": dpd_90_edge})
    rebuild_targets = ["staging", names.REPORTING]
    build(
        feeds,
        warehouse.folder,
        override_settings,
        select=rebuild_targets,
        full_refresh=True,
        checks=(),
    )
    reporting_totals = _aggregate_by_bucket(
        names.REPORTING, warehouse.reporting().read(), "statement_balance_cad"
    )
    summary_totals = _aggregate_by_bucket(
        names.SUMMARY, warehouse.summary().read(), "total_balance_cad"
    )
    return reporting_totals.unionByName(summary_totals)


def borrower_snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the borrower feed in three runs, two on the same day, and return all versions."""
    table = Warehouse(spark, output_dir).borrower_snapshots()
    for started_at, feeds in _feeds_by_run_time(
        Feeds(spark, data_dir), settings
    ).items():
        run_settings = replace(settings, as_of=started_at.date())
        take_snapshot(
            table, stage_borrowers(feeds["raw_borrowers"], run_settings), started_at
        )
    return table.read()


def scheduled_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full build three times on the same warehouse and report metrics after each run."""
    warehouse = Warehouse(spark, output_dir)
    run_metrics = []
    targets = ["staging", "marts", names.SNAPSHOTS]
    for run_at, feeds in _feeds_by_run_time(Feeds(spark, data_dir), settings).items():
        result = scheduled_run(
            feeds, warehouse.folder, settings, started_at=run_at, select=targets
        )
        metrics = {
            "thin_file_rows": (names.BORROWERS, count_if("is_thin_file")),
            "total_age_months": (
                names.ACCOUNTS,
                coalesce_zero(F.sum("account_age_months")),
            ),
            "merged_rows": (names.REPORTING, count_if(col("run_id") == result.run_id)),
            "reporting_rows": (names.REPORTING, count("*")),
            "summary_balance_cad": (names.SUMMARY, money_total("total_balance_cad")),
            "failed_checks": (
                names.SUMMARY,
                lit(len(result.checks.failed)).cast("long"),
            ),
            "history_rows": (names.SNAPSHOTS, count("*")),
        }
        metric_dfs = (
            result.tables[table].agg(expr.alias(name))
            for name, (table, expr) in metrics.items()
        )
        run_columns = {
            "run_at": timestamp_ntz_literal(run_at),
            "as_of_date": lit(run_at.date()),
        }
        run_metrics.append(
            union_by_name(metric_dfs).agg(
                *alias_columns(run_columns | {name: F.max(name) for name in metrics})
            )
        )
    return union_by_name(run_metrics)


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish eight tables after a load and a merge, computing control totals in a new session."""
    warehouse = Warehouse(spark, output_dir)
    portfolio = Portfolio.open(spark, data_dir, settings)
    table_names = [name for name in SCHEMAS if name != names.SNAPSHOTS]
    dates = extract_dates(portfolio.feeds["raw_borrower_extracts"])
    reader_session = spark.newSession()
    run_totals = []
    for run_portfolio in (_as_of_previous_quarter(portfolio), portfolio.corrected()):
        as_of = run_portfolio.settings.as_of
        update_reporting(warehouse.reporting(), run_portfolio)
        refresh_summary(warehouse, run_portfolio.settings)
        available_dates = [
            extract_date for extract_date in dates if extract_date <= as_of
        ]
        apply_extracts(
            warehouse.borrower_history(),
            run_portfolio.borrower_extracts,
            available_dates,
        )
        publish_tables(warehouse, run_portfolio, table_names)
        control_totals = spark.createDataFrame(
            compute_control_totals(reader_session, table_names).toArrow()
        )
        run_totals.append(control_totals.select(lit(as_of).alias("run_as_of"), "*"))
    return union_by_name(run_totals)


def quarantine_failing_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine duplicate, invalid and orphaned rows, build from the rest, and report totals."""
    result = build_validated(
        Portfolio.open(spark, data_dir, settings), Warehouse(spark, output_dir)
    )
    result.checks.log_verdict()
    return result.overview()
