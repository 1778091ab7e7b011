"""End-to-end pipeline: staging views, reporting tables, borrower history and quality checks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlens.functions.dates import in_utc
from loanlens.marts import names
from loanlens.marts.controls import control_aggregates
from loanlens.marts.history import extract_dates
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import LAYERS, Warehouse, new_run_id
from loanlens.operators.joins import union_by_name
from loanlens.plans.history_runs import (
    apply_extracts,
    validate_start_time,
    take_snapshot,
)
from loanlens.plans.publishing import publish_tables
from loanlens.plans.reporting_runs import update_reporting
from loanlens.plans.summary_runs import rebuild_summary
from loanlens.quality.checks import Check, CheckReport, evaluate
from loanlens.quality.suite import STANDARD_CHECKS
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.csv_files import load_csv_folder
from loanlens.sources.feeds import Feeds
from loanlens.sources.schemas import FEED_COLUMNS

_EXTRACTS = "raw_borrower_extracts"


@dataclass(frozen=True)
class BuildResult:
    """The tables produced by a build, keyed by name, and their data quality results."""

    run_id: str
    tables: Mapping[str, DataFrame]
    checks: CheckReport

    def overview(self) -> DataFrame:
        """Return each table's layer, row count, control total and number of failed checks."""
        failure_counts = Counter(result.table_name for result in self.checks.failed)

        def summarize_table(name: str) -> DataFrame:
            return self.tables[name].agg(
                lit(name).alias("table_name"),
                lit(LAYERS[name]).alias("layer"),
                *control_aggregates(name),
                lit(failure_counts[name]).cast("long").alias("failed_checks"),
            )

        return union_by_name(summarize_table(name) for name in self.tables)


def select_tables(selection: Iterable[str] | None = None) -> list[str]:
    """Resolve table and layer names to table names in build order. Defaults to all tables."""
    requested = set(selection or LAYERS)
    unknown = requested - set(LAYERS) - set(LAYERS.values())
    if unknown:
        raise ValueError(f"unknown tables or layers: {', '.join(sorted(unknown))}")
    return [
        name
        for name, layer in LAYERS.items()
        if name in requested or layer in requested
    ]


def _required_feeds(tables: Iterable[str]) -> list[str]:
    feeds_by_table = {
        names.BORROWERS: ["raw_borrowers"],
        names.ACCOUNTS: ["raw_accounts"],
        names.STATEMENTS: ["raw_monthly_balances"],
        names.PAYMENTS: ["raw_payments"],
        names.REPORTING: [*FEED_COLUMNS, names.RISK_BANDS],
        names.SUMMARY: [],
        names.HISTORY: [_EXTRACTS],
        names.SNAPSHOTS: ["raw_borrowers"],
    }
    return sorted({feed for table in tables for feed in feeds_by_table[table]})


def build(
    feeds: Feeds,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    started_at: datetime | None = None,
    select: Iterable[str] | None = None,
    full_refresh: bool = False,
    apply_corrections: bool = False,
    publish: bool = False,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> BuildResult:
    """Build the tables or layers in `select` (all by default) into `output_dir`.

    Staging tables are views; the others are stored under their layer. The reporting table is
    merged incrementally unless it is new or `full_refresh` is set. Unselected tables are left
    unchanged. Borrower history is skipped when there is no extracts feed, unless selected by name.
    With `apply_corrections`, restated statements replace the originals.

    The borrower snapshot is timestamped with `started_at`, or the current time by default. If
    `started_at` is given, statements and payments received after it are excluded. Every built
    table is registered as a temp view under its name. With `publish`, it is also registered in
    the catalog as `<layer>.<name>`, visible to all sessions.

    The `checks` that depend only on this build's tables run last and their results are stored.
    Failures do not trigger a rollback; the caller decides how to handle `BuildResult.checks`.
    """
    requested = list(select or ())
    received_cutoff = started_at and in_utc(started_at)
    include_history = _EXTRACTS in feeds or names.HISTORY in requested
    selected = [
        name
        for name in select_tables(requested)
        if name != names.HISTORY or include_history
    ]
    correction_feeds = ["raw_balance_corrections"] if apply_corrections else []
    inputs = feeds.require(_required_feeds(selected) + correction_feeds)
    portfolio = Portfolio(
        feeds.with_frames(**inputs), settings, received_cutoff, apply_corrections
    )
    warehouse = Warehouse(feeds.spark, output_dir)
    run_id = new_run_id()
    started_at = in_utc(received_cutoff)
    if names.SNAPSHOTS in selected:
        validate_start_time(warehouse.borrower_snapshots(), started_at)

    tables = {
        name: portfolio.table(name) for name in selected if LAYERS[name] == "staging"
    }
    if names.REPORTING in selected:
        reporting = warehouse.reporting()
        update_reporting(reporting, portfolio, full_refresh=full_refresh, run_id=run_id)
        tables[names.REPORTING] = reporting.read()
    if names.SUMMARY in selected:
        rebuild_summary(warehouse, run_id)
        tables[names.SUMMARY] = warehouse.summary().read()
    if names.HISTORY in selected:
        dates = extract_dates(inputs[_EXTRACTS])
        apply_extracts(
            warehouse.borrower_history(), portfolio.borrower_extracts, dates, run_id
        )
        tables[names.HISTORY] = warehouse.borrower_history().read()
    if names.SNAPSHOTS in selected:
        take_snapshot(
            warehouse.borrower_snapshots(), portfolio.borrowers, started_at, run_id
        )
        tables[names.SNAPSHOTS] = warehouse.borrower_snapshots().read()
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    if publish:
        publish_tables(
            warehouse, portfolio, [*tables, *inputs.keys() & {names.RISK_BANDS}]
        )
    return BuildResult(
        run_id, tables, record_checks(warehouse, inputs | tables, run_id, checks)
    )


def record_checks(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    run_id: str,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> CheckReport:
    """Run the `checks` that depend only on `tables` and store the results."""
    report = evaluate(
        [check for check in checks if check.tables <= set(tables)], tables.get
    )
    if report.results:
        results_df = report.to_frame(warehouse.spark).withColumn("run_id", lit(run_id))
        warehouse.check_results().append(results_df.coalesce(1))
    return report


def scheduled_run(
    feeds: Feeds,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    started_at: datetime | None = None,
    as_of: date | None = None,
    **options,
) -> BuildResult:
    """Run `build` from a scheduler. `started_at` defaults to now and `as_of` to its UTC date."""
    started_at = in_utc(started_at)
    run_settings = replace(settings, as_of=as_of or started_at.date())
    return build(feeds, output_dir, run_settings, started_at=started_at, **options)


def check_stored_tables(
    feeds: Feeds,
    output_dir: str,
    settings: Settings = DEFAULTS,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> CheckReport:
    """Run `checks` against the staged feeds and stored tables without writing anything."""
    portfolio = Portfolio(feeds, settings)
    warehouse = Warehouse(feeds.spark, output_dir)

    def load_table(name: str) -> DataFrame:
        layer = LAYERS.get(name, "staging")
        return (
            portfolio.table(name)
            if layer == "staging"
            else warehouse.table(layer, name).read()
        )

    return evaluate(checks, load_table)


def build_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    risk_bands: DataFrame | None = None,
    as_delivered: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> BuildResult:
    """Load the CSV files under `csv_dir` into the `raw` layer, then run `build` with `options`."""
    raw_dir = f"{Warehouse(spark, output_dir).folder}/raw"
    load_csv_folder(spark, csv_dir, raw_dir, risk_bands, as_delivered)
    return build(Feeds(spark, raw_dir), output_dir, settings, **options)
