"""Full, incremental and backfill loads of the reporting table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loanlens.marts.portfolio import Portfolio
from loanlens.marts.reporting import (
    REPORTING_COLUMNS,
    derived_columns,
    with_audit_columns,
)
from loanlens.marts.warehouse import new_run_id
from loanlens.operators.date_filters import get_cutoff_date
from loanlens.plans.carry import CarryoverState, InitialLoad
from loanlens.session import run_concurrently
from loanlens.storage.scratch import transient_scratch
from loanlens.storage.table import StoredTable

# Metadata keys that each run commits together with its data.
FINISHED_RUNS = "finished_runs"
LAST_REBUILD = "last_rebuild_version"


def finished_runs(table: StoredTable) -> list[date]:
    """Return the as-of dates of the runs committed to the table, oldest first."""
    return [
        date.fromisoformat(run_date)
        for run_date in table.head().notes.get(FINISHED_RUNS, [])
    ]


def _merge_start_date(table: StoredTable, portfolio: Portfolio) -> date:
    latest_partition = table.read([max(table.partitions(), key=int)])
    return get_cutoff_date(
        latest_partition, "snapshot_month", months=portfolio.settings.reprocess_months
    )


def _advance_carryover(
    table: StoredTable, portfolio: Portfolio, start_date: date
) -> CarryoverState:
    return CarryoverState.advance(table.folder.child("carry"), portfolio, start_date)


def _run_initial_load(
    table: StoredTable, portfolio: Portfolio, write_fn: Callable[[DataFrame], None]
) -> None:
    """Write all rows with `write_fn` while concurrently building the initial carryover state.

    The state assumes there are statements from last month or later. It is rebuilt if all stored
    statements are older.
    """
    expected_start = portfolio.settings.month_start(
        portfolio.settings.reprocess_months + 1
    )
    load = InitialLoad(portfolio)
    folder = table.folder.child("carry")
    tasks = [
        partial(write_fn, load.reporting()),
        partial(load.store_carry, folder, expected_start),
    ]
    run_concurrently(table.spark, lambda task: task(), tasks)
    if (
        table.partitions()
        and (start_date := _merge_start_date(table, portfolio)) < expected_start
    ):
        _advance_carryover(table, portfolio, start_date)


def update_reporting(
    table: StoredTable,
    portfolio: Portfolio,
    *,
    full_refresh: bool = False,
    run_id: str | None = None,
    columns: Sequence[str] = REPORTING_COLUMNS,
) -> None:
    """Write the selected `columns` of the portfolio's reporting rows in a single run.

    All rows are loaded if the table is missing or empty, or if `full_refresh` is set. Otherwise only
    rows from `reprocess_months` before the latest stored statement onward are upserted on
    `snapshot_id`. This lookback window captures most late-arriving payments and corrections, while
    older months, which may already be filed with a regulator, keep both their values and their
    files. A merge uses the previous run's `CarryoverState` instead of the full history.
    """
    settings, run_id = portfolio.settings, run_id or new_run_id()
    run_dates = sorted({*finished_runs(table), settings.as_of})
    metadata = {
        FINISHED_RUNS: [run_date.isoformat() for run_date in run_dates],
        "run_id": run_id,
    }
    derived = derived_columns(run_id, settings, columns)

    def prepare_output(df: DataFrame) -> DataFrame:
        return with_audit_columns(df.select(*columns), run_id, settings)

    def overwrite_table(df: DataFrame) -> None:
        table.replace(
            prepare_output(df),
            {**metadata, LAST_REBUILD: table.head().version + 1},
            derived,
        )

    with transient_scratch(table.spark):
        if full_refresh:
            overwrite_table(portfolio.reporting)
        elif not table.partitions():
            _run_initial_load(table, portfolio, overwrite_table)
        else:
            carryover = _advance_carryover(
                table, portfolio, _merge_start_date(table, portfolio)
            )
            updates = prepare_output(carryover.reporting())
            table.merge(
                updates, "snapshot_id", metadata, keys_move=False, derived=derived
            )


def backfill(
    table: StoredTable, portfolio: Portfolio, run_dates: Iterable[date]
) -> list[date]:
    """Run each unfinished date in `run_dates` and return the dates processed.

    Each run sees the feeds as of the end of its date. A run is recorded in the same commit as its
    data, so the backfill is safe to retry after any interruption.
    """
    pending_dates = sorted(set(run_dates) - set(finished_runs(table)))
    for run_date in pending_dates:
        update_reporting(table, portfolio.as_known_on(run_date))
    return pending_dates
