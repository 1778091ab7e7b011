"""Jobs that maintain the SCD Type 2 history of borrower profiles."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanlens.functions.dates import in_utc
from loanlens.marts.history import profile_versions, snapshot_versions
from loanlens.marts.warehouse import new_run_id
from loanlens.storage.table import StoredTable

_APPLIED_THROUGH = "applied_through"


def apply_extracts(
    table: StoredTable,
    extracts: DataFrame,
    dates: Iterable[date],
    run_id: str | None = None,
) -> list[date]:
    """Apply the staged `extracts` for `dates` to the history and return the newly applied dates.

    Extracts dated on or before the high-water mark are skipped, so reruns are idempotent.
    Only open versions are read and rewritten; the files of closed versions are never touched.
    """
    latest_commit = table.head()
    watermark = date.fromisoformat(
        latest_commit.notes.get(_APPLIED_THROUGH, date.min.isoformat())
    )
    pending_dates = sorted(
        extract_date for extract_date in dates if extract_date > watermark
    )
    if latest_commit.version and not pending_dates:
        return []
    open_versions = table.read([True]) if latest_commit.version else None
    new_watermark = max(pending_dates, default=watermark).isoformat()
    metadata = {_APPLIED_THROUGH: new_watermark, "run_id": run_id or new_run_id()}
    table.append(
        profile_versions(extracts, pending_dates, open_versions),
        metadata,
        superseding=[True],
    )
    return pending_dates


def validate_start_time(table: StoredTable, started_at: datetime) -> None:
    """Raise ValueError unless the run starts after the last snapshot, to avoid version overlap."""
    last_snapshot_at = table.head().notes.get(_APPLIED_THROUGH)
    if last_snapshot_at and started_at <= datetime.fromisoformat(last_snapshot_at):
        raise ValueError(
            f"a run at {started_at.isoformat()} cannot follow the snapshot of {last_snapshot_at}"
        )


def take_snapshot(
    table: StoredTable,
    borrowers: DataFrame,
    started_at: datetime | None = None,
    run_id: str | None = None,
) -> None:
    """Snapshot the staged `borrowers` as of `started_at`, which defaults to now.

    Every run is recorded, including multiple runs on the same day. Borrowers missing from the feed
    have their open versions closed.
    """
    started_at = in_utc(started_at)
    validate_start_time(table, started_at)
    open_versions = table.read([True]) if table.exists() else None
    metadata = {
        _APPLIED_THROUGH: started_at.isoformat(),
        "run_id": run_id or new_run_id(),
    }
    table.append(
        snapshot_versions(borrowers, started_at, open_versions),
        metadata,
        superseding=[True],
    )
