"""Jobs that derive the portfolio summary table from the stored reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.functions.dates import month_key
from loanlens.marts.summary import portfolio_risk_summary
from loanlens.marts.warehouse import MONTH_KEY, Warehouse, new_run_id
from loanlens.plans.reporting_runs import LAST_REBUILD
from loanlens.settings import Settings

_REPORTING_VERSION_KEY = "reporting_version"


def rebuild_summary(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Rebuild the summary from the full reporting table."""
    summary_df = portfolio_risk_summary(warehouse.reporting().read())
    warehouse.summary().replace(summary_df, {"run_id": run_id or new_run_id()})


def _summary_with_audit_columns(
    reporting_df: DataFrame, settings: Settings
) -> DataFrame:
    audit_columns = {
        "refreshed_as_of": lit(settings.as_of),
        MONTH_KEY: month_key("snapshot_month"),
    }
    return portfolio_risk_summary(reporting_df).withColumns(audit_columns)


def refresh_summary(warehouse: Warehouse, settings: Settings) -> None:
    """Recompute the summary only for statement dates affected by merges since its last refresh.

    The summary records the last reporting table version it processed, so no merge is missed if a
    job fails between the two writes. A rebuild of either table triggers a full refresh.
    """
    reporting = warehouse.reporting()
    summary = warehouse.summary(partition_by=MONTH_KEY)
    latest_commit = reporting.head()
    processed_version = summary.head().notes.get(_REPORTING_VERSION_KEY, 0)
    metadata = {_REPORTING_VERSION_KEY: latest_commit.version}
    if processed_version < latest_commit.notes.get(LAST_REBUILD, 1):
        summary.replace(
            _summary_with_audit_columns(reporting.read(), settings), metadata
        )
        return

    new_commits = [
        reporting.commit_at(version)
        for version in range(processed_version + 1, latest_commit.version + 1)
    ]
    if not new_commits:
        return
    reporting_df = reporting.read(
        month for commit in new_commits for month in commit.delivered_partitions
    )
    merged_df = reporting_df.filter(
        col("run_id").isin([commit.notes["run_id"] for commit in new_commits])
    )
    affected_keys = merged_df.select("snapshot_month", MONTH_KEY).distinct()
    affected_dates = [row.snapshot_month for row in affected_keys.collect()]
    updates = _summary_with_audit_columns(
        reporting_df.filter(col("snapshot_month").isin(affected_dates)), settings
    )
    summary.merge(updates, "snapshot_month", metadata, withdrawn=affected_keys)
