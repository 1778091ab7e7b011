"""Access to the warehouse tables stored under an output folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from loanlens.marts import names
from loanlens.storage.scratch import scratch_folder
from loanlens.storage.table import StoredTable

MONTH_KEY = "snapshot_month_key"

# Maps each built table to its layer, in dependency order.
LAYERS = {
    names.BORROWERS: "staging",
    names.ACCOUNTS: "staging",
    names.STATEMENTS: "staging",
    names.PAYMENTS: "staging",
    names.REPORTING: "marts",
    names.SUMMARY: "marts",
    names.HISTORY: "snapshots",
    names.SNAPSHOTS: "snapshots",
}


def new_run_id() -> str:
    """Generate a unique ID shared by all outputs of a run."""
    return str(uuid4())


class Warehouse:
    """Tables stored at `<folder>/<layer>/<name>`. `folder` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or scratch_folder(spark, "warehouse")).rstrip("/")

    def table(self, layer: str, name: str, **options) -> StoredTable:
        """Return a table by layer and name, passing `options` to `StoredTable`."""
        return StoredTable(self.spark, f"{self.folder}/{layer}/{name}", **options)

    def reporting(self, **options) -> StoredTable:
        """Return the monthly reporting table, partitioned by month."""
        return self.table("marts", names.REPORTING, partition_by=MONTH_KEY, **options)

    def summary(self, **options) -> StoredTable:
        """Return the portfolio summary table."""
        return self.table("marts", names.SUMMARY, **options)

    def borrower_history(self) -> StoredTable:
        """Return the borrower SCD2 table, partitioned so closed versions are never rewritten."""
        return self.table("snapshots", names.HISTORY, partition_by="is_current")

    def borrower_snapshots(self) -> StoredTable:
        """Return the SCD2 table of borrower feed snapshots, versioned by run start time."""
        return self.table("snapshots", names.SNAPSHOTS, partition_by="is_current")

    def check_results(self) -> StoredTable:
        """Return the table of data quality results, one per check and build."""
        return self.table("quality", "check_results")
