"""Publish warehouse tables as `<layer>.<name>` to every session that shares the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlens.marts import names
from loanlens.marts.controls import control_aggregates
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.staging import stage_payments
from loanlens.marts.warehouse import LAYERS, MONTH_KEY, Warehouse
from loanlens.operators.joins import union_by_name
from loanlens.plans.arrivals import detect_feed_changes
from loanlens.session import run_concurrently
from loanlens.storage.table import StoredTable
from loanlens.storage.views import publish_view

SCHEMAS = {**LAYERS, names.RISK_BANDS: "seeds"}

_COMPACTION_THRESHOLD = 16


def _store_payments(table: StoredTable, raw_payments: DataFrame) -> None:
    """Append new staged payments, or overwrite the table if an incremental load is not possible.

    Staged payments do not depend on settings, so stored rows stay valid unless their source changes.
    """
    new_rows, metadata = detect_feed_changes(table.head().notes, raw_payments)
    if new_rows is None:
        table.replace(stage_payments(raw_payments), metadata)
    else:
        table.append(stage_payments(new_rows), metadata)
        table.compact(_COMPACTION_THRESHOLD)


def publish_tables(
    warehouse: Warehouse, portfolio: Portfolio, table_names: Sequence[str]
) -> None:
    """Publish a catalog view over the current version of each table in `table_names`.

    Staging tables and risk bands are materialized first, so readers neither parse raw text nor see
    rows that arrive between runs. No view is updated until all writes have finished.
    """

    def write_table(name: str) -> None:
        partition_column = MONTH_KEY if name == names.STATEMENTS else None
        table = warehouse.table(SCHEMAS[name], name, partition_by=partition_column)
        if name == names.PAYMENTS:
            _store_payments(table, portfolio.known("raw_payments"))
        else:
            table.replace(portfolio.table(name))

    tables_to_write = [
        name for name in table_names if SCHEMAS[name] in ("staging", "seeds")
    ]
    if tables_to_write:
        run_concurrently(warehouse.spark, write_table, tables_to_write)
    for name in table_names:
        publish_view(warehouse.table(SCHEMAS[name], name), SCHEMAS[name], name)


def compute_control_totals(
    spark: SparkSession, table_names: Sequence[str]
) -> DataFrame:
    """Compute control totals for each table, reading it by name from the session's catalog."""
    return union_by_name(
        spark.table(f"{SCHEMAS[name]}.{name}").agg(
            lit(SCHEMAS[name]).alias("schema_name"),
            lit(name).alias("table_name"),
            *control_aggregates(name),
        )
        for name in table_names
    )
