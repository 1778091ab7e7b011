"""Statement corrections, which replace earlier statements with the same `balance_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.marts.staging import LOADED_AT
from loanlens.operators.joins import lookup_join
from loanlens.operators.ranking import max_row_per_key


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest staged correction per statement, breaking `received_at` ties by value."""
    excluded_cols = ("balance_id", "received_at", LOADED_AT)
    value_cols = [name for name in corrections.columns if name not in excluded_cols]
    latest = max_row_per_key(
        corrections, ["balance_id"], ["received_at", *value_cols, LOADED_AT]
    )
    return latest.select(corrections.columns)


def upsert_corrections(statements: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest corrections into staged statements by `balance_id`.

    A correction replaces all rows with its id, or is inserted if no statement matches.
    """
    corrected_ids = corrections.select("balance_id").distinct()
    unchanged = lookup_join(statements, corrected_ids, ["balance_id"], "left_anti")
    return unchanged.unionByName(get_latest_corrections(corrections))
