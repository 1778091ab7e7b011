"""Jobs that apply the corrections feed to a stored statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanlens.marts.corrections import get_latest_corrections
from loanlens.marts.staging import is_usable_statement, stage_statements
from loanlens.marts.warehouse import MONTH_KEY
from loanlens.operators.joins import broadcast_if_small
from loanlens.settings import Settings
from loanlens.storage.scratch import materialize
from loanlens.storage.table import StoredTable


def store_statements(table: StoredTable, statements: DataFrame) -> None:
    """Overwrite the table with staged statements, setting `change_type` to "unchanged"."""
    table.replace(statements.withColumn("change_type", lit("unchanged")))


def merge_corrections(
    table: StoredTable,
    quarantine: StoredTable,
    raw_corrections: DataFrame,
    settings: Settings,
) -> None:
    """Upsert the latest correction per `balance_id`, replacing all stored rows with that ID.

    A correction may move its statement to another month or account. Corrections without an ID,
    an account or a parseable month cannot be applied and are written unmodified to `quarantine`.
    """
    quarantine.replace(raw_corrections.filter(~is_usable_statement()))
    latest_corrections = materialize(
        get_latest_corrections(stage_statements(raw_corrections, settings))
    )
    matched_keys = materialize(
        table.read()
        .join(
            broadcast_if_small(latest_corrections.select("balance_id")),
            "balance_id",
            "left_semi",
        )
        .select("balance_id", MONTH_KEY)
        .distinct()
    )
    updates = matched_keys.select(
        "balance_id", lit("updated").alias("change_type")
    ).distinct()
    changes = latest_corrections.join(updates, "balance_id", "left").fillna(
        {"change_type": "inserted"}
    )
    table.merge(changes, "balance_id", withdrawn=matched_keys)
