"""Identify the changes that a full refresh would make to the stored reporting table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from loanlens.functions.columns import alias_columns, surrogate_key
from loanlens.functions.numbers import money_sum

_KEY = ("account_id", "snapshot_month")
_COMPARED_COLUMNS = ("statement_balance_cad", "monthly_settled_amount", "days_past_due")


def _comparison_aggregates(condition: Column) -> dict[str, Column]:
    balance, settled_amount, days_past_due = (
        when(condition, col(name)) for name in _COMPARED_COLUMNS
    )
    return {
        "rows": count_if(condition),
        "balance_cad": money_sum(balance),
        "settled_cad": money_sum(settled_amount),
        "days_past_due": F.max(days_past_due),
    }


def find_restatements(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the snapshots whose row count, balance, settled amount or days past due differ.

    `change_type` is "missing" for snapshots only in `rebuilt_df`, "obsolete" for those only in
    `stored_df`, and "changed" otherwise. Both inputs are aggregated together to avoid a join.
    """
    combined_df = stored_df.select(
        *_KEY, *_COMPARED_COLUMNS, lit(True).alias("is_stored")
    ).unionByName(
        rebuilt_df.select(*_KEY, *_COMPARED_COLUMNS, lit(False).alias("is_stored"))
    )
    side_metrics = {
        "stored": _comparison_aggregates(col("is_stored")),
        "rebuilt": _comparison_aggregates(~col("is_stored")),
    }
    agg_exprs = {
        f"{side}_{name}": side_metrics[side][name]
        for name in side_metrics["stored"]
        for side in side_metrics
    }
    comparison_df = combined_df.groupBy(*_KEY).agg(*alias_columns(agg_exprs))

    has_difference = lit(False)
    for name in side_metrics["stored"]:
        has_difference |= ~col(f"stored_{name}").eqNullSafe(col(f"rebuilt_{name}"))
    change_type = (
        when(col("stored_rows") == 0, "missing")
        .when(col("rebuilt_rows") == 0, "obsolete")
        .otherwise("changed")
    )
    return comparison_df.filter(has_difference).select(
        surrogate_key(*_KEY).alias("snapshot_id"),
        *_KEY,
        change_type.alias("change_type"),
        *agg_exprs,
    )
