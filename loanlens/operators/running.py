"""Exact cumulative distributions of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum

from loanlens.functions.columns import alias_columns
from loanlens.operators.joins import lookup_join

_BLOCKS_PER_LOG_UNIT = 64


def cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, /, **counts: Column
) -> DataFrame:
    """Compute cumulative counts for each group and distinct non-null value of `value_col`.

    For each aggregate `name` in `counts`, the result has `name` (at this value), `name_below` (over
    all smaller values) and `name_total` (over the whole group). Ranks, exact quantiles, Gini
    coefficients and AUC can all be derived from these.

    Equal values are aggregated before the shuffle. Distinct values are then binned into narrow
    log-scale blocks whose running sums are computed in parallel. Only a group's block totals are
    processed in a single task.
    """
    value = col(value_col).cast("double")
    block = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    value_counts = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(*alias_columns(counts))
        .withColumn("_block", block)
    )

    group_window = Window.partitionBy(*group_cols)
    block_window = group_window.orderBy("_block")
    value_window = Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    block_totals = value_counts.groupBy(*group_cols, "_block").agg(
        *[F.sum(n).alias(n) for n in counts]
    )
    offsets = block_totals.select(
        *group_cols,
        "_block",
        *[(F.sum(n).over(block_window) - col(n)).alias(f"_{n}_offset") for n in counts],
        *[F.sum(n).over(group_window).alias(f"{n}_total") for n in counts],
    )
    within_block_sums = value_counts.withColumns(
        {f"_{n}_inside": F.sum(n).over(value_window) - col(n) for n in counts}
    )
    return lookup_join(within_block_sums, offsets, [*group_cols, "_block"]).select(
        *group_cols,
        value_col,
        *counts,
        *[
            (col(f"_{n}_offset") + col(f"_{n}_inside")).alias(f"{n}_below")
            for n in counts
        ],
        *[f"{n}_total" for n in counts],
    )
