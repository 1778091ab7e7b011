"""Monthly metrics for every combination of product, province and risk label, with subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from loanlens.functions.credit import DELINQUENT_AFTER_DAYS
from loanlens.functions.numbers import money_total, coalesce_zero
from loanlens.operators.joins import union_by_name
from loanlens.storage.scratch import materialize

MONTH = "snapshot_month_key"
DIMENSIONS = ("product_type", "province_code", "credit_score_risk_label")

_AMOUNTS = {
    "total_balance_cad": "statement_balance_cad",
    "total_loss_exposure_cad": "estimated_loss_exposure_cad",
}


def _cube_cells(base_cell: Column) -> Column:
    """Return the eight cube cells that a base cell rolls up to, including itself."""
    cells = []
    for level, dimension_mask in enumerate(
        product([True, False], repeat=len(DIMENSIONS))
    ):
        values = [
            (base_cell[name] if is_included else lit(None).cast("string")).alias(name)
            for name, is_included in zip(DIMENSIONS, dimension_mask)
        ]
        cells.append(struct(lit(level).alias("rollup_level"), *values))
    return array(cells)


def _count_by_cell_set(df: DataFrame, entity_col: str, count_col: str) -> DataFrame:
    """Count distinct `entity_col` values by month and the exact set of base cells they occur in."""
    base_cells = sort_array(collect_set(struct(*DIMENSIONS))).alias("base_cells")
    entities = df.groupBy(MONTH, entity_col).agg(base_cells)
    return entities.groupBy(MONTH, "base_cells").agg(count("*").alias(count_col))


def portfolio_cube(reporting: DataFrame) -> DataFrame:
    """Compute exact account and borrower counts, balances and loss exposure at all eight levels.

    `rollup_level` is a bitmask of rolled-up dimensions: product = 4, province = 2, risk label = 1.

    A built-in cube with three distinct counts would expand every row 32 times before the shuffle.
    Instead, accounts and borrowers are counted by the set of base cells they occur in that month.
    That set almost always has one element and is bounded by the size of the cube. Only the few
    distinct sets are then expanded across rollup levels.
    """
    required_cols = [
        MONTH,
        *DIMENSIONS,
        "account_id",
        "borrower_id",
        "days_past_due",
        *_AMOUNTS.values(),
    ]
    df = materialize(reporting.select(required_cols))
    delinquent_df = df.filter(col("days_past_due") > DELINQUENT_AFTER_DAYS)
    count_specs = {
        "account_count": (df, "account_id"),
        "borrower_count": (df, "borrower_id"),
        "delinquent_accounts": (delinquent_df, "account_id"),
    }
    amount_totals = (
        df.groupBy(MONTH, *DIMENSIONS)
        .agg(*[F.sum(source_col).alias(name) for name, source_col in _AMOUNTS.items()])
        .select(MONTH, array(struct(*DIMENSIONS)).alias("base_cells"), *_AMOUNTS)
    )
    partial_aggs = union_by_name(
        [
            amount_totals,
            *(_count_by_cell_set(*spec, name) for name, spec in count_specs.items()),
        ]
    )
    rollup_cells = array_distinct(flatten(transform("base_cells", _cube_cells)))
    return (
        partial_aggs.select("*", inline(rollup_cells))
        .groupBy(MONTH, "rollup_level", *DIMENSIONS)
        .agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in count_specs],
            *[money_total(name).alias(name) for name in _AMOUNTS],
        )
    )
