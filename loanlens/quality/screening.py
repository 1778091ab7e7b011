"""Row-level validation that classifies staged rows as valid, superseded or rejected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    when,
    xxhash64,
)

from loanlens.marts import names
from loanlens.marts.latest import PAYMENT_RANKING
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.operators.ranking import max_row_per_key
from loanlens.operators.skew import find_hot_keys
from loanlens.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique
from loanlens.quality.suite import get_standard_checks
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import materialize

VALID_OUTCOME = "kept"

# Deduplication keys for each staged table, with parent tables listed before their children.
GRAINS = {
    names.BORROWERS: ["borrower_id"],
    names.ACCOUNTS: ["account_id"],
    names.STATEMENTS: ["account_id", "snapshot_month_key"],
    names.PAYMENTS: ["payment_id"],
}


def _flag_latest_records(
    table_name: str, df: DataFrame, hot_key_rows: int
) -> DataFrame:
    """Flag the latest record per key in `wins`, breaking ties by value as in `marts.latest`.

    Rows are shuffled once, except for hot keys too large for one task, which need extra stages.
    """
    keys = GRAINS[table_name]
    priority_cols = PAYMENT_RANKING if table_name == names.PAYMENTS else ["received_at"]
    order_cols = [
        c for c in dict.fromkeys([*priority_cols, *df.columns]) if c not in keys
    ]
    dedup_window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_cols))
    is_latest = row_number().over(dedup_window) == 1
    keyed_df = df.withColumn("_grain", xxhash64(*keys))
    hot_keys = find_hot_keys(keyed_df, "_grain", hot_key_rows)
    if hot_keys is None:
        return df.withColumn("wins", is_latest)
    regular_df, skewed_df = (
        keyed_df.join(hot_keys, "_grain", how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    latest_df = max_row_per_key(skewed_df, keys, order_cols).select(df.columns)
    parts = (
        (regular_df, is_latest),
        (latest_df, lit(True)),
        (skewed_df.exceptAll(latest_df), lit(False)),
    )
    return union_by_name(part.withColumn("wins", flag) for part, flag in parts)


def validate_rows(
    table_name: str,
    df: DataFrame,
    valid_parents: Mapping[str, DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add an `outcome` to each staged row, checking foreign keys against `valid_parents`.

    The outcome is "superseded" if a later record exists, otherwise the name of the first failed
    standard check (in the order not_null, accepted_values, unique, relationships), or "kept" if
    all pass. There is no fallback to an earlier record when the latest one fails.
    """

    def get_table_checks(check_type: type[Check]) -> list:
        return [
            check
            for check in get_standard_checks(check_type)
            if check.table == table_name
        ]

    flagged_df = _flag_latest_records(table_name, df, settings.hot_key_rows)
    failures: list[tuple[Check, Column]] = [
        (check, check.fails()) for check in get_table_checks(NotNull)
    ]
    failures += [
        (check, check.suspect().isNotNull())
        for check in get_table_checks(AcceptedValues)
    ]
    for check in get_table_checks(Unique):
        if [check.column] != GRAINS[table_name]:
            count_col = f"uses_of_{check.column}"
            flagged_df = materialize(flagged_df)
            counts = (
                flagged_df.filter("wins")
                .groupBy(check.column)
                .agg(count("*").alias(count_col))
            )
            # Materialize so Spark knows this side is small before shuffling rows for the join.
            duplicate_keys = materialize(counts.filter(col(count_col) > 1))
            flagged_df = lookup_join(flagged_df, duplicate_keys, [check.column], "left")
            failures.append((check, col(count_col).isNotNull()))
    for check in get_table_checks(Relationship):
        match_col = f"found_in_{check.parent}"
        parent_keys = valid_parents[check.parent].select(
            check.column, lit(True).alias(match_col)
        )
        flagged_df = lookup_join(flagged_df, parent_keys, [check.column], "left")
        failures.append((check, col(match_col).isNull()))

    rejections = [when(condition, check.name) for check, condition in failures]
    outcome = coalesce(
        when(~col("wins"), "superseded"), *rejections, lit(VALID_OUTCOME)
    )
    return flagged_df.select(*df.columns, outcome.alias("outcome"))
