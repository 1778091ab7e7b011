"""Reusable join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe join on `keys` that is eligible for AQE skew join optimization.

    AQE splits a skewed join only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup that was just aggregated by the same
    key does not qualify, leaving the hot key in one task. Null-safe keys hash differently from
    plain ones, so this join always gets its own shuffles. Spark still decides whether to
    broadcast the lookup based on its size.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def measure_json_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of `rows` as JSON, which is independent of file compression."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key-only table if it fits `MAX_BROADCAST_BYTES`.

    This lets it filter a large history table without a shuffle. Above that size it is returned
    without a hint.
    """
    is_small = measure_json_bytes(keys_df) <= MAX_BROADCAST_BYTES
    return broadcast(keys_df) if is_small else keys_df


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
