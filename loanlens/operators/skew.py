"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlens.operators.joins import broadcast_if_small
from loanlens.storage.scratch import materialize

_SAMPLES_PER_HOT_KEY = 200


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame | None:
    """Return the values of `key` with roughly `min_rows` rows or more, or None if there are none.

    Counts are estimated from a small sample of the key column. An estimate is enough because it
    is only used to choose between two plans that produce the same result.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = (
        df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    hot_keys = sample_counts.filter(col("count") >= min_rows * fraction).select(key)
    return None if hot_keys.isEmpty() else broadcast_if_small(materialize(hot_keys))
