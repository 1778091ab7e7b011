"""Mergeable quantile sketches stored as (group, bucket, count) rows.

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so quantiles have at most 1%
relative error and a sketch has about 100 rows per order of magnitude, regardless of input size.
Merging sums the counts and is exact, so results do not depend on partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.01
SMALLEST_VALUE = 1e-4

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _GROWTH))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, skipping nulls. Values below `SMALLEST_VALUE` count as zero."""
    value = col(value_col)
    bucket = when(value < SMALLEST_VALUE, _ZERO_BUCKET).otherwise(
        ceil(log(_GROWTH, value))
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch, with its `count` and a quantile column per named probability."""
    window = Window.partitionBy(*keys)
    bucket = col("bucket")
    midpoint = when(bucket == _ZERO_BUCKET, 0.0).otherwise(
        2 * _GROWTH**bucket / (1 + _GROWTH)
    )
    cdf = F.sum("count").over(window.orderBy(bucket)) / F.sum("count").over(window)
    estimates = [
        F.min(when(col("reached") >= probability, midpoint)).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
