"""Deterministic k-means over a full table, with results independent of partitioning.

Multiple initializations (runs) are fitted together, so each iteration scans the points once.
Initial centroids are sampled by hashing the points, and sums use fixed-point integers so that
row order does not affect them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loanlens.session import configured

Centroids = list[list[float]]

# Sums use high and low integer parts at this scale: 52 bits of precision for 40 billion points.
_FIXED_POINT_SCALE = 2.0**26
# A run converges when an iteration reduces its cost by less than this fraction.
_TOLERANCE = 3e-3
# Whole-stage codegen would emit a method too large to JIT-compile, making iterations 4x slower.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _deterministic_sum(value: Column, weight: Column) -> Column:
    """Aggregate small values into a weighted sum that is independent of row order."""
    high = floor(value * _FIXED_POINT_SCALE)
    low = floor((value * _FIXED_POINT_SCALE - high) * _FIXED_POINT_SCALE)
    return (
        F.sum(high * weight) + F.sum(low * weight) / _FIXED_POINT_SCALE
    ) / _FIXED_POINT_SCALE


def _squared_distances(centroids: Column, k: int, features: Sequence[str]) -> Column:
    """Return squared Euclidean distances to `k` centroids, with null for missing centroids."""
    deltas = [
        [
            col(feature) - get(centroids, cluster)[dim]
            for dim, feature in enumerate(features)
        ]
        for cluster in range(max(k, 1))
    ]
    return array(
        [sum(delta * delta for delta in cluster_deltas) for cluster_deltas in deltas]
    )


def _argmin(distances: Column | str) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _centroids_literal(runs: list[Centroids]) -> Column:
    return from_json(lit(json.dumps(runs)), "array<array<array<double>>>")


def _with_distances(
    points: DataFrame, distances: Column, runs: list[Centroids]
) -> DataFrame:
    """Explode each point by run (`start`) and add squared `distances` to that run's `centres`."""
    exploded = points.select(
        "*", posexplode(_centroids_literal(runs)).alias("start", "centres")
    )
    return exploded.withColumn("distances", distances)


def _init_centroids(
    points: DataFrame, features: Sequence[str], k: int, n_init: int
) -> list[Centroids]:
    """Initialize centroids with k-means++, using minimum exponential keys for weighted sampling."""
    runs: list[Centroids] = [[] for _ in range(n_init)]
    distances = _squared_distances(col("centres"), k, features)
    weight = col("count") * coalesce(array_min("distances"), lit(1.0))
    for step in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(*features, "start", lit(step)), 11) + 1
        ) / 2.0**53
        sampled_point = F.min(struct(-log(uniform) / weight, *features))
        samples = (
            _with_distances(points, distances, runs)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
        )
        for run_index, (_, *point) in samples.collect():
            runs[run_index].append(point)
    return runs


def deterministic_mean(feature: str, weight: Column) -> Column:
    """Aggregate values of at most 1 into a weighted mean that is independent of row order."""
    return _deterministic_sum(col(feature), weight) / F.sum(weight)


def nearest_centroid(centroids: Centroids, features: Sequence[str]) -> Column:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    return _argmin(
        _squared_distances(_centroids_literal([centroids])[0], len(centroids), features)
    )


def _run_lloyd(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    initial_centroids: list[Centroids],
) -> list[tuple[Centroids, float]]:
    """Run Lloyd's algorithm from each initialization and return its final centroids and cost."""
    weight, converged_runs = col("count"), []
    distances = _squared_distances(col("centres"), k, features)
    active_runs = [(centroids, None) for centroids in initial_centroids if centroids]
    while active_runs:
        cluster_stats = (
            _with_distances(
                points, distances, [centroids for centroids, _ in active_runs]
            )
            .groupBy("start", _argmin("distances").alias("cluster"))
            .agg(
                _deterministic_sum(array_min("distances"), weight).alias("cost"),
                array(
                    [deterministic_mean(feature, weight) for feature in features]
                ).alias("mean"),
            )
            .collect()
        )
        prev_costs, active_runs = [cost for _, cost in active_runs], []
        for run_index, prev_cost in enumerate(prev_costs):
            run_stats = sorted(row for row in cluster_stats if row.start == run_index)
            centroids, cost = [row.mean for row in run_stats], sum(
                row.cost for row in run_stats
            )
            has_converged = prev_cost is not None and cost >= prev_cost * (
                1 - _TOLERANCE
            )
            (converged_runs if has_converged else active_runs).append((centroids, cost))
    return converged_runs


def fit_centroids(
    points: DataFrame, features: Sequence[str], k: int, n_init: int = 12
) -> Centroids:
    """Fit k-means `n_init` times and return the best centroids (most clusters, then lowest cost).

    `points` must be materialized, distinct and weighted by a `count` column. With fewer than `k`
    points, each point becomes a centroid.
    """
    with configured(points.sparkSession, _CODEGEN_CONF):
        fits = _run_lloyd(
            points, features, k, _init_centroids(points, features, k, n_init)
        )
    return min(fits, key=lambda fit: (-len(fit[0]), fit[1]), default=([], 0))[0]
