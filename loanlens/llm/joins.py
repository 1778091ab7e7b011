"""Salted joins and partitioning helpers for data with skewed keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from loanlens.operators.joins import measure_json_bytes

MAX_BROADCAST_BYTES = 16 << 20
_REPLICATION_FACTOR = 32


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_count(df: DataFrame, total_size: int, block_size: int) -> int:
    """Return the number of blocks needed for `total_size`, with at least two per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(2 * cores, math.ceil(total_size / block_size))


def hash_bucket(value: Column | str, num_buckets: int) -> Column:
    """Hash `value` to a deterministic bucket in [0, `num_buckets`)."""
    return pmod(xxhash64(value), lit(num_buckets))


def add_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add a `salt` column, hashed from `spread_by`, to spread each key across partitions."""
    return df.withColumn("salt", hash_bucket(spread_by, shuffle_partitions(df)))


def with_group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add `least`, the minimum of `value_col` for each non-null `key`.

    Aggregates in two stages to avoid skew: only one partial minimum per salt is combined per key.
    """
    salted = add_salt(df, value_col)
    partial_mins = salted.groupBy(key, "salt").agg(F.min(value_col).alias("least"))
    group_mins = partial_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy(key))
    )
    return salted.join(group_mins, [key, "salt"]).drop("salt")


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key.

    The lookup is measured first and broadcast if it fits in `max_broadcast_bytes`. Otherwise it is
    replicated for a salted join, with the rows of `df` salted by `spread_by`.
    """
    if measure_json_bytes(lookup) <= max_broadcast_bytes:
        return df.join(broadcast(lookup), key, "left")
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_REPLICATION_FACTOR - 1)))
    )
    salted = df.withColumn("salt", hash_bucket(spread_by, _REPLICATION_FACTOR))
    return salted.join(replicated, [key, "salt"], "left").drop("salt")
