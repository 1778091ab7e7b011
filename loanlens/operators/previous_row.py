"""Lag operators that add the previous row's values, including a variant for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, spark_partition_id, struct

from loanlens.operators.joins import lookup_join
from loanlens.storage.scratch import materialize


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, null for its first row.

    Rows that tie on `order` must have equal values in `columns`. Each key is sorted in one task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("previous", lag(struct(*columns)).over(window))


def with_previous_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the same result as `with_previous`, distributing each key across multiple tasks.

    Rows are range-partitioned into contiguous slices that are sorted in parallel. The first row of
    each slice takes its lag from the last row of the preceding slice. The range key ends with the
    input partition ID, so even exact duplicates can be split. Range bounds are sampled and vary
    between attempts, so the slices are materialized before anything depends on their IDs.
    """
    # Set the count explicitly: duplicates compress so well that AQE would coalesce the slices.
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order, "_origin")
        .select(*rows.columns, spark_partition_id().alias("_slice"))
    )
    slice_keys = [*keys, "_slice"]
    last_row = F.max(struct(*order, struct(*columns).alias("_carried")))["_carried"]
    prev_slice_last_row = lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_rows = materialize(
        sliced.groupBy(slice_keys)
        .agg(last_row.alias("_last"))
        .select(*slice_keys, prev_slice_last_row.alias("_handover"))
    )
    lagged = with_previous(
        sliced.repartitionById(num_slices, "_slice"), slice_keys, order, columns
    )
    return lookup_join(lagged, boundary_rows, slice_keys).select(
        *rows.columns, coalesce("previous", "_handover").alias("previous")
    )
