"""Select the top rows per group without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loanlens.functions.columns import alias_columns


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing the `order` columns left to right.

    Nulls rank lowest. The result contains the keys, that row's `order` columns and any additional
    group `aggregates`. Map-side partial aggregation shuffles only one row per key and task, so a
    hot key costs no more than any other.
    """
    agg_exprs = alias_columns(aggregates)
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order)).alias("_winner"), *agg_exprs)
    return max_rows.select(*keys, "_winner.*", *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit, keeping `n` rows per key and map task before the
    shuffle. The optimization applies only up to a threshold, so a larger `n` raises ValueError.
    """
    threshold_conf = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(threshold_conf)):
        raise ValueError(f"a top {n} needs {threshold_conf} to be at least as large")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
