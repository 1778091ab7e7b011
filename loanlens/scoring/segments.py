"""K-means segmentation of accounts by credit usage and repayment behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from loanlens.functions.columns import translate_code
from loanlens.operators.kmeans import (
    fit_centroids,
    deterministic_mean,
    nearest_centroid,
)
from loanlens.storage.scratch import materialize, transient_scratch
from loanlens.storage.table import StoredTable

SEGMENTS = 5
MIN_STATEMENTS = 6
FEATURE_COLUMNS = ("mean_utilization", "paid_full_share", "delinquent_share")


def behaviour_profiles(latest_statements: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS`, each in [0, 1], for accounts with enough complete statements."""
    required_columns = [
        "utilization_rate",
        "statement_balance_cad",
        "amount_paid_cad",
        "days_past_due",
    ]
    utilization, balance, amount_paid, days_past_due = map(col, required_columns)
    month_count = count("*")
    clipped_utilization = least(greatest(utilization, lit(0)), lit(1)).cast(
        "decimal(5,4)"
    )
    return (
        latest_statements.dropna(subset=required_columns)
        .groupBy("account_id")
        .agg(
            month_count.alias("months"),
            (F.sum(clipped_utilization) / month_count)
            .cast("double")
            .alias("mean_utilization"),
            (count_if(amount_paid >= balance) / month_count).alias("paid_full_share"),
            (count_if(days_past_due > 0) / month_count).alias("delinquent_share"),
        )
        .filter(col("months") >= MIN_STATEMENTS)
        .drop("months")
    )


def segment_accounts(
    profiles_df: DataFrame, centroid_table: StoredTable, num_segments: int = SEGMENTS
) -> DataFrame:
    """Add `segment`, numbered by ascending utilization, and store each segment's centroid and size.

    Clustering is deterministic and uses every account's exact values, regardless of data size.
    """
    profiles_df = materialize(profiles_df)
    with transient_scratch(profiles_df.sparkSession):
        num_partitions = profiles_df.sparkSession.sparkContext.defaultParallelism
        points_df = materialize(
            profiles_df.groupBy(*FEATURE_COLUMNS)
            .count()
            .repartition(num_partitions, *FEATURE_COLUMNS)
        )
        centroids = fit_centroids(points_df, FEATURE_COLUMNS, num_segments)
    clustered_df = profiles_df.withColumn(
        "prediction", nearest_centroid(centroids, FEATURE_COLUMNS)
    )

    means = [deterministic_mean(name, lit(1)).alias(name) for name in FEATURE_COLUMNS]
    clusters = clustered_df.groupBy("prediction").agg(*means).collect()
    sorted_clusters = sorted(
        clusters, key=lambda cluster: [cluster[name] for name in FEATURE_COLUMNS]
    )
    segment_ids = {cluster.prediction: i for i, cluster in enumerate(sorted_clusters)}
    segmented_df = clustered_df.select(
        *profiles_df.columns,
        translate_code("prediction", segment_ids, 0).alias("segment"),
    )
    centroid_table.replace(
        segmented_df.groupBy("segment").agg(count("*").alias("account_count"), *means)
    )
    return segmented_df
