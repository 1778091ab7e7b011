"""Validation metrics for how well features and scores separate bad cases from good ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log, when

from loanlens.functions.dates import quarter_start
from loanlens.functions.numbers import safe_divide
from loanlens.operators.joins import union_by_name
from loanlens.operators.running import cumulative_counts

# Added to every count to avoid log(0) for empty bins.
PSEUDOCOUNT = 0.5


def discrimination_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute `good_count`, `bad_count` and the exact `auc` and `ks` of `score_col` per group.

    `label_col` is true for bad cases. Tied pairs count as 0.5 towards the AUC. Both statistics are
    null for a group with only one class.
    """
    cumulative_df = cumulative_counts(
        df,
        group_cols,
        score_col,
        good=count_if(~col(label_col)),
        bad=count_if(label_col),
    )

    def class_share(count: Column, label: str) -> Column:
        return safe_divide(count, f"{label}_total", default=None)

    def cumulative_share(label: str) -> Column:
        return class_share(col(f"{label}_below") + col(label), label)

    good_share_below = class_share(col("good_below") + col("good") / 2, "good")
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("good").alias("good_count"),
        F.sum("bad").alias("bad_count"),
        F.sum(class_share(col("bad"), "bad") * good_share_below).alias("auc"),
        F.max(F.abs(cumulative_share("bad") - cumulative_share("good"))).alias("ks"),
    )


def evaluate_scores(
    scores_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of discrimination (`auc`, `ks`) and calibration metrics for a model."""
    tagged_df = scores_df.withColumn("outcome", lit(label_col))
    observed = col(label_col).cast("double")
    calibration_df = tagged_df.groupBy("outcome").agg(
        avg(probability_col).alias("predicted_rate"),
        avg(observed).alias("observed_rate"),
        avg(F.pow(col(probability_col) - observed, 2)).alias("brier_score"),
    )
    metrics_df = union_by_name(
        [
            discrimination_metrics(tagged_df, ["outcome"], probability_col, label_col),
            calibration_df,
        ]
    )
    return metrics_df.groupBy("outcome").agg(
        *[F.max(name).alias(name) for name in metrics_df.columns[1:]]
    )


def backtest(cases_df: DataFrame) -> DataFrame:
    """Compute quarterly `discrimination_metrics` for three raw features on the default cases."""
    unpivoted_df = cases_df.withColumn(
        "statement_quarter", quarter_start("statement_month")
    ).unpivot(
        ["statement_quarter", "defaulted"],
        [
            col(name).cast("double")
            for name in ("days_past_due", "utilization_rate", "nsf_3m")
        ],
        "signal_name",
        "value",
    )
    return discrimination_metrics(
        unpivoted_df, ["signal_name", "statement_quarter"], "value", "defaulted"
    )


def weight_of_evidence(cases_df: DataFrame) -> DataFrame:
    """Compute the per-bin weight of evidence and the information value of three features.

    A positive weight means that the bin has a lower default rate than the portfolio.
    """
    utilization = col("utilization_rate")
    nsf_count = col("nsf_3m")
    bin_columns = {
        "dpd_bucket": col("dpd_bucket"),
        "utilization": (
            when(utilization.isNull(), "missing")
            .when(utilization < 0.3, "low")
            .when(utilization < 0.7, "medium")
            .when(utilization < 1, "high")
            .otherwise("full")
        ),
        "nsf": when(nsf_count == 0, "none")
        .when(nsf_count == 1, "one")
        .otherwise("repeated"),
    }
    bin_counts_df = (
        cases_df.withColumns(bin_columns)
        .unpivot("defaulted", list(bin_columns), "signal_name", "bin")
        .groupBy("signal_name", "bin")
        .agg(
            count_if(~col("defaulted")).alias("good_count"),
            count_if("defaulted").alias("bad_count"),
        )
    )
    feature_window = Window.partitionBy("signal_name")

    def bin_share(count_col: str) -> Column:
        smoothed_count = col(count_col) + PSEUDOCOUNT
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    good = col("good_share")
    bad = col("bad_share")
    return (
        bin_counts_df.withColumns(
            {"good_share": bin_share("good_count"), "bad_share": bin_share("bad_count")}
        )
        .withColumn("woe", log(good / bad))
        .withColumn(
            "information_value", F.sum((good - bad) * col("woe")).over(feature_window)
        )
        .drop("good_share", "bad_share")
    )
