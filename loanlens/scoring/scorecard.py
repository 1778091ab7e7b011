"""Scorecards: logistic regression models on binned features.

Rows with the same bins are interchangeable, so the full dataset is scanned once to count the rows
in each bin combination. The iterative fit then runs on these weighted rows, whose number is bounded
by the bins rather than the portfolio size. Counts are exact, so refitting gives identical scores.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    exp,
    lit,
    when,
)

from loanlens.functions.columns import alias_columns, translate_code
from loanlens.marts.warehouse import Warehouse, new_run_id
from loanlens.operators.joins import union_by_name
from loanlens.scoring.validation import evaluate_scores
from loanlens.storage.files import Folder

# Light L2 regularization keeps coefficients finite for rare bins and bins with only one outcome.
_L2_PENALTY = 1e-3
_FIT_PARTITIONS = 8
# Summation order varies across tasks, so scoring rounds coefficients to drop floating-point noise.
_POINT_DECIMALS = 5


@dataclass(frozen=True)
class BinnedFeature:
    """A column binned by ascending `edges` (numeric) or by the listed `codes` (categorical).

    Bin 0 holds nulls and unlisted codes. Numeric bins include their lower edge.
    """

    column: str
    edges: Sequence[float] = ()
    codes: Sequence[str] = ()

    @property
    def class_count(self) -> int:
        """Number of bins, including bin 0."""
        return 1 + (len(self.codes) or len(self.edges) + 1)

    def classify(self) -> Column:
        """Return the bin index of each row's value."""
        value = col(self.column)
        if self.codes:
            return translate_code(
                value, {code: i for i, code in enumerate(self.codes, 1)}, 0
            )
        bin_index = when(value.isNull(), 0)
        for i, edge in enumerate(self.edges, 1):
            bin_index = bin_index.when(value < edge, i)
        return bin_index.otherwise(self.class_count - 1)


def _bin_columns(features: Sequence[BinnedFeature]) -> dict[str, Column]:
    return {f"{feature.column}_class": feature.classify() for feature in features}


def _one_hot_vector(features: Sequence[BinnedFeature]) -> Column:
    """One-hot encode each feature's bin index and concatenate the results into a vector."""
    zero = lit(0.0)
    one = array(lit(1.0))
    arrays = []
    for feature in features:
        leading_zeros = col(f"{feature.column}_class")
        trailing_zeros = feature.class_count - 1 - leading_zeros
        arrays += [
            array_repeat(zero, leading_zeros),
            one,
            array_repeat(zero, trailing_zeros),
        ]
    return array_to_vector(concat(*arrays))


@dataclass(frozen=True)
class Scorecard:
    """A fitted model and its feature definitions."""

    signals: Sequence[BinnedFeature]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[BinnedFeature], label_col: str
    ) -> Scorecard:
        """Fit a scorecard that predicts the probability that `label_col` is true."""
        bin_columns = _bin_columns(features)
        bin_counts_df = df.groupBy(
            col(label_col).cast("double").alias("label"),
            *alias_columns(bin_columns),
        ).agg(count("*").cast("double").alias("weight"))
        # Add a 0.5 pseudocount per label so that a new lender with no history still gets a model.
        prior_df = df.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double").alias("label"),
            *[lit(0).alias(name) for name in bin_columns],
            lit(0.5).alias("weight"),
        )
        training_df = (
            union_by_name([bin_counts_df, prior_df])
            .repartition(_FIT_PARTITIONS, *bin_columns)
            .sortWithinPartitions(*bin_counts_df.columns)
            .select("label", "weight", _one_hot_vector(features).alias("features"))
            .cache()
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=_L2_PENALTY, tol=1e-4
        )
        try:
            return cls(features, estimator.fit(training_df))
        finally:
            training_df.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load a scorecard written to `path` by `save`."""
        folder = Folder(spark, path)
        features = [
            BinnedFeature(**spec)
            for spec in json.loads(folder.read_text("signals.json"))
        ]
        return cls(features, LogisticRegressionModel.load(folder.child("model")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorecard to a new directory."""
        folder = Folder(spark, path)
        self.model.save(folder.child("model"))
        folder.create_text(
            "signals.json", json.dumps([asdict(s) for s in self.signals], indent=2)
        )

    def score(self, df: DataFrame, probability_col: str) -> DataFrame:
        """Add the predicted probability to `df` as `probability_col`."""
        coefficients = iter(
            self.model.coefficients.toArray().round(_POINT_DECIMALS).tolist()
        )
        log_odds = lit(round(self.model.intercept, _POINT_DECIMALS))
        for feature in self.signals:
            log_odds += lit(list(islice(coefficients, feature.class_count)))[
                feature.classify()
            ]
        return df.withColumn(probability_col, 1 / (1 + exp(-log_odds)))


@dataclass(frozen=True)
class ScorecardJob:
    """A training and scoring job, defined by its label, features and output names."""

    name: str
    key: Sequence[str]
    outcome: str
    probability: str
    signals: Sequence[BinnedFeature]

    @property
    def columns(self) -> list[str]:
        """Required input columns."""
        return [*self.key, self.outcome, *(feature.column for feature in self.signals)]

    def run(
        self, warehouse: Warehouse, training_df: DataFrame, holdout_df: DataFrame
    ) -> DataFrame:
        """Fit on `training_df`, save the model, and score `holdout_df` with the reloaded model.

        Writes the scorecard and the `<name>_scores` and `<name>_quality` tables to the `models`
        layer. The scores table's metadata records the scorecard path. Returns the stored scores.
        """
        spark = warehouse.spark
        path = f"{warehouse.folder}/models/{self.name}/{new_run_id()}"
        Scorecard.fit(training_df, self.signals, self.outcome).save(spark, path)
        scored_df = Scorecard.load(spark, path).score(holdout_df, self.probability)

        table = warehouse.table("models", f"{self.name}_scores")
        table.replace(
            scored_df.select(*self.key, self.outcome, self.probability),
            {"scorecard": path},
        )
        stored_scores_df = table.read()
        metrics_df = evaluate_scores(stored_scores_df, self.outcome, self.probability)
        warehouse.table("models", f"{self.name}_quality").replace(metrics_df)
        return stored_scores_df
