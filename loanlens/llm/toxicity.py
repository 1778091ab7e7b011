"""Toxicity scoring with class-conditional Kneser-Ney language models.

One bigram model from `kneser_ney` is trained per class (toxic and non-toxic). A text's raw score is
its per-word log-likelihood ratio, which is calibrated on a holdout set.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    col,
    count_if,
    log,
    octet_length,
    shiftrightunsigned,
    when,
)

from loanlens.llm.batches import configure_arrow_batch_size
from loanlens.llm.calibration import calibrate_score, fit_sigmoid
from loanlens.llm.columns import row_key
from loanlens.llm.joins import hash_bucket, join_lookup_table
from loanlens.llm.kneser_ney import TOXIC_PRIOR, ClassLanguageModels
from loanlens.storage.scratch import materialize, transient_scratch

_CALIBRATION_FOLDS = 5
_DEFAULT_SIGMOID_PARAMS = (1.0, -2.0)


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_class_bytes: float
) -> DataFrame:
    """Sample distinct labelled texts in hash order, up to `max_class_bytes` per class."""
    keyed_docs = docs.select(row_key("id", "text").alias("key"), "text")
    uniform_hash = (shiftrightunsigned("key.content", 11) + 1) / 2.0**53
    texts = materialize(
        keyed_docs.select("key", "key.id", octet_length("text").alias("bytes"))
        .join(labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic")), "id")
        .groupBy("key.content", "toxic")
        .agg(F.min("key").alias("key"), F.max("bytes").alias("bytes"))
        .withColumn("tier", ceil(256 * log(uniform_hash)))
    )
    cumulative_bytes = F.sum(F.sum("bytes")).over(
        Window.partitionBy("toxic").orderBy("tier")
    )
    tiers = texts.groupBy("toxic", "tier").agg(cumulative_bytes.alias("filled"))
    tiers_within_limit = tiers.filter(col("filled") <= max_class_bytes)
    max_tiers = dict(tiers_within_limit.groupBy("toxic").max("tier").collect())
    tier_cutoff = when(col("toxic"), max_tiers.get(True)).otherwise(
        max_tiers.get(False)
    )
    sampled_keys = texts.filter(col("tier") <= tier_cutoff).select("key", "toxic")
    sample = join_lookup_table(keyed_docs, sampled_keys, "key", spread_by="key").filter(
        "toxic IS NOT NULL"
    )
    return materialize(sample.dropDuplicates(["key"]))


def _scaled_log_ratio() -> Column:
    """Scale the log-likelihood ratio with asinh so that outliers cannot dominate calibration."""
    return asinh(col("log_ratio") / TOXIC_PRIOR)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a sigmoid that maps their log ratio to a probability."""

    models: ClassLanguageModels
    sigmoid: tuple[float, float] = _DEFAULT_SIGMOID_PARAMS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_class_bytes: float = 48 << 20,
        max_broadcast_bytes: int = 128 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the labelled documents. A true or non-zero label means toxic.

        Up to `max_class_bytes` of distinct texts are sampled per class by hash; `math.inf` uses
        all of them. One fifth of the sample is held out for calibration. Models larger than
        `max_broadcast_bytes` stay distributed and score through joins, with identical results.

        Null ids and labels are ignored, an id with conflicting labels is toxic, and duplicate
        texts count once. If there are no labels, every text gets the same low score.
        """
        configure_arrow_batch_size(docs.sparkSession)
        texts = docs.select(id_col, text_col).toDF("id", "text")
        binary_labels = labels.select(id_col, col(label_col).cast("boolean")).toDF(
            "id", "toxic"
        )
        with transient_scratch(docs.sparkSession):
            sample = _training_sample(texts, binary_labels, max_class_bytes)
            is_holdout = hash_bucket("key.content", _CALIBRATION_FOLDS) == 0
            models = ClassLanguageModels.estimate(
                sample.filter(~is_holdout), max_broadcast_bytes
            )
            return cls(models)._calibrated(sample.filter(is_holdout))

    def _calibrated(self, holdout: DataFrame) -> ToxicityModel:
        label_counts = (
            self.score(holdout)
            .groupBy(F.round(_scaled_log_ratio(), 2).alias("evidence"))
            .agg(count_if("toxic"), count_if(~col("toxic")))
        )
        columns = np.array(sorted(label_counts.collect()), float).reshape(-1, 3).T
        return replace(
            self, sigmoid=fit_sigmoid(*columns, prior=_DEFAULT_SIGMOID_PARAMS)
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `log_ratio` (toxic minus non-toxic log-likelihood per word) and probability `score`.

        Existing columns with these names are overwritten; all others pass through. Broadcast
        models need no shuffle. Scores depend only on the text, which is never truncated, so
        duplicate rows get the same score. Null or empty text has a ratio of 0. Empty input
        produces an empty result.
        """
        scored = self.models.weigh(docs, text_col)
        return scored.withColumn(
            "score", calibrate_score(_scaled_log_ratio(), *self.sigmoid)
        )
