"""PII detection and redaction using gradient boosting over candidate spans.

High-recall generators produce overlapping candidate spans, boosted trees score each on its format
and context, and a calibrated threshold per PII kind selects the spans to redact. The trees are
compiled to SQL, so the whole job is a single pass of built-in functions with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanlens.functions.columns import as_column, alias_columns, translate_code
from loanlens.llm.boosting import BoostedTrees
from loanlens.llm.calibration import (
    best_threshold,
    calibrate_score,
    fit_sigmoid,
    sigmoid,
)
from loanlens.llm.columns import AliasedFrame, let, coalesce_empty, prefix_scan
from loanlens.llm.pii_candidates import (
    STRICT_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    features,
)

_SPAN_FIELDS = ("kind", "start", "end")
_CALIBRATION_FOLDS = 4


def _span_struct(span: Column, **extra_fields: Column) -> Column:
    return struct(
        *alias_columns({name: span[name] for name in _SPAN_FIELDS} | extra_fields)
    )


def _candidate_spans(text: Column) -> Column:
    candidates = concat(*(generator.propose(text) for generator in LOOSE_GENERATORS))
    return transform(
        candidates, lambda span: _span_struct(span, features=features(span))
    )


def _certain_spans(text: Column) -> Column:
    matches = concat(*(generator.propose(text) for generator in STRICT_GENERATORS))
    return transform(
        matches, lambda m: _span_struct(m, probability=lit(1.0), certain=lit(True))
    )


def _sort_spans(spans: Column, sort_key: Callable[[Column], list[Column]]) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(array(*sort_key(span)).alias("order"), span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def _resolve_nested_spans(spans: Column) -> Column:
    """Drop spans nested in another unless they are `certain`, then sort by start and kind."""

    def containment_key(span: Column) -> list[Column]:
        return [
            span["start"],
            -span["end"],
            -span["certain"].cast("int"),
            -span["probability"],
        ]

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return span["certain"] | (i == 0) | (span["end"] > get(max_ends, i - 1))

            return F.filter(sorted_spans, should_keep)

        return let(prefix_scan(sorted_spans["end"], greatest), filter_by_max_end)

    def position_key(span: Column) -> list[Column]:
        return [
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            span["end"],
        ]

    return _sort_spans(
        let(_sort_spans(spans, containment_key), drop_nested), position_key
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span, or group of overlapping spans, with a placeholder such as [EMAIL].

    `spans` must be sorted by start.
    """
    text, spans = as_column(text), as_column(spans)

    def build_redacted_text(parts: Column) -> Column:
        characters = parts["characters"]
        ends = parts["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(ends, i - 1), lit(0))
            placeholder = translate_code(
                span["kind"], {k: f"[{k.upper()}]" for k in KINDS}, "[HIDDEN]"
            )
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), size(characters))
        return concat_ws("", transform(parts["spans"], render_segment), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    parts = {"characters": split(text, ""), "spans": spans, "ends": max_ends}
    return when(
        size(spans) > 0, let(struct(*alias_columns(parts)), build_redacted_text)
    ).otherwise(text)


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree PII classifier with sigmoid calibration and a probability threshold per kind."""

    trees: BoostedTrees
    sigmoid: tuple[float, float]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        *,
        max_candidates: int = 50_000,
        recall_weight: float = 2.0,
    ) -> PiiModel:
        """Train on texts with ground-truth `spans`, e.g. from `generate_synthetic_examples`.

        A candidate is labelled positive if it exactly matches a ground-truth span. At most
        `max_candidates` are used, sampled by a hash of their source text. A quarter are held out to
        calibrate the trees and to choose each kind's threshold by maximising the F-score, with
        recall weighted by `recall_weight`.
        """
        candidate = col("candidate")
        is_positive = exists(
            "spans", lambda span: _span_struct(span) == _span_struct(candidate)
        )
        examples = (
            annotated.select("text", "spans")
            .withColumn(
                "candidate", explode_outer(_candidate_spans(coalesce_empty("text")))
            )
            .filter(candidate.isNotNull())
            .select(
                xxhash64("text").alias("draw"),
                is_positive.alias("label"),
                "candidate.features",
            )
        )
        sample = examples.orderBy(examples.columns).limit(max_candidates).collect()
        is_holdout = np.array(
            [row.draw % _CALIBRATION_FOLDS == 0 for row in sample], bool
        )
        if is_holdout.all():
            raise ValueError(
                "the annotated texts hold too few candidates to learn from"
            )
        feature_names = list(sample[0].features.asDict())
        feature_matrix = np.array([tuple(row.features) for row in sample])
        labels = np.array([bool(row.label) for row in sample])
        trees = BoostedTrees.fit(
            feature_names, feature_matrix[~is_holdout], labels[~is_holdout]
        )

        feature_matrix = feature_matrix[is_holdout]
        labels = labels[is_holdout]
        margins = trees.margins(feature_matrix)
        slope, intercept = fit_sigmoid(
            margins, labels.astype(float), (~labels).astype(float)
        )
        probs = sigmoid(slope * margins + intercept)
        thresholds = {}
        for kind in KINDS:
            kind_mask = feature_matrix[:, feature_names.index(f"is_{kind}")] > 0
            thresholds[kind] = best_threshold(
                probs[kind_mask], labels[kind_mask], recall_weight
            )
        return cls(trees, (slope, intercept), thresholds)

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the detected PII spans as `personal_data` and the redacted text as `redacted`.

        Each span has a kind, a start and exclusive end in code points, and a probability. Spans
        matched by a strict rule are marked `certain` and always kept. Predicted spans are kept
        unless nested in another span; for identical ranges, the most probable is kept.

        Both columns overwrite existing columns of the same name; all others pass through. Null or
        empty text has no spans and is unchanged, and long text is never truncated. Duplicate rows
        get the same spans, and an empty input returns an empty DataFrame.
        """
        aliased = AliasedFrame(docs)
        text = coalesce_empty(aliased[text_col])
        margins = expr(f"transform(candidates.features, x -> {self.trees.sql('x')})")

        def score_candidate(candidate: Column, margin: Column) -> Column:
            probability = calibrate_score(margin, *self.sigmoid)
            return _span_struct(candidate, probability=probability, certain=lit(False))

        def meets_threshold(span: Column) -> Column:
            return span["probability"] >= translate_code(
                span["kind"], self.thresholds, None
            )

        predicted = F.filter(
            zip_with("candidates", margins, score_candidate), meets_threshold
        )
        result = (
            aliased.rows.withColumn("candidates", _candidate_spans(text))
            .withColumn(
                "personal_data",
                _resolve_nested_spans(concat(_certain_spans(text), predicted)),
            )
            .withColumn("redacted", redact(aliased[text_col], "personal_data"))
        )
        return aliased.restore(result, "personal_data", "redacted")
