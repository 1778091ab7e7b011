"""Quality rules whose thresholds follow each language and source.

Every text is measured once. The measures go into quantile sketches per language and source, the
quartiles of those give each group its own fences, and a join holds each document to them. Only
built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loanlens.functions.columns import alias_columns, translate_code
from loanlens.llm import quantiles
from loanlens.llm.columns import (
    WORD_PATTERN,
    AliasedFrame,
    let,
    coalesce_empty,
    row_key,
    words,
)
from loanlens.llm.joins import join_lookup_table
from loanlens.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A ratio of two measures, and the sides on which an outlier is suspect.

    `least_spread` stands in for the interquartile range of a group that hardly varies, so that one
    stray symbol does not condemn a text in a source that has none.
    """

    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = False


SIGNALS = {
    "word_length": Signal(
        "word_chars", "n_words", 0.75, low_is_bad=True, high_is_bad=True
    ),
    "symbols": Signal("n_symbols", "n_words", 0.03, high_is_bad=True),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.125, high_is_bad=True),
    "vocabulary": Signal("n_varied_words", "n_words", 0.1, low_is_bad=True),
    "capitals": Signal("n_capitals", "word_chars", 0.08, high_is_bad=True),
}

_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_varied_words",
    "n_capitals",
)
_QUARTILES = {"lower": 0.25, "upper": 0.75}
_SEGMENT_WORDS = 50


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending positions cover together."""
    gains = transform(
        starts, lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1))
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """The positions of those windows, sorted by content, that equal a neighbour."""

    def has_twin(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            [get(ordered, i + step)["window"] for step in (-1, 1)]
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _count_repeated_words(tokens: Column) -> Column:
    """The words in windows that occur twice. Distinct hashes spare most texts the exact sort."""
    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    exact = let(
        let(sort_array(transform(starts, entry)), _find_repeated_window_starts),
        _count_covered_words,
    )
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(tokens) - REPEAT_WINDOW, 0)
        .otherwise(exact)
    )


def _count_segment_distinct_words(tokens: Column) -> Column:
    """The distinct words of each short segment, added up; their share is the same at any length."""

    def add_segment(total: Column, start: Column) -> Column:
        return total + size(array_distinct(F.slice(tokens, start + 1, _SEGMENT_WORDS)))

    starts = sequence(lit(0), size(tokens), lit(_SEGMENT_WORDS))
    return aggregate(starts, lit(0), add_segment)


def _compute_metrics(text: Column) -> Column:
    """An array of one struct that holds all `_MEASURES` of a text."""

    def measure(parts: Column) -> Column:
        tokens, lines = parts["tokens"], parts["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(tokens, _count_repeated_words),
            "n_lines": size(lines),
            "n_varied_words": _count_segment_distinct_words(tokens),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in _METRICS))

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(words(text).alias("tokens"), worded_lines.alias("lines"))
    return transform(array(parts), measure)


def _signal_values() -> Column:
    """A map from each signal to its value, which is null for a text without words."""
    ratios = [
        try_divide(signal.numerator, signal.denominator) for signal in SIGNALS.values()
    ]
    return map_from_arrays(lit(list(SIGNALS)), array(*ratios))


def _compute_iqr_fences(measured: DataFrame, reach: float, min_group: int) -> DataFrame:
    """Each group's lowest and highest acceptable value of every signal."""
    values = measured.select(
        "group", explode(_signal_values()).alias("signal", "value")
    )
    sketches = materialize(
        quantiles.build_sketches(values, ["group", "signal"], "value")
    )
    sketches = sketches.withColumn("language", struct("group.lang"))

    def quartiles(name: str, keys: list[str], least_count: int) -> DataFrame:
        found = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, _QUARTILES
        )
        trusted = when(col("count") >= least_count, struct(*_QUARTILES))
        return found.select(*keys, trusted.alias(name))

    def setting(field: str) -> Column:
        return translate_code(
            "signal", {n: getattr(s, field) for n, s in SIGNALS.items()}, None
        )

    chosen = coalesce("of_group", "of_language", "of_corpus")
    margin = reach * greatest(
        chosen["upper"] - chosen["lower"], setting("least_spread")
    )
    fence = {
        "low": when(setting("low_is_bad"), chosen["lower"] - margin),
        "high": when(setting("high_is_bad"), chosen["upper"] + margin),
    }
    return (
        quartiles("of_group", ["group", "language", "signal"], min_group)
        .join(
            quartiles("of_language", ["language", "signal"], min_group),
            ["language", "signal"],
        )
        .join(quartiles("of_corpus", ["signal"], 1), "signal")
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("signal", *alias_columns(fence)))).alias(
                "fences"
            )
        )
    )


def _outlier_signals(values: Column) -> Column:
    """The names of the signals whose values lie outside the row's `fences`."""

    def breaks(fence: Column) -> Column:
        value = values[fence["signal"]]
        return (value < fence["low"]) | (value > fence["high"])

    return coalesce(F.filter("fences", breaks)["signal"], array())


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that are too short or repetitive, or that are outliers among their peers.

    A fence stands `reach` interquartile ranges beyond the quartile, so a group without outliers
    loses nothing. A language and source with fewer than `min_group` texts takes the merged sketch
    of its language, and a language that small takes that of the corpus.

    A null text has no words and fails, like an empty one; texts of any length are measured whole.
    A null language or source is a group of its own, and a null id is an id like any other. Repeated
    rows are each counted and get the same verdict. A value exactly on a fence passes. An empty
    table gives an empty result.
    """

    reach: float = 4.0
    min_group: int = 100
    id_col: str = "doc_id"
    text_col: str = "text"
    lang_col: str = "lang"
    source_col: str = "source"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Per row its id, measures, `base_failed`, `kept` and the signals that are `outliers`."""
        doc_id = col("key.id").alias(self.id_col)
        verdicts = self._verdicts(AliasedFrame(docs))
        return verdicts.select(doc_id, *_METRICS, "base_failed", "kept", "outliers")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that pass, with all their columns unchanged, whatever these are called."""
        given = AliasedFrame(docs)
        rejected = (
            self._verdicts(given).filter(~col("kept")).select("key", "group").distinct()
        )
        return given.restore(
            self._keyed(given).join(rejected, ["key", "group"], "left_anti")
        )

    def _keyed(self, given: AliasedFrame) -> DataFrame:
        group = struct(
            given[self.lang_col].alias("lang"), given[self.source_col].alias("source")
        )
        key = row_key(given[self.id_col], given[self.text_col])
        return given.rows.withColumns({"key": key, "group": group})

    def _verdicts(self, given: AliasedFrame) -> DataFrame:
        measures = inline_outer(_compute_metrics(coalesce_empty(given[self.text_col])))
        measured = materialize(self._keyed(given).select("key", "group", measures))
        fences = materialize(_compute_iqr_fences(measured, self.reach, self.min_group))
        repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
        return (
            join_lookup_table(measured, fences, "group", spread_by="key")
            .withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)
            .withColumn("outliers", let(_signal_values(), _outlier_signals))
            .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        )
