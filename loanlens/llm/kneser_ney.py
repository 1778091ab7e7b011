"""Interpolated Kneser-Ney bigram models, one for ordinary and one for toxic texts.

A bigram backs off to its second word's continuation count in the class, and then to counts shared
by both classes, so a rare expression is about equally likely under either model. The models are
materialized tables. They are broadcast if their measured size allows and otherwise joined to the
texts' bigrams; both paths give the same likelihoods.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    md5,
    shiftrightunsigned,
    unhex,
)
from xxhash import xxh32_intdigest

from loanlens.functions.columns import alias_columns
from loanlens.llm.batches import (
    add_text_columns,
    to_list_array,
    lengths_to_offsets,
    split_batches_by_text_size,
    encode_utf8,
)
from loanlens.llm.columns import AliasedFrame, coalesce_empty
from loanlens.llm.joins import join_lookup_table
from loanlens.operators.joins import lookup_join
from loanlens.storage.scratch import materialize

CLASSES = ("ordinary", "toxic")
# A bigram's document frequency must exceed this to count, so a few near-duplicates aren't memorized.
BIGRAM_DISCOUNT = 3
UNIGRAM_DISCOUNT = 0.75
# Even a toxic text is mostly ordinary. The toxic model gives its own counts this weight and the
# ordinary model the rest, so topics and languages incidental to a class do not bias the score.
TOXIC_PRIOR = 0.005

_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_SECOND_WORD_MASK = (1 << 32) - 1
# In-memory size per entry: eight bytes for the key plus four for each statistic.
_WORD_BYTES, _PAIR_BYTES = 32, 16


def _hash_bigrams(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text's bigrams from 32-bit word hashes, as previous << 32 | current.

    The first word is paired with an empty start token.
    """
    bigrams = []
    for text in encode_utf8(pc.utf8_lower(texts)):
        tokens = [b"", *text.translate(_SEPARATORS).split()]
        hashes = np.fromiter(map(xxh32_intdigest, tokens), np.int64)
        bigrams.append(hashes[:-1] << 32 | hashes[1:])
    return bigrams


def _unpack_bigram() -> tuple[Column, Column]:
    """Extract the first and second word hashes from the `pair` column."""
    return shiftrightunsigned("pair", 32), col("pair").bitwiseAND(_SECOND_WORD_MASK)


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bigram's per-class document frequency within each sub-batch."""
    for batch in split_batches_by_text_size(batches, "text"):
        doc_bigrams = [pd.unique(bigrams) for bigrams in _hash_bigrams(batch["text"])]
        is_toxic = np.repeat(
            batch["toxic"].to_pylist(), [len(bigrams) for bigrams in doc_bigrams]
        )
        codes, bigrams = pd.factorize(np.concatenate(doc_bigrams))
        counts = [
            np.bincount(codes[mask], minlength=len(bigrams))
            for mask in (~is_toxic, is_toxic)
        ]
        yield pa.record_batch([bigrams, *counts], names=["pair", *CLASSES])


def _word_counts(bigram_counts: DataFrame) -> DataFrame:
    """Aggregate bigram counts per word and class.

    `follows` is the word's continuation count, `leads` the total count of the bigrams that start
    with it, and `discounts` the total discount applied to those bigrams.
    """
    first, second = _unpack_bigram()
    continuation_aggs = {f"follows_{name}": count_if(col(name) > 0) for name in CLASSES}
    context_aggs = {f"leads_{name}": F.sum(name) for name in CLASSES}
    context_aggs |= {
        f"discounts_{name}": F.sum(least(name, lit(BIGRAM_DISCOUNT)))
        for name in CLASSES
    }
    continuation_counts = bigram_counts.groupBy(second.alias("word")).agg(
        *alias_columns(continuation_aggs)
    )
    context_counts = bigram_counts.groupBy(first.alias("word")).agg(
        *alias_columns(context_aggs)
    )
    return continuation_counts.join(context_counts, "word", "full").fillna(0)


def _smooth_word_counts(counts: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return per-class word statistics and their defaults for unseen words.

    The statistics are `chance` (the smoothed continuation probability), `leads` and `discounts`.
    """
    continuation_counts = [col(f"follows_{name}") for name in CLASSES]
    shared_count = greatest(
        sum((count > 0).cast("int") for count in continuation_counts), lit(1)
    )
    sum_cols = [
        shared_count,
        *continuation_counts,
        *(least(count, lit(UNIGRAM_DISCOUNT)) for count in continuation_counts),
    ]
    shared_total, *totals = (
        1 + (total or 0) for total in counts.agg(*map(F.sum, sum_cols)).first()
    )
    stats, unseen = {}, {}
    for name, count, total, discount_mass in zip(
        CLASSES, continuation_counts, totals, totals[len(CLASSES) :]
    ):
        backoff = unseen[f"chance_{name}"] = discount_mass / shared_total / total
        discounted_prob = greatest(count - UNIGRAM_DISCOUNT, lit(0)) / total
        stats[f"chance_{name}"] = discounted_prob + backoff * shared_count
        for column in (f"leads_{name}", f"discounts_{name}"):
            stats[column], unseen[column] = greatest(column, lit(1)), 1.0
    return (
        counts.select("word", *(c.cast("float").alias(n) for n, c in stats.items())),
        unseen,
    )


def bigram_probabilities(tables: dict, bigrams: np.ndarray) -> np.ndarray:
    """Return P(second word | first word) for each class and bigram."""
    first_idx = tables["words"].get_indexer(bigrams >> 32 & _SECOND_WORD_MASK)
    second_idx = tables["words"].get_indexer(bigrams & _SECOND_WORD_MASK)
    discounted_counts = tables["mass"][:, tables["pairs"].get_indexer(bigrams)]
    backoff_mass = tables["discounts"][:, first_idx] * tables["chance"][:, second_idx]
    return (discounted_counts + backoff_mass) / tables["leads"][:, first_idx]


def _log_likelihood_ratios(tables: dict, texts: pa.Array) -> list[pa.Array]:
    doc_bigrams = _hash_bigrams(texts)
    lengths = np.array([len(bigrams) for bigrams in doc_bigrams])
    p_ordinary, p_toxic = bigram_probabilities(tables, np.concatenate(doc_bigrams))
    log_ratios = np.log1p(TOXIC_PRIOR * (p_toxic.astype(float) / p_ordinary - 1))
    totals = np.bincount(
        np.repeat(np.arange(len(doc_bigrams)), lengths), log_ratios, len(doc_bigrams)
    )
    return [pa.array(totals / np.maximum(lengths, 1))]


def _count_bigrams_per_text(texts: pa.Array) -> list[pa.Array]:
    """Return each text's distinct bigrams and their counts."""
    doc_bigrams, counts = zip(
        *(np.unique(bigrams, return_counts=True) for bigrams in _hash_bigrams(texts))
    )
    offsets = lengths_to_offsets([len(bigrams) for bigrams in doc_bigrams])
    return [
        to_list_array(offsets, np.concatenate(column))
        for column in (doc_bigrams, counts)
    ]


@dataclass(frozen=True)
class ClassLanguageModels:
    """Bigram language models for the ordinary and toxic classes.

    `words` and `pairs` hold the word and bigram statistics, `unseen` the defaults for missing keys,
    and `tables` the broadcast lookup arrays, if the models are small enough.
    """

    words: DataFrame
    pairs: DataFrame
    unseen: dict[str, float]
    tables: Broadcast | None = None

    @classmethod
    def estimate(
        cls, texts: DataFrame, max_broadcast_bytes: int
    ) -> ClassLanguageModels:
        """Fit both models on the `text` column, using the `toxic` flag as the class label."""
        partial_counts = texts.mapInArrow(
            _count_bigrams, "pair long, ordinary long, toxic long"
        )
        counts = materialize(
            partial_counts.groupBy("pair").agg(
                *alias_columns({c: F.sum(c) for c in CLASSES})
            )
        )
        discounted_counts = {
            f"mass_{c}": greatest(col(c) - BIGRAM_DISCOUNT, lit(0)) for c in CLASSES
        }
        bigrams = counts.where(greatest(*CLASSES) > BIGRAM_DISCOUNT).select(
            "pair", *alias_columns(discounted_counts)
        )
        words, unseen = _smooth_word_counts(materialize(_word_counts(counts)))
        words, bigrams = (
            materialize(table, lasting=True) for table in (words, bigrams)
        )
        models = cls(words, bigrams, unseen | dict.fromkeys(discounted_counts, 0.0))
        if (
            _WORD_BYTES * words.count() + _PAIR_BYTES * bigrams.count()
            > max_broadcast_bytes
        ):
            return models
        return replace(
            models, tables=texts.sparkSession.sparkContext.broadcast(models._arrays())
        )

    def weigh(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add `log_ratio`: toxic minus ordinary log-likelihood per word, or 0 with no words."""
        if (tables := self.tables) is None:
            return self._weigh_by_joins(docs, text_col)
        return add_text_columns(
            docs,
            text_col,
            "log_ratio double",
            lambda t: _log_likelihood_ratios(tables.value, t),
        )

    def _arrays(self) -> dict:
        """Collect the models as arrays with one row per class; unseen keys use the last column."""
        words = self.words.toArrow()
        bigrams = self.pairs.toArrow()

        def stack_by_class(table: pa.Table, stat: str) -> np.ndarray:
            columns = [f"{stat}_{name}" for name in CLASSES]
            return np.array(
                [np.append(table[c], self.unseen[c]) for c in columns], np.float32
            )

        return {
            "words": pd.Index(words["word"].to_numpy()),
            "pairs": pd.Index(bigrams["pair"].to_numpy()),
            "mass": stack_by_class(bigrams, "mass"),
            **{
                stat: stack_by_class(words, stat)
                for stat in ("chance", "leads", "discounts")
            },
        }

    def _gains(self, bigrams: DataFrame) -> DataFrame:
        """Compute `gain`, the log-likelihood ratio, for each distinct `pair`."""
        joined = bigrams.join(self.pairs, "pair", "left")
        for word, stats in zip(_unpack_bigram(), (("leads", "discounts"), ("chance",))):
            lookup = self.words.select(
                "word", *(f"{stat}_{name}" for stat in stats for name in CLASSES)
            )
            joined = join_lookup_table(
                joined.withColumn("word", word), lookup, "word", spread_by="pair"
            )
        p_ordinary, p_toxic = (
            expr(f"(mass_{c} + discounts_{c} * chance_{c}) / leads_{c}")
            for c in CLASSES
        )
        log_ratio = log1p(TOXIC_PRIOR * (p_toxic / p_ordinary - 1))
        return joined.fillna(self.unseen).select("pair", log_ratio.alias("gain"))

    def _weigh_by_joins(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add `log_ratio` using joins, for models too large to broadcast.

        Duplicate texts share a join key, which does not affect their mean log-likelihood ratio.
        """
        aliased = AliasedFrame(docs)
        keyed = aliased.rows.withColumn(
            "key", unhex(md5(coalesce_empty(aliased[text_col])))
        )
        texts = keyed.select("key", aliased[text_col].alias("text"))
        bigram_counts = add_text_columns(
            texts,
            "text",
            "pair array<long>, times array<long>",
            _count_bigrams_per_text,
        )
        exploded = bigram_counts.select("key", inline(arrays_zip("pair", "times")))
        scored_bigrams = lookup_join(
            exploded, self._gains(exploded.select("pair").distinct()), ["pair"]
        )
        log_ratios = scored_bigrams.groupBy("key").agg(
            expr("sum(gain * times) / sum(times) AS log_ratio")
        )
        scored_docs = lookup_join(keyed, log_ratios, ["key"], "left").fillna(
            0.0, "log_ratio"
        )
        return aliased.restore(scored_docs, "log_ratio")
