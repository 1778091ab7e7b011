"""Queries that run each corpus operator on a directory of Parquet tables with production settings.

These queries report digests instead of texts, spans or ids, so that two runs can be compared
cheaply. The operators themselves return the full results.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from loanlens.llm.bpe import BytePairTokenizer
from loanlens.llm.columns import coalesce_empty, words
from loanlens.llm.lines import drop_common_lines
from loanlens.llm.mixing import SourceMixer, cyclic_weights
from loanlens.llm.neighbours import NeighbourIndex
from loanlens.llm.pii import PiiModel
from loanlens.llm.pii_examples import generate_synthetic_examples
from loanlens.llm.quality import QualityRules
from loanlens.llm.secret_scan import scan_secrets
from loanlens.llm.simhash import SimHashDedup
from loanlens.llm.substrings import deduplicate_substrings
from loanlens.llm.toxicity import ToxicityModel

MIXER = SourceMixer(cyclic_weights([1, 2, 3]))
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return BytePairTokenizer.load(Path(tokenizer_dir, VOCABULARY_FILE))


def token_digests(tokenizer: BytePairTokenizer) -> list[Column]:
    """Return the token count and the digests of `token_ids` (as uint32) and the decoded text."""

    @arrow_udf("string")
    def ids_sha256(arrays: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in arrays)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return [
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        _sha256(tokenizer.decode("token_ids")).alias("decoded_sha256"),
    ]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce_empty(text), 256)


def _span_report(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of `base_spans`, plus all `spans` as kind:start:end."""

    def format_spans(span_array: Column) -> Column:
        items = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = _sha256(format_spans(base_spans)).alias("base_sha256")
    return [*map(count_spans, kinds), digest, format_spans(spans).alias("spans")]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's rule-based PII matches and list all rule and model spans."""
    detections = PiiModel.fit(generate_synthetic_examples(spark)).find(
        _read_texts(spark, data_dir)
    )
    spans = col("personal_data")
    rule_spans = F.filter(spans, lambda span: span["certain"])
    return detections.select(
        "doc_id", *_span_report(spans, rule_spans, ("email", "ip", "card", "phone"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing previously seen passages of 20 or more words."""
    digest = _sha256(array_join(words("text"), " ")).alias("kept_sha256")
    return deduplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2, 3."""
    plan = MIXER.plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after dropping long lines shared by at least five documents."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = SimHashDedup().groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of embeddings with ids divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    return tokenizer.encode(_read_texts(spark, data_dir)).select(
        "doc_id", *token_digests(tokenizer)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's plaintext secrets and list all spans, including encoded ones."""
    spans = col("secrets")
    plaintext_spans = F.filter(spans, lambda span: size(span["encodings"]) == 0)
    report = _span_report(spans, plaintext_spans, ("assign", "access", "hex"))
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id", *report, "fully_decoded"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result within its language and source."""
    results = QualityRules().judge(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    outliers = array_join("outliers", ",").alias("outliers")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", outliers)
