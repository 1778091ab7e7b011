"""Build a cleaned, mixed and tokenised training corpus from the `documents` table.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the
last preserve their input columns, including any extra ones. Handling of nulls, empty texts and
duplicate rows is defined by the underlying operators; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loanlens.llm.columns import AliasedFrame
from loanlens.llm.lines import drop_common_lines
from loanlens.llm.quality import QualityRules
from loanlens.llm.queries import MIXER, load_tokenizer, read_table, token_digests
from loanlens.llm.simhash import SimHashDedup
from loanlens.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers in their language and source."""
    return QualityRules().keep(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by at least five documents and recompute `n_chars`."""
    aliased = AliasedFrame(docs)
    id_col = aliased.name("doc_id")
    text_col = aliased.name("text")
    cleaned = drop_common_lines(aliased.rows, id_col=id_col, text_col=text_col)
    return aliased.restore(cleaned).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return SimHashDedup().keep(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return MIXER.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and add digests of the IDs and the decoded text."""
    tokenizer = load_tokenizer()
    encoded = tokenizer.encode(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select(
        "doc_id", *token_digests(tokenizer), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages, each written as Parquet below `spark.checkpoint.dir` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
