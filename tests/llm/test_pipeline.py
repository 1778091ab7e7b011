"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from loanlens.llm.queries import load_tokenizer
from loanlens.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sha256

FOOTER = "this line stands at the foot of many different pages"


def test_each_stage_produces_expected_output(spark):
    valid_texts = {n: generate_text(n, 80) for n in range(10, 50)}
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "ab"[n % 4 == 0])
        for n, text in valid_texts.items()
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[0],
        (60, valid_texts[11].replace(" ", "  "), None, "a"),
    ]
    rows += [
        (61, valid_texts[12].replace(" ", "## "), "en", "a"),
        (None, generate_text(1, 30_000), "en", None),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(spark, stage_outputs[-1] if stage_outputs else docs, "unused")
            )
        )
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    filtered, trimmed, deduplicated, mixed, encoded = (
        df.collect() for df in stage_outputs
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*valid_texts, 10, 60, None]
    )
    assert [row.doc_id for row in trimmed if FOOTER in row.text] == [49]
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert Counter(row.doc_id for row in deduplicated) == Counter([*valid_texts, None])
    assert Counter(row.doc_id for row in mixed) == Counter([*valid_texts] * 3 + [None])
    assert corpus.preserves_conflicting_columns(mixed)
    decoded_texts = (
        load_tokenizer()
        .decode_array(pa.array([row.token_ids for row in encoded]))
        .to_pylist()
    )
    assert Counter(decoded_texts) == Counter(row.text for row in mixed)
    assert [row.decoded_sha256 for row in encoded] == list(map(sha256, decoded_texts))


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[:2] == ["doc_id", "n_tokens"] and result_df.isEmpty()
