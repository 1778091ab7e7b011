"""Tests for substring deduplication against a brute-force sliding-window search."""

from random import Random

import pytest

from loanlens.llm.substrings import deduplicate_substrings
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)


def deduplicate_brute_force(texts, window):
    seen = set()
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield [token for i, token in enumerate(tokens) if i not in removed_positions]


def generate_overlapping_texts(count, window):
    """Yield texts built from overlapping slices of one passage, then ten highly repetitive texts.

    The slices share blocks but often no complete window.
    """
    rng = Random(window)
    source_tokens = words(generate_text(0, 12 * window))
    for _ in range(count):
        starts = rng.sample(range(len(source_tokens)), 4)
        segments = [
            source_tokens[start : start + rng.randint(1, 2 * window)]
            for start in starts
        ]
        yield " ".join(token for segment in segments for token in segment)
    for _ in range(10):
        yield " ".join(rng.choices("aaaaaab", k=5 * window))


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(20, 1 << 20), (7, 400), (1, 1 << 20)]
)
def test_deduplication_matches_brute_force(spark, window, shard_bytes):
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(60, window)]
    rows = collect_by_doc_id(
        deduplicate_substrings(
            create_docs_from_texts(spark, texts), window=window, shard_bytes=shard_bytes
        )
    )
    for doc_id, expected_tokens in enumerate(deduplicate_brute_force(texts, window)):
        row = rows[doc_id]
        assert words(row.text) == expected_tokens
        assert (
            row.n_words
            == len(words(texts[doc_id]))
            == len(expected_tokens) + row.n_removed
        )
        assert sum(end - start for start, end in row.repeats) == row.n_removed


def test_removes_maximal_repeats_at_any_offset_and_preserves_remaining_whitespace(
    spark,
):
    passages = [
        generate_text(seed, length) for seed, length in enumerate([20] * 10 + [19, 57])
    ]
    originals = [
        f"{generate_text(100 + n, n)} {passage} end{n}"
        for n, passage in enumerate(passages)
    ]
    duplicates = [
        f"Über{n}\n\n{passage}\t after{n}\n" for n, passage in enumerate(passages)
    ]
    rows = collect_by_doc_id(
        deduplicate_substrings(create_docs_from_texts(spark, originals + duplicates))
    )
    assert [rows[n].text for n in range(12)] == originals
    assert [rows[12 + n].repeats for n in range(12)] == [[(1, 21)]] * 10 + [
        [],
        [(1, 58)],
    ]
    assert rows[23].text == "Über11\n\nafter11\n"


def test_handles_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    text = generate_text(1, 30)
    rows = [
        (-5, text),
        (-5, text),
        (None, text, None, None),
        (3, None),
        (4, "la " * 400_000),
    ]
    result = deduplicate_substrings(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (-5, text, 0),
        (-5, "", 30),
        (None, text, 0),
        (3, None, 0),
        (4, "la ", 399_999),
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in result], expected
    )
    assert corpus.preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_final_plan_has_single_file_scan(spark, small_dir):
    plan = get_final_plan(
        deduplicate_substrings(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
