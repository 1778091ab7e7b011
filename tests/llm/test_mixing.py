"""Tests that source mixing meets its targets, is unbiased and is independent of partitioning."""

from collections import Counter

import pytest

from loanlens.llm.mixing import SourceMixer, cyclic_weights, fixed_weights
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def create_docs_with_sizes(spark, sizes_by_source):
    rows = [
        ("w " * n, "en", source)
        for source, sizes in sizes_by_source.items()
        for n in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = create_docs_with_sizes(
        spark, {None: [300] * 2, "é": [295], "b": [10], "a": [95], "Z": [0]}
    )
    rows = SourceMixer(cyclic_weights([1, 2, 3])).plan(docs).collect()
    targets = {"Z": 0, "a": 285, "b": 30, "é": 685 / 3, None: 685 * 2 / 3}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    copies = Counter(row.source for row in rows for _ in range(row.copies))
    assert copies == {"a": 3, "b": 3, "é": 1, None: 2}


def test_deep_sampling_tree_meets_targets_without_length_bias(spark, set_conf):
    docs = create_docs_with_sizes(spark, {"hot": [2, 40] * 1500, "cold": [7, 30] * 700})
    mixer = SourceMixer(fixed_weights({"hot": 1, "cold": 2}), fan_in=8)
    rows = collect_by_doc_id(mixer.plan(docs))
    for source in ("hot", "cold"):
        source_rows = [row for row in rows.values() if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20.01
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        for size in {row.size for row in source_rows}:
            copies = [row.copies for row in source_rows if row.size == size]
            assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.05)

    set_conf("spark.sql.shuffle.partitions", "3")
    assert collect_by_doc_id(mixer.plan(docs.repartition(5))) == rows


def test_mix_follows_plan_with_edge_cases_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None, "small") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id", None, "small"), *[(50, "twice here", None, "small")] * 2]
    rows += [(60, "long " * 300_000, None, None), (70, "unwanted", None, "other")]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    mixed_df = SourceMixer(fixed_weights({"small": 1, None: 1})).mix(docs)
    result = mixed_df.collect()
    assert Counter(row.doc_id for row in result) == {
        5: 3,
        6: 3,
        7: 3,
        None: 3,
        50: 6,
        60: 1,
    }
    assert mixed_df.columns == docs.columns and corpus.preserves_conflicting_columns(
        result
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    plan_df = (
        SourceMixer(cyclic_weights([1])).plan(documents(spark, rows)).orderBy("doc_id")
    )
    assert plan_df.collect() == [(row[0], "web", 0, 0, 0, 0.0) for row in rows]
