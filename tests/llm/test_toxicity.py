"""Tests that the toxicity models are valid probability distributions and classify unseen texts."""

import math
from random import Random

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from loanlens.llm.kneser_ney import bigram_probabilities
from loanlens.llm.toxicity import ToxicityModel
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)

# Made-up placeholders for abusive words.
INSULTS = ["grumpkin", "Snarfle", "blighted", "wazzock!"]
VOCABULARY = words(generate_text(0, 400))


def comment(number):
    rng = Random(number)
    tokens = rng.choices(VOCABULARY, k=60) + rng.choices(
        INSULTS, k=3 * (number % 5 == 0)
    )
    rng.shuffle(tokens)
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    doc_rows = [(n, comment(n)) for n in (*range(600), 0)] + [
        (None, "x"),
        (700, None),
        (701, ""),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(702)] + [
        (0, 0),
        (None, 1),
        (1, None),
    ]
    return corpus.with_conflicting_columns(documents(spark, doc_rows)), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_classifies_unseen_texts(spark, model):
    rows = model.score(
        documents(spark, [(n, comment(n)) for n in range(1000, 1300)])
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in rows)


@pytest.mark.parametrize("context", ["", VOCABULARY[0], "grumpkin", "never-seen"])
def test_bigram_probabilities_sum_to_one_for_any_context(model, context):
    tables = model.models.tables.value
    bigram_keys = (
        np.int64(xxh32_intdigest(context.encode())) << 32 | tables["words"].to_numpy()
    )
    probabilities = bigram_probabilities(tables, bigram_keys)
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_score_handles_edge_cases_long_texts_and_conflicting_columns(spark, model):
    toxic_text = comment(1000)
    toxic_suffix_text = f"{comment(1001)} " * 2000 + f"{toxic_text} " * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        toxic_text,
        toxic_text,
        f"{toxic_text} " * 5000,
        toxic_suffix_text,
    ]
    rows = collect_by_doc_id(
        model.score(
            corpus.with_conflicting_columns(create_docs_from_texts(spark, texts))
        )
    )
    assert all(rows[n].log_ratio == 0 and 0 < rows[n].score < 0.3 for n in range(5))
    assert rows[8].score == rows[9].score and rows[11].score >= 0.3
    assert rows[10].log_ratio == pytest.approx(rows[8].log_ratio, rel=0.05)
    assert corpus.preserves_conflicting_columns(rows.values())


def test_max_class_bytes_limits_vocabulary_size(training, model):
    small_model = ToxicityModel.fit(*training, max_class_bytes=1000)
    assert (
        0 < small_model.models.words.count() < 2 * 1000 / 7 < model.models.words.count()
    )


def test_join_fallback_matches_broadcast_scores(spark, training, model):
    join_model = ToxicityModel.fit(
        *training, max_class_bytes=math.inf, max_broadcast_bytes=0
    )
    assert join_model.models.tables is None
    texts = [
        *EDGE_CASE_TEXTS,
        *map(comment, [*range(1000, 1040), 1000]),
        "new grumpkin " * 9000,
    ]
    docs = corpus.with_conflicting_columns(create_docs_from_texts(spark, texts))
    actual = collect_by_doc_id(join_model.score(docs))
    expected = collect_by_doc_id(model.score(docs))
    assert actual.keys() == expected.keys() and corpus.preserves_conflicting_columns(
        actual.values()
    )
    for doc_id, row in actual.items():
        assert row.log_ratio == pytest.approx(
            expected[doc_id].log_ratio, rel=1e-5, abs=1e-8
        )
        assert row.score == pytest.approx(expected[doc_id].score, abs=1e-3)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_model_fit_without_labels_scores_texts_as_non_toxic(spark, texts):
    docs = create_docs_from_texts(spark, texts)
    rows = ToxicityModel.fit(docs, labels(spark, [])).score(docs).collect()
    assert [row.score < 0.3 for row in rows] == [True] * len(texts)
