"""Tests for quality metrics against a brute-force reference, and for per-group thresholds."""

from collections import Counter
from random import Random

from loanlens.llm.quality import QualityRules
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)


def measures_by_brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def append_pipes_to_words(text):
    return text.replace(" ", "| ")


def test_metrics_and_fixed_rules_match_brute_force(spark):
    rng = Random(3)
    repeated_phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        generate_text(2, 20),
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na \n<#>\na",
    ]
    texts += [
        f"{repeated_phrase} {generate_text(3, filler_length)}\n{repeated_phrase}"
        for filler_length in (41, 42)
    ]
    texts += [
        " ".join(rng.choices(["a", "b", "ab"], [8, 3, 1], k=70)) for _ in range(30)
    ]
    texts += [f"{generate_text(4, 60_000)}\n" + "again " * 40_000]
    rows = collect_by_doc_id(QualityRules().judge(create_docs_from_texts(spark, texts)))
    for doc_id, expected in enumerate(map(measures_by_brute_force, texts)):
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id].kept and expected["base_failed"])


def test_outlier_thresholds_depend_on_language_and_source(spark):
    rows = [(n, generate_text(n, 60), "en", "books") for n in range(-100, 200)]
    rows += [
        (n, append_pipes_to_words(generate_text(n, 60)), "en", "tables")
        for n in range(200, 240)
    ]
    rows += [
        (n, append_pipes_to_words(generate_text(n, 60)), "xx", f"site {n % 8}")
        for n in range(240, 264)
    ]
    groups = [
        ("en", "books"),
        ("en", "tables"),
        ("en", None),
        ("xx", "new"),
        (None, None),
    ]
    rows += [
        (1000 + n, append_pipes_to_words(generate_text(0, 60)), *group)
        for n, group in enumerate(groups)
    ]
    repetitive_text = " ".join(
        word for word in words(generate_text(1, 10)) for _ in range(6)
    )
    outlier_texts = [
        generate_text(1, 60).upper(),
        repetitive_text,
        " ".join(word * 4 for word in words(generate_text(1, 60))),
    ]
    rows += [(2000 + n, text, "en", "books") for n, text in enumerate(outlier_texts)]

    result = collect_by_doc_id(QualityRules(min_group=20).judge(documents(spark, rows)))
    assert all(result[n].kept for n in range(-100, 264))
    assert [result[1000 + n].kept for n in range(5)] == [
        False,
        True,
        False,
        True,
        False,
    ]
    reasons = [result[n].outliers for n in (1000, 2000, 2001, 2002)]
    assert reasons == [["symbols"], ["capitals"], ["vocabulary"], ["word_length"]]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, 50)) for n in range(10, 40)),
    ]
    rows += [
        (10, generate_text(10, 50)),
        (11, "too short"),
        (None, generate_text(5, 50), None, None),
        (None, ""),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    filtered_df = QualityRules().keep(docs)
    result = filtered_df.collect()
    assert Counter(row.doc_id for row in result) == Counter([*range(10, 40), 10, None])
    assert filtered_df.columns == docs.columns and corpus.preserves_conflicting_columns(
        result
    )


def test_handles_empty_input(spark):
    assert QualityRules().judge(documents(spark, [])).collect() == []
