"""Tests for line deduplication against hand-computed results."""

from loanlens.llm.lines import drop_common_lines
from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_docs_from_texts,
)

FOOTER = "Émis sous la licence que tout le monde a"


def test_common_line_is_kept_only_in_last_document_containing_it(spark):
    padded_upper_footer = f" \t{FOOTER.upper()}\r"
    texts = [
        f"a\n{FOOTER}\nb",
        padded_upper_footer,
        f"{FOOTER}\n{FOOTER}\n",
        f"\n{FOOTER}",
    ]
    texts += [
        f"{FOOTER}\n{padded_upper_footer}",
        FOOTER.lower(),
        FOOTER + "\N{NO-BREAK SPACE}",
    ]
    rows = (
        drop_common_lines(create_docs_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert len(FOOTER) == 40
    assert [row.text for row in rows] == ["a\nb", "", "", "", *texts[4:]]
    assert [row.n_lines for row in rows] == [3, 1, 3, 2, 2, 1, 1]
    assert [row.n_dropped for row in rows] == [1, 1, 2, 1, 0, 0, 0]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, FOOTER[1:]) for doc_id in range(9)]
    rows += [(doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (10, 11, 12, 13, 13, 13)]
    cleaned_df = drop_common_lines(documents(spark, rows))
    assert_same_rows(cleaned_df.select("doc_id", "text").collect(), rows)


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join([FOOTER, "own"] * 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, FOOTER, None, None),
        (21, FOOTER),
    ]
    rows += [(21, FOOTER), (21, f"x\n{FOOTER}"), (22, FOOTER), (23, FOOTER)]
    result = drop_common_lines(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "\n".join(["own"] * 50_000)),
        (None, ""),
        (21, ""),
    ]
    expected += [(21, ""), (21, "x"), (22, ""), (23, FOOTER)]
    assert_same_rows([row[:2] for row in result], expected)
    assert {row.n_lines for row in result if row.doc_id in (0, 1)} == {1}
    assert corpus.preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert collect_by_doc_id(drop_common_lines(documents(spark, []))) == {}
