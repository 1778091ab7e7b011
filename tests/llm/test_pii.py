"""Tests for PII detection: strict rules against reference regexes, and the model on unseen text.

All names, addresses and numbers in this file are synthetic test data.
"""

import re
from random import Random

import pytest

from loanlens.llm.pii import PiiModel
from loanlens.llm.pii_examples import generate_synthetic_examples
from tests.comparing import get_final_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_from_texts,
    generate_text,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_synthetic_examples(spark))


def found(spark, model, texts):
    return sorted(
        model.find(create_docs_from_texts(spark, texts)).collect(),
        key=lambda row: row.doc_id,
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    fragments = [
        *" .-+@_(😀\nx",
        "a@b.c",
        "1.2",
        "0000255",
        "256",
        "+1 555",
        "4111 1111",
        "1" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@x.y",
        "1.2.3.999.1.2.3",
        "9" * 30 + ".1.1.1",
        "4" + "1" * 15,
    ]
    rows = found(spark, model, texts)
    rule_spans = [
        [span[:3] for span in row.personal_data if span.certain] for row in rows
    ]
    assert rule_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(RULES)


def test_redaction_depends_on_format_and_context(spark, model):
    redactions = {
        "Reach me on (416) 555-0134 tonight.": "Reach me on [PHONE] tonight.",
        "Her phone is 4165550134": "Her phone is [PHONE]",
        "😀 jo.bloggs [at] example [dot] org wrote": "😀 [EMAIL] wrote",
        "zoë@example.org and ann@example.org": "[EMAIL] and [EMAIL]",
        "SSN: 219-09-9999.": "SSN: [NATIONAL_ID].",
        "client 2001:db8:85a3::7334 left": "client [IP] left",
        "+1 (629) 555-0187 4111111111111111 paid": "[PHONE] [CARD] paid",
        "4111111111111111@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "Your order number 4165550134 has shipped",
        "Invoice 219-09-9999 is due 2025-03-14 at 12:30:45",
        "It cost $219099999.50 under version 2.0.",
        "commit 8b7b4165550134add0a6 by root@localhost",
        "1234 5678 9012 3456 is no card",
        generate_text(1, 500),
    ]
    rows = found(spark, model, [*redactions, *non_pii_texts])
    assert [row.redacted for row in rows] == [*redactions.values(), *non_pii_texts]


def test_held_out_precision_and_recall(spark, model):
    rows = model.find(generate_synthetic_examples(spark, 2000, seed=1)).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    detected_spans = {
        (n, *s[:3]): s.certain for n, row in enumerate(rows) for s in row.personal_data
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }
    assert len(true_spans & set(detected_spans)) >= 0.97 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.95 * len(model_spans) > 300


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark, model):
    pathological_texts = [
        "a" * 200_000 + " @",
        "7" * 200_000,
        "1 " * 100_000,
        "@" + "a." * 100_000,
    ]
    repeated_emails = "é a@b.co, " * 20_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *pathological_texts]),
        *[(None, repeated_emails, None, None)] * 2,
    ]
    result = model.find(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    for row in result:
        assert row.redacted == (
            "é [EMAIL], " * 20_000 if row.doc_id is None else row.text
        )
        assert len(row.personal_data) == (20_000 if row.doc_id is None else 0)
    assert len(result) == len(rows) and corpus.preserves_conflicting_columns(result)


def test_handles_empty_input(spark, model):
    assert found(spark, model, []) == []
    with pytest.raises(ValueError, match="too few candidates"):
        PiiModel.fit(generate_synthetic_examples(spark, 0))


def test_detection_uses_no_udfs_or_shuffles(spark, model, small_dir):
    plan = get_final_plan(
        model.find(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|UDF|Exchange", plan)
