"""Test that row validation flags superseded duplicates in one shuffle and handles hot keys."""

from dataclasses import replace

from loanlens.marts import names
from loanlens.quality.screening import validate_rows
from loanlens.settings import DEFAULTS
from tests.building import payment, portfolio
from tests.comparing import assert_same_rows
from tests.measuring import measured


def test_payments_are_shuffled_once(spark):
    loan_book = portfolio(
        spark, raw_payments=[payment(f"P{i % 900}") for i in range(1000)]
    )
    with measured(spark) as metrics:
        rows = validate_rows(names.PAYMENTS, loan_book.payments, {}).collect()
    assert sorted(row.outcome for row in rows) == ["kept"] * 900 + ["superseded"] * 100
    assert metrics.rows_shuffled < 1100


def test_hot_key_handling_preserves_validation_outcomes(spark):
    statuses = [None, "pending", "settled", "settled", "pending"]
    payments = [payment("P1", payment_status=status) for status in statuses]
    payments += [payment("P2"), payment("P2", payment_status="void")]
    staged_df = portfolio(spark, raw_payments=payments).payments
    expected = [
        ("P1", status, "superseded")
        for status in (None, "pending", "pending", "settled")
    ]
    expected += [("P1", "settled", "kept")]
    expected += [("P2", "settled", "superseded"), ("P2", "void", "accepted_values")]
    for settings in (DEFAULTS, replace(DEFAULTS, hot_key_rows=4)):
        validated_df = validate_rows(names.PAYMENTS, staged_df, {}, settings)
        assert_same_rows(
            validated_df.select("payment_id", "payment_status", "outcome").collect(),
            expected,
        )
