"""Test settings, overrides and their effect on the output tables."""

from datetime import date
from decimal import Decimal

import pytest

from loanlens import Settings
from loanlens.marts.queries import rolling_lookback
from tests.building import borrower, payment, portfolio, statement, write_tables
from tests.comparing import column


def test_string_overrides_are_parsed():
    changes = {"as_of": "2024-06-30", "dpd_90_edge": "95", "recovery_rate": "0.2"}
    expected = Settings(
        as_of=date(2024, 6, 30), dpd_90_edge=95, recovery_rate=Decimal("0.2")
    )
    assert Settings().overridden(changes) == expected


@pytest.mark.parametrize(
    "changes",
    [
        {"edge": 1},
        {"dpd_60_edge": 20},
        {"as_of": "soon"},
        {"recovery_rate": "x"},
        {"lookback_days": 0},
    ],
)
def test_invalid_overrides_are_rejected(changes):
    with pytest.raises(ValueError):
        Settings().overridden(changes)


def test_month_offsets_cross_year_boundaries():
    settings = Settings(as_of=date(2024, 3, 15))
    assert settings.report_month == date(2024, 3, 1)
    assert settings.month_end(1) == date(2024, 2, 29)
    assert settings.month_start(3) == date(2023, 12, 1)


def test_policy_settings_propagate_to_reporting_table(spark):
    tables = {
        "raw_borrowers": [borrower(onboarded_at="2024-12-01")],
        "raw_monthly_balances": [statement(days_past_due="130")],
        "raw_payments": [payment(payment_status="returned")],
    }
    strict_settings = Settings(
        as_of=date(2025, 6, 30),
        charge_off_edge=120,
        lookback_days=365,
        recovery_rate=Decimal("0.4"),
        high_nsf_count=1,
    )
    baseline, strict = (
        portfolio(spark, s, **tables).reporting.first()
        for s in (Settings(), strict_settings)
    )
    assert (baseline.account_age_months, strict.account_age_months) == (23, 17)
    assert (baseline.is_thin_file, strict.is_thin_file) == (False, True)
    assert (
        baseline.estimated_loss_exposure_cad,
        strict.estimated_loss_exposure_cad,
    ) == (0, 60)
    assert (baseline.is_high_nsf_risk, strict.is_high_nsf_risk) == (False, True)


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, ["10-02", "12-30"]),
        ({"days": 0}, ["10-02", "12-30"]),
        ({"days": 1}, ["12-30"]),
        ({"date_column": "payment_month"}, ["12-30"]),
    ],
)
def test_rolling_lookback_respects_days_and_date_column(spark, tmp_path, options, kept):
    payments = [
        payment(day, payment_date=f"2025-{day}") for day in ("10-01", "10-02", "12-30")
    ]
    recent_df = rolling_lookback(
        spark, write_tables(tmp_path, raw_payments=payments), **options
    )
    assert column(recent_df, "payment_id") == kept
