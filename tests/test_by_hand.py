"""Tests for risk analyses and reconciliations against hand-computed results on small portfolios."""

from datetime import date

import pytest

from loanlens import catalog
from loanlens.quality import reconciliation
from loanlens.risk import delinquency, roll_rates
from tests.building import (
    account,
    borrower,
    borrower_extract,
    payment,
    portfolio,
    statement,
    write_tables,
)
from tests.comparing import assert_same_rows

CREDIT_LINE = "CREDIT_LINE"
Q1 = date(2024, 1, 1)
JUN = date(2024, 6, 1)
JUL = date(2024, 7, 1)
OCT = date(2025, 10, 1)
NOV = date(2025, 11, 1)
DEC = date(2025, 12, 1)
TYPES = {
    "text": "string",
    "count": "bigint",
    "amount": "decimal(12,2)",
    "total": "decimal(22,2)",
}


def make_statement(account_id, month, balance, days_past_due, paid=25):
    fields = {
        "statement_balance_cad": balance,
        "days_past_due": days_past_due,
        "amount_paid_cad": paid,
    }
    return statement(
        month, account_id, **{name: str(value) for name, value in fields.items()}
    )


def make_payment(payment_id, payment_date, amount, status, holder="A1"):
    fields = {
        "payment_date": payment_date,
        "payment_amount_cad": str(amount),
        "payment_status": status,
    }
    return payment(payment_id, account_id=holder, **fields)


PORTFOLIO_TABLES = {
    "raw_borrowers": [
        borrower("B1"),
        borrower(
            "B2",
            province_code="QC",
            onboarded_at="2024-01-01",
            credit_score_band="poor",
        ),
    ],
    "raw_accounts": [
        account(f"A{n}", borrower_id="B1" if n < 3 else "B2") for n in (1, 2, 3, 4)
    ],
    "raw_monthly_balances": [
        make_statement("A1", "2025-10", 100, 0),
        make_statement("A1", "2025-11", 200, 20, paid=0),
        make_statement("A1", "2025-12", 300, 0, paid=40),
        make_statement("A2", "2025-10", 400, 20),
        make_statement("A2", "2025-11", 500, 200),
        make_statement("A2", "2025-12", 600, 230),
        make_statement("A3", "2024-06", 1000, 200),
        make_statement("A3", "2025-11", 100, 0),
        make_statement("A3", "2025-12", 100, 20),
        make_statement("A4", "2025-11", 300, 0),
        make_statement("A4", "2025-12", 100, 0),
    ],
    "raw_payments": [
        make_payment("P0", "2025-11-20", 29, "settled"),
        make_payment("P1", "2025-10-05", 25, "returned"),
        make_payment("P2", "2025-11-05", 30, "returned"),
        make_payment("P3", "2025-11-20", 40, "settled"),
        make_payment("P4", "2025-11-20", 30, "settled"),
        make_payment("P5", "2024-09-01", 100, "settled", holder="A3"),
    ],
    "raw_borrower_extracts": [
        borrower_extract("2024-03-31", "B1"),
        borrower_extract("2024-03-31", "B2", credit_score_band="fair"),
        borrower_extract("2025-11-30", "B1"),
        borrower_extract("2025-11-30", "B2", credit_score_band="poor"),
    ],
}

# Query name -> (filter predicate, expected column types, expected rows).
EXPECTED = {
    "dpd_threshold_impact": (
        "snapshot_month_key = 202512",
        "int text text count count total",
        [
            (202512, "current", "current", 2, 2, 400),
            (202512, "dpd_1_30", "dpd_31_60", 1, 1, 100),
            (202512, "charge_off", "charge_off", 1, 1, 600),
        ],
    ),
    "roll_rate_matrix": (
        "true",
        "date text text text count total double double",
        [
            (NOV, CREDIT_LINE, "current", "dpd_1_30", 1, 100, 1.0, 1.0),
            (NOV, CREDIT_LINE, "dpd_1_30", "charge_off", 1, 400, 1.0, 1.0),
            (DEC, CREDIT_LINE, "current", "current", 1, 300, 0.5, 0.75),
            (DEC, CREDIT_LINE, "current", "dpd_1_30", 1, 100, 0.5, 0.25),
            (DEC, CREDIT_LINE, "dpd_1_30", "current", 1, 200, 1.0, 1.0),
            (DEC, CREDIT_LINE, "charge_off", "charge_off", 1, 500, 1.0, 1.0),
        ],
    ),
    "delinquency_forecast": (
        "months_ahead = 1 AND expected_accounts > 0",
        "text int text double",
        [
            (CREDIT_LINE, 1, "current", 7 / 6),
            (CREDIT_LINE, 1, "dpd_1_30", 4 / 3),
            (CREDIT_LINE, 1, "charge_off", 1.5),
        ],
    ),
    "roll_to_loss_provision": (
        "dpd_bucket IN ('dpd_1_30', 'dpd_31_60')",
        "text text double total double",
        [
            (CREDIT_LINE, "dpd_1_30", 0.5, 100, 42.5),
            (CREDIT_LINE, "dpd_31_60", 0.0, 0, 0.0),
        ],
    ),
    "vintage_cumulative_charge_off": (
        "true",
        "date int count count total double",
        [
            (Q1, mob, 4, *((0, 0, 0.0) if mob < 5 else (1, 850, 0.25)))
            for mob in range(22)
        ],
    ),
    "charge_off_survival": (
        "true",
        "text int count count count double double",
        [
            (CREDIT_LINE, 5, 4, 1, 0, 0.25, 0.75),
            (CREDIT_LINE, 22, 3, 1, 0, 1 / 3, 0.5),
            (CREDIT_LINE, 23, 2, 0, 2, 0.0, 0.5),
        ],
    ),
    "early_default_by_origination_band": (
        "true",
        "date text boolean count count double",
        [(Q1, "good", False, 2, 0, 0.0), (Q1, "fair", True, 2, 1, 0.5)],
    ),
    "impairment_staging": (
        "snapshot_month_key = 202511",
        "int text int count total total double double",
        [
            (202511, CREDIT_LINE, 1, 2, 400, 0, 4 / 11, 0.0),
            (202511, CREDIT_LINE, 2, 1, 200, 0, 2 / 11, 0.0),
            (202511, CREDIT_LINE, 3, 1, 500, 425, 5 / 11, 0.85),
        ],
    ),
    "loss_exposure_rollforward": (
        "opening_cad + closing_cad > 0",
        "date total total total total total total",
        [
            (JUN, 0, 850, 0, 0, 0, 850),
            (JUL, 850, 0, 0, 0, 850, 0),
            (NOV, 0, 425, 0, 0, 0, 425),
            (DEC, 425, 0, 85, 0, 0, 510),
        ],
    ),
    "charge_off_recovery_rate": (
        "true",
        "date text count total total double boolean",
        [(date(2024, 4, 1), CREDIT_LINE, 1, 1000, 100, 0.1, True)],
    ),
    "borrower_exposure": (
        "statement_month = '2025-12-01'",
        "text date count total total double int total",
        [
            ("B1", DEC, 2, 900, 2000, 0.45, 230, 300),
            ("B2", DEC, 2, 200, 2000, 0.1, 20, 0),
        ],
    ),
    "exposure_concentration": (
        "statement_month = '2025-12-01'",
        "date count total total double double double double",
        [(DEC, 2, 1100, 200, 9 / 11, 9 / 11, 85 / 121, 7 / 22)],
    ),
    "top_exposures_by_province": (
        "true",
        "date text int text text amount int double",
        [
            (JUN, "QC", 1, "A3", "B2", 1000, 200, 1.0),
            (NOV, "ON", 1, "A2", "B1", 500, 200, 1.0),
            (DEC, "ON", 1, "A2", "B1", 600, 230, 1.0),
        ],
    ),
    "portfolio_cube": (
        "snapshot_month_key = 202512 AND rollup_level IN (5, 7)",
        "int int text text text count count count total total",
        [
            (202512, 5, None, "ON", None, 2, 1, 1, 900, 510),
            (202512, 5, None, "QC", None, 2, 1, 0, 200, 0),
            (202512, 7, None, None, None, 4, 2, 1, 1100, 510),
        ],
    ),
    "delinquency_episodes": (
        "true",
        "text date date int int int int text",
        [
            ("A1", NOV, NOV, 1, 1, 20, None, "cured"),
            ("A2", OCT, DEC, 1, 3, 230, None, "charged_off"),
            ("A3", JUN, JUN, 1, 1, 200, None, "charged_off"),
            ("A3", DEC, DEC, 2, 1, 20, 18, "open"),
        ],
    ),
    "arrears_carry_forward": (
        "account_id = 'A1'",
        "text date amount amount amount int",
        [
            ("A1", OCT, 0, 25, 0, 0),
            ("A1", NOV, 0, 25, 25, 1),
            ("A1", DEC, 25, 50, 10, 2),
        ],
    ),
    "nsf_trailing_calendar": (
        "payments_3m > 0",
        "text date count count count total boolean",
        [
            ("A1", OCT, 1, 1, 1, 0, False),
            *(("A1", m, 5, 2, 2, 99, True) for m in (NOV, DEC)),
        ],
    ),
    "nsf_repeat_alerts": (
        "true",
        "text date count count total date",
        [("A1", date(2025, 11, 5), 1, 2, 55, date(2025, 10, 5))],
    ),
    "returned_payment_recovery": (
        "true",
        "text text date amount text amount int",
        [
            ("P1", "A1", date(2025, 10, 5), 25, None, None, None),
            ("P2", "A1", date(2025, 11, 5), 30, "P3", 40, 15),
        ],
    ),
    "credit_reporting_point_in_time": (
        "account_id = 'A3'",
        "text text date text date text boolean text",
        [
            ("A3", "B2", JUN, "high", date(2024, 3, 31), "fair", True, "medium_high"),
            ("A3", "B2", NOV, "high", date(2025, 11, 30), "poor", True, "high"),
            ("A3", "B2", DEC, "high", date(2025, 11, 30), "poor", True, "high"),
        ],
    ),
    "score_band_migration": (
        "true",
        "date text text text count double",
        [
            (date(2025, 11, 30), "stayed", "good", "good", 1, 1.0),
            (date(2025, 11, 30), "stayed", "fair", "poor", 1, 1.0),
        ],
    ),
}


def check(df, expected_types, expected_rows):
    assert [dtype for _, dtype in df.dtypes] == [
        TYPES.get(name, name) for name in expected_types.split()
    ]
    assert_same_rows(df.collect(), expected_rows)


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("book"), **PORTFOLIO_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_risk_analyses(spark, book_dir, name):
    predicate, expected_types, expected_rows = EXPECTED[name]
    check(
        catalog.queries()[name](spark, book_dir).filter(predicate).drop("snapshot_id"),
        expected_types,
        expected_rows,
    )


def test_stress_scenario_multiplies_deterioration_odds(spark):
    loan_portfolio = portfolio(spark, **PORTFOLIO_TABLES)
    stressed_df = roll_rates.stress_test(
        loan_portfolio.latest_statements,
        loan_portfolio.account_master,
        scenarios={"calm": 1, "storm": 3},
        months=2,
    )
    baseline = (100 + 400 * 2 / 3) / 2
    adverse = (100 + 400 * 6 / 7) * 3 / 4
    expected = [
        (CREDIT_LINE, "calm", 1.0, 500.0, baseline, 0.85 * baseline),
        (CREDIT_LINE, "storm", 3.0, 500.0, adverse, 0.85 * adverse),
    ]
    check(stressed_df, "text text double double double double", expected)


def test_cure_curves_censor_episodes_with_unknown_next_month(spark):
    dpd_histories = [
        [9, 0],
        [9, 0],
        [9],
        [9],
        [9, "n/a"],
        [9, 40, 0],
        [9, 200, 230],
        [9, 40],
    ]
    dpd_histories += [[9, 40, 70, 0, 9]]
    statements = [
        make_statement(f"A{index}", f"2025-{month:02d}", 100, days_past_due)
        for index, history in enumerate(dpd_histories)
        for month, days_past_due in enumerate(history, start=1)
    ]
    loan_portfolio = portfolio(spark, raw_monthly_balances=statements)
    episodes_df = delinquency.find_episodes(loan_portfolio.latest_statements)
    expected = [
        (False, 1, 9, 6, 2, 0, 1 / 3, 0.0),
        (False, 2, 4, 2, 1, 1, 7 / 12, 1 / 6),
        (False, 3, 1, 1, 1, 0, 5 / 6, 1 / 6),
        (True, 1, 1, 0, 0, 0, 0.0, 0.0),
    ]
    expected_types = "boolean int count count count count double double"
    check(delinquency.cure_curves(episodes_df), expected_types, expected)


def test_tie_out_reconciles_dropped_and_duplicated_statements(spark):
    loan_portfolio = portfolio(
        spark,
        raw_borrowers=[borrower("B1"), borrower("B2"), borrower("B2")],
        raw_accounts=[account(f"A{n}", borrower_id=f"B{n}") for n in (1, 2, 2, 3)],
        raw_monthly_balances=[
            make_statement(f"A{n}", "2025-01", 10 ** (n - 1), 0) for n in (1, 2, 3, 4)
        ],
    )
    tie_out_df = reconciliation.reporting_tie_out(
        loan_portfolio.statements, loan_portfolio.accounts, loan_portfolio.borrowers
    )
    check(
        tie_out_df,
        "int" + " count total" * 5,
        [(202501, 4, 1111, 1, 1000, 1, 100, 3, 30, 5, 41)],
    )


def test_detects_each_status_conflict_type(spark):
    cases = [
        ("delinquent_90", 100, 181, "charge_off_not_booked"),
        ("current", 100, 31, "arrears_not_shown"),
        ("delinquent_30", 100, 0, "cure_not_shown"),
        ("charged_off", 100, 0, "charged_off_but_current"),
        ("closed", 0.01, 0, "closed_with_balance"),
        *[("current", 100, 30, None), ("delinquent_30", 100, 180, None)],
        *[("charged_off", 100, 181, None), ("closed", 0, 0, None)],
    ]
    statements = [
        make_statement(str(n), "2025-12", *case[1:3]) for n, case in enumerate(cases)
    ]
    statements += [
        make_statement("5", month, 100, 200) for month in ("2025-11", "2026-01")
    ]
    accounts = [account(str(n), account_status=case[0]) for n, case in enumerate(cases)]
    loan_portfolio = portfolio(
        spark, raw_accounts=accounts, raw_monthly_balances=statements
    )
    conflicts_df = reconciliation.find_status_conflicts(
        loan_portfolio.latest_statements, loan_portfolio.account_master
    )
    expected = [
        (str(n), case[0], DEC, case[2], case[3]) for n, case in enumerate(cases[:5])
    ]
    check(
        conflicts_df.drop("statement_balance_cad", "dpd_bucket"),
        "text text date int text",
        expected,
    )


def test_duplicate_payments_require_settled_status_and_distinct_ids(spark):
    payments = [
        make_payment(payment_id, "2025-10-01", 40, "settled")
        for payment_id in ("P1", "P2", "P3", "P3")
    ]
    payments += [make_payment("P4", "2025-10-01", 40, "returned")]
    payments += [make_payment("P5", "2025-10-02", 40, "settled")]
    payments += [make_payment("P6", "2025-10-01", 41, "settled")] * 2
    duplicates_df = reconciliation.find_duplicate_payments(
        portfolio(spark, raw_payments=payments).latest_payments
    )
    expected_types = "text date text amount count text text total"
    check(duplicates_df, expected_types, [("A1", OCT, "eft", 40, 3, "P1", "P3", 80)])
