"""Test that data quality failure counts match the failing rows each check returns."""

from loanlens import Portfolio
from loanlens.marts import names
from loanlens.quality import checks
from loanlens.quality.suite import get_standard_checks, find_violations
from tests.building import account, borrower, portfolio


def test_failure_count_matches_failing_rows_for_each_check_type(spark, awkward_dir):
    get_table = Portfolio.open(spark, awkward_dir).table
    suite = [
        checks.Unique(names.ACCOUNTS, "closed_at"),
        checks.NotNull(names.ACCOUNTS, "opened_at"),
        checks.AcceptedValues(names.ACCOUNTS, "delinquency_bucket", (0, 1)),
        checks.AcceptedRange(names.ACCOUNTS, "cycle_due_day", highest=28),
        checks.Relationship(names.PAYMENTS, "account_id", names.ACCOUNTS),
        checks.Relationship(
            names.BORROWERS, "credit_score_band", names.RISK_BANDS, "band_name"
        ),
        checks.Assertion(
            names.ACCOUNTS, "closed_at", "opens_first", "closed_at < opened_at"
        ),
    ]
    report = checks.evaluate(suite, get_table)
    assert [r.failures for r in report.results] == [
        c.failing(get_table).count() for c in suite
    ]
    assert len(report.failed) == len(suite)


def test_nulls_fail_only_not_null_check(spark):
    loan_book = portfolio(
        spark,
        raw_borrowers=[borrower(), borrower()],
        raw_accounts=[
            account("A1", product_type=None),
            account("A2", product_type=None),
        ],
    )
    suite = [
        checks.NotNull(names.ACCOUNTS, "product_type"),
        checks.Unique(names.ACCOUNTS, "product_type"),
        checks.AcceptedValues(names.ACCOUNTS, "product_type", ("CREDIT_LINE",)),
        checks.Relationship(
            names.ACCOUNTS, "product_type", names.RISK_BANDS, "band_name"
        ),
        checks.Relationship(names.ACCOUNTS, "borrower_id", names.BORROWERS),
    ]
    report = checks.evaluate(suite, loan_book.table)
    assert [result.failures for result in report.results] == [2, 0, 0, 0, 0]
    assert not report.all_passed
    assert checks.evaluate(suite[1:], loan_book.table).all_passed


def test_reporting_assertions_detect_injected_violations(spark):
    reporting_df = spark.sql(
        """SELECT * FROM VALUES
            ('overpaid', 'current', -0.01, 0), ('no loss', 'charge_off', 0, 0),
            ('sound', 'charge_off', 0, 0.01), ('unknown', 'charge_off', NULL, NULL)
        AS t(snapshot_id, dpd_bucket, payment_shortfall_cad, estimated_loss_exposure_cad)"""
    )
    assertions = get_standard_checks(checks.Assertion)
    violations = find_violations(
        assertions, lambda _: reporting_df, ["snapshot_id"]
    ).collect()
    assert dict(violations) == {
        "chargeoff_exposure": "no loss",
        "no_negative_shortfall": "overpaid",
    }
    assert [
        r.failures for r in checks.evaluate(assertions, lambda _: reporting_df).results
    ] == [1, 1]


def test_unique_check_distinguishes_hex_digests_from_strings_with_same_bytes(spark):
    keys = [
        "6a" * 16,
        "6a" * 16,
        "6A" * 16,
        "j" * 16,
        "6b" * 16,
        "6B" * 16,
        "k" * 16,
        "z" * 32,
    ]
    loan_book = portfolio(spark, raw_accounts=map(account, keys))
    (result,) = checks.evaluate(
        [checks.Unique(names.ACCOUNTS, "account_id")], loan_book.table
    ).results
    assert result.failures == 1
