"""Tests for credit bureau and audit exports, reading the files as downstream consumers would."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import month

from loanlens import Portfolio
from loanlens.exports import audit, queries, submission, tradelines
from loanlens.exports.fixed_width import Field, RecordLayout
from loanlens.storage.csv_export import read_csv
from tests.building import (
    account,
    borrower,
    payment,
    portfolio,
    statement,
    write_tables,
)
from tests.comparing import assert_same_rows, column, run_reference_query


def read_csv_records(directory):
    records = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_reexport_overwrites_month_and_withholds_unmatched_trade_lines(spark, tmp_path):
    accounts = [account("A1"), account("A2", borrower_id="nobody")]
    for days in ("0", "45"):
        statements = [
            statement("2025-12", account_id, days_past_due=days)
            for account_id in ("A1", "A2", "A3")
        ]
        statements += [statement("2024-01", days_past_due="n/a"), statement("2023-12")]
        loan_portfolio = portfolio(
            spark, raw_accounts=accounts, raw_monthly_balances=statements
        )
        trade_lines_df = tradelines.build_trade_lines(
            loan_portfolio.latest_statements, loan_portfolio.account_master
        )
        tradelines.export_trade_lines(trade_lines_df, tmp_path)

    (trade_line,) = read_csv_records(tmp_path / "2025-12")
    assert trade_line["payment_history"] == "2" + "-" * 22 + "U"
    withheld_reasons = {
        r["account_id"]: r["withheld"]
        for r in read_csv_records(tmp_path / "withheld/2025-12")
    }
    assert withheld_reasons == {"A2": "unknown_borrower", "A3": "unknown_account"}


def test_fixed_width_round_trips_valid_values_and_rejects_invalid_values(spark):
    fields = [
        Field("t", 3),
        Field("d", 8, "date"),
        Field("m", 5, "money"),
        Field("n", 3, "count"),
    ]
    layout = RecordLayout("X", 22, fields)
    valid_rows = [
        (" ab", date(2024, 2, 29), Decimal("-99.99"), 0),
        (None, None, None, None),
    ]
    invalid_rows = [(text, None, None, None) for text in ("abcd", "é", "a ", "", "a\n")]
    invalid_rows += [("a", None, Decimal(100), None), ("a", None, None, -(2**31))]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "t string, d date, m decimal(12,2), n int"
    )
    encoded_df = df.select(layout.encode().alias("record")).dropna()
    assert column(encoded_df, "record") == ["X".ljust(22), "X ab20240229-9999+00  "]
    assert_same_rows(encoded_df.select(layout.decode("record")).collect(), valid_rows)
    with pytest.raises(ValueError):
        RecordLayout("X", 19, fields)


def test_volumes_match_control_totals_and_no_trade_line_is_lost(
    spark, awkward_dir, tmp_path
):
    loan_portfolio = Portfolio.open(spark, awkward_dir)
    trade_lines_df = tradelines.build_trade_lines(
        loan_portfolio.latest_statements, loan_portfolio.account_master
    )
    records_df = submission.build_detail_records(
        trade_lines_df, loan_portfolio.latest_payments
    )
    submission_dir = submission.write_submission(
        records_df, tmp_path, "LENDER", lines_per_volume=10
    )

    files = list(Path(submission_dir).glob("volumes/*/*.txt"))
    assert len(files) == len({file.parent for file in files}) > 1
    for file in files:
        header, *details, trailer = file.read_text("ascii").splitlines()
        assert {len(record) for record in (header, *details, trailer)} == {
            submission.RECORD_LENGTH
        }
        assert header.startswith("HLENDER") and int(header[44:51]) == len(files)
        assert details == sorted(details) and all(
            record[0] == "D" for record in details
        )
        assert trailer[0] == "T" and int(trailer[1:14]) == len(details)
        assert int(trailer[27:50]) == sum(
            int(record[113:126].strip() or 0) for record in details
        )

    compare_cols = [
        "account_id",
        "opened_at",
        "high_balance_cad",
        "days_past_due",
        "payment_history",
    ]
    written_df = submission.read_submission(spark, submission_dir).filter(
        "record_type = 'D'"
    )
    decoded_df = written_df.select(submission.DETAIL.decode("record")).select(
        compare_cols
    )
    withheld_df = read_csv(spark, f"{tmp_path}/withheld/2025-12", trade_lines_df.schema)
    unencodable_df = withheld_df.filter("withheld = 'does_not_fit'")
    actual = decoded_df.collect() + unencodable_df.select(compare_cols).collect()
    assert_same_rows(
        actual,
        run_reference_query(awkward_dir, "bureau_tradeline_export", *compare_cols),
    )


def test_submission_reports_settled_payments(spark, tmp_path):
    payments = [
        payment("P1", payment_date="2025-11-30"),
        payment("P2", payment_date="2025-12-05"),
        payment("P3", payment_date="2025-12-09", payment_status="returned"),
        payment("P4", payment_date="2026-01-02"),
    ]
    write_tables(
        tmp_path, raw_monthly_balances=[statement("2025-12")], raw_payments=payments
    )
    records_df = queries.bureau_submission_file(spark, str(tmp_path))
    assert column(records_df, "record_type") == ["D", "H", "T"]
    detail = (
        records_df.filter("record_type = 'D'")
        .select(submission.DETAIL.decode("record"))
        .first()
    )
    assert (detail.settled_in_month_cad, detail.last_payment_date) == (
        25,
        date(2025, 12, 5),
    )
    assert (detail.province, detail.product, detail.status) == ("ON", "CL", "OK")


def test_trailer_counts_withheld_trade_lines(spark, tmp_path):
    account_ids = ["A1", "A" * 40, "unknown"]
    statements = [statement("2025-12", account_id) for account_id in account_ids]
    write_tables(
        tmp_path,
        raw_accounts=map(account, account_ids[:2]),
        raw_monthly_balances=statements,
    )
    records_df = queries.bureau_submission_file(spark, str(tmp_path)).filter(
        "record_type = 'T'"
    )
    trailer = records_df.select(submission.TRAILER.decode("record")).first()
    assert (trailer.detail_count, trailer.total_balance_cad) == (1, 100)
    assert (trailer.withheld_count, trailer.misfit_count) == (2, 1)


def test_audit_extract_writes_one_partition_per_province_code(spark, tmp_path):
    province_codes = {
        f"K{n}": code for n, code in enumerate(["ON", "ON ", "", None, "../É"])
    }
    data_dir = write_tables(
        tmp_path / "in",
        raw_borrowers=[
            borrower(key, province_code=code) for key, code in province_codes.items()
        ],
        raw_accounts=[account(key, borrower_id=key) for key in province_codes],
        raw_monthly_balances=[statement(account_id=key) for key in province_codes],
    )
    queries.audit_extract(spark, data_dir, output_dir=tmp_path)
    export_dir = tmp_path / "exports" / "audit"
    assert len(list(export_dir.glob("extracts/report_year=2025/province=*"))) == len(
        province_codes
    )
    assert len(read_csv_records(export_dir / "manifest")) == len(province_codes)
    (record,) = read_csv_records(export_dir / "extracts/report_year=2025/province=ON")
    assert record["run_id"] and record["loaded_at"] and record["province_code"] == "ON"


def test_control_total_mismatch_raises_and_writes_no_manifest(
    spark, tmp_path, monkeypatch
):
    reporting_df = portfolio(
        spark, raw_monthly_balances=[statement(), statement("2025-02")]
    ).reporting
    original_write_csv = audit.write_csv

    def write_csv_dropping_row(df, path, **options):
        original_write_csv(df.filter(month("snapshot_month") == 1), path, **options)

    monkeypatch.setattr(audit, "write_csv", write_csv_dropping_row)
    with pytest.raises(audit.ControlTotalError):
        audit.write_extracts(reporting_df, tmp_path / "audit")
    assert not list(tmp_path.rglob("manifest")) and not (tmp_path / "audit").exists()
