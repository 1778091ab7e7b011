"""Tests for running the build through the Python API and the CLI."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from loanlens import Feeds, catalog, cli
from loanlens.functions.dates import in_utc
from loanlens.marts import names
from loanlens.marts.warehouse import Warehouse
from loanlens.plans.build import build, scheduled_run, select_tables
from loanlens.plans.queries import build_selected_with_overrides, scheduled_build
from loanlens.plans.screened_build import build_validated
from loanlens.sources.feeds import InputError
from loanlens.sources.schemas import SCHEMAS
from loanlens.streaming.payments import NsfTrend
from tests import building
from tests.building import (
    account,
    borrower,
    borrower_extract,
    payment,
    statement,
    write_tables,
)
from tests.comparing import assert_same_rows, column

VALID_TABLES = {
    "raw_borrowers": [borrower()],
    "raw_accounts": [account()],
    "raw_monthly_balances": [statement(days_past_due="93")],
    "raw_payments": [payment()],
    "risk_bands": building.RISK_BANDS,
}


def test_select_tables_resolves_names_and_layers_in_build_order():
    selected = select_tables([names.HISTORY, "marts"])
    assert selected == [names.REPORTING, names.SUMMARY, names.HISTORY]
    assert len(select_tables()) == 8
    with pytest.raises(ValueError, match="stg_loans"):
        select_tables(["staging", "stg_loans"])


def test_rejects_input_with_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **VALID_TABLES)
    incomplete_table = building.create_arrow_table(
        "raw_payments", [payment()]
    ).drop_columns("payment_method")
    pq.write_table(incomplete_table, f"{data_dir}/raw_payments.parquet")
    with pytest.raises(InputError, match="payment_method"):
        build(Feeds(spark, data_dir), tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(InputError, match="payment_method"):
        catalog.queries()["dash_nsf_trend"](spark, data_dir)


def test_required_column_can_be_partition_column(spark, tmp_path):
    df = building.create_raw_df(spark, "raw_payments", [payment()])
    df.write.partitionBy("payment_method").parquet(
        str(tmp_path / "raw_payments.parquet")
    )
    assert column(Feeds(spark, str(tmp_path))["raw_payments"], "payment_method") == [
        "eft"
    ]


def test_build_outputs_share_one_run_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **VALID_TABLES,
        raw_borrower_extracts=[borrower_extract("2025-03-31")],
    )
    result = build(Feeds(spark, data_dir), tmp_path / "out")
    warehouse = Warehouse(spark, tmp_path / "out")
    for table in (
        warehouse.reporting(),
        warehouse.summary(),
        warehouse.borrower_history(),
    ):
        assert table.head().notes["run_id"] == result.run_id
    assert column(warehouse.reporting().read(), "run_id") == [result.run_id]
    assert column(warehouse.check_results().read(), "run_id") == [result.run_id] * 32
    assert result.checks.all_passed
    assert column(spark.sql("SELECT * FROM stg_payments"), "payment_id") == ["P1"]


def test_build_snapshots_current_borrowers_and_rejects_out_of_order_runs(
    spark, tmp_path
):
    def run_build(hour, *bands):
        rows = [borrower(credit_score_band=band) for band in bands]
        df = building.create_raw_df(spark, "raw_borrowers", rows)
        feeds = Feeds(spark, frames={"raw_borrowers": df})
        return build(
            feeds,
            tmp_path,
            started_at=datetime(2025, 12, 31, hour),
            select=["snapshots"],
        )

    for hour, bands in enumerate([["good"], ["poor"], ["POOR"], [], ["poor"]]):
        versions_df = (
            run_build(hour, *bands).tables[names.SNAPSHOTS].orderBy("valid_from")
        )
    intervals = versions_df.selectExpr(
        "credit_score_band", "hour(valid_from)", "hour(valid_to)"
    ).collect()
    assert intervals == [("good", 0, 1), ("poor", 1, 3), ("poor", 4, None)]
    with pytest.raises(ValueError, match="cannot follow"):
        run_build(4, "fair")


def test_scheduled_run_as_of_date_defaults_to_today(spark, tmp_path):
    feeds = building.portfolio(spark).feeds
    selected_tables = [names.BORROWERS, names.SNAPSHOTS]
    start_time = in_utc()
    result = scheduled_run(feeds, tmp_path, select=selected_tables)
    (snapshot_time,) = column(result.tables[names.SNAPSHOTS], "valid_from")
    assert start_time <= snapshot_time <= in_utc()
    tenure_days = (snapshot_time.date() - date(2022, 1, 1)).days
    assert column(result.tables[names.BORROWERS], "days_since_onboarding") == [
        tenure_days
    ]
    result = scheduled_run(
        feeds, tmp_path, as_of=date(2022, 1, 11), select=selected_tables
    )
    assert column(result.tables[names.BORROWERS], "days_since_onboarding") == [10]


def test_scheduled_builds_run_incrementally(spark, tmp_path):
    start_times = [
        datetime(2025, *time)
        for time in ((9, 30, 23, 45), (12, 31, 8), (12, 31, 23, 45))
    ]
    statements = [
        statement(),
        statement("2025-09"),
        statement("2025-11", received_at=start_times[1]),
    ]
    statements += [
        statement(f"2025-{m}", received_at=start_times[2]) for m in ("02", "12", "12")
    ]
    data_dir = write_tables(
        tmp_path,
        raw_borrowers=[borrower(credit_score_band="poor")],
        raw_borrower_extracts=[
            borrower_extract(f"{ts:%F}", onboarded_at="2025-09-01")
            for ts in start_times[:2]
        ],
        raw_monthly_balances=statements,
    )
    states_df = scheduled_build(spark, data_dir)
    expected = [
        (1, 20, 2, 2, 200, 0, 1),
        (0, 23, 2, 3, 300, 0, 1),
        (0, 23, 4, 5, 500, 2, 2),
    ]
    assert_same_rows(
        states_df.collect(),
        [(ts, ts.date(), *row) for ts, row in zip(start_times, expected)],
    )
    expected_types = [
        "timestamp_ntz",
        "date",
        *["bigint"] * 4,
        "decimal(22,2)",
        "bigint",
        "bigint",
    ]
    assert [dtype for _, dtype in states_df.dtypes] == expected_types


def test_other_session_reads_only_current_rows_from_published_tables(spark, tmp_path):
    reader_session = spark.newSession()
    for balance in (100, 250):
        statements = [
            statement("2024-01"),
            statement(statement_balance_cad=str(balance)),
        ]
        feeds = building.portfolio(spark, raw_monthly_balances=statements).feeds
        build(
            feeds,
            tmp_path / "lender's tables",
            select=["marts"],
            publish=True,
            checks=(),
        )
        reporting_df = reader_session.sql(
            "SELECT * FROM marts.credit_reporting_monthly"
        )
        assert column(reporting_df, "statement_balance_cad", "snapshot_month_key") == [
            100,
            balance,
        ]
        total_df = reader_session.sql(
            "SELECT sum(total_balance_cad) FROM marts.portfolio_risk_summary"
        )
        assert total_df.first()[0] == 100 + balance
    assert reader_session.table("seeds.risk_bands").count() == 5


def test_validated_build_quarantines_invalid_rows_and_their_dependants(spark, tmp_path):
    invalid_borrower = borrower(
        "B2", province_code="XX", received_at=datetime(2025, 6, 1)
    )
    loan_portfolio = building.portfolio(
        spark,
        raw_borrowers=[borrower(), borrower("B2"), invalid_borrower],
        raw_accounts=[
            account(),
            account("A2", borrower_id="B2"),
            account("A3", credit_limit_cad=""),
        ],
        raw_monthly_balances=[
            *[statement()] * 2,
            statement(account_id="A2"),
            *(statement(month, balance_id="twice") for month in ("2025-02", "2025-03")),
        ],
    )
    for _ in range(2):
        result = build_validated(loan_portfolio, Warehouse(spark, tmp_path))
    outcomes = {name: column(df, "outcome") for name, df in result.tables.items()}
    assert outcomes[names.BORROWERS] == ["accepted_values", "kept", "superseded"]
    assert outcomes[names.ACCOUNTS] == ["kept", "not_null", "relationships"]
    assert outcomes[names.STATEMENTS] == [
        "kept",
        "relationships",
        "superseded",
        "unique",
        "unique",
    ]
    assert outcomes[names.REPORTING] == ["built"]
    assert result.checks.all_passed and len(result.checks.results) == 32


def test_override_applies_only_to_selected_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **VALID_TABLES)
    result_df = build_selected_with_overrides(spark, data_dir, output_dir=tmp_path)
    expected = [
        (names.REPORTING, "dpd_61_90", 1, 100),
        (names.SUMMARY, "dpd_91_180", 1, 100),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert Warehouse(spark, tmp_path).summary().head().version == 1


def test_cli_builds_from_csv_files(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, rows in {**VALID_TABLES, "raw_payments": [payment(), payment()]}.items():
        with open(input_dir / f"{name}.csv", "w", newline="") as file:
            header = [field for field in SCHEMAS[name].names if field != "received_at"]
            writer = csv.DictWriter(file, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)

    exit_code = cli.main(
        ["build", str(input_dir), str(tmp_path), "--csv", "--set", "dpd_90_edge=95"]
    )
    assert exit_code == cli.CHECKS_FAILED
    assert "check unique on stg_payments.payment_id found 1" in capsys.readouterr().out
    assert column(Warehouse(spark, tmp_path).summary().read(), "dpd_bucket") == [
        "dpd_61_90"
    ]

    payments_path = input_dir / "raw_payments.csv"
    payments_path.write_text("\n".join(payments_path.read_text().splitlines()[:-1]))
    assert cli.main(["load", str(input_dir), str(tmp_path / "raw")]) == 0
    assert cli.main(["check", str(tmp_path / "raw"), str(tmp_path)]) == 0


def test_cli_lists_and_saves_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    data_dir = write_tables(tmp_path / "in", **VALID_TABLES)
    output_dir = str(tmp_path / "saved")
    assert cli.main(["query", "latest_payments", data_dir, "--save", output_dir]) == 0
    assert column(spark.read.parquet(output_dir), "payment_id") == ["P1"]


def test_cli_as_of_date_defaults_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "in_utc", lambda: datetime(2022, 1, 31, 12))
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "saved")
    assert cli.main(["query", "stg_borrowers", data_dir, "--save", output_dir]) == 0
    assert column(spark.read.parquet(output_dir), "days_since_onboarding") == [30]


def test_cli_stream_processes_new_files(spark, tmp_path):
    payments_dir = tmp_path / "landing" / "raw_payments"
    payments_dir.mkdir(parents=True)
    pq.write_table(
        building.create_arrow_table("raw_payments", [payment()]),
        payments_dir / "monday.parquet",
    )
    assert (
        cli.main(["stream", "nsf_trend", str(payments_dir.parent), str(tmp_path)]) == 0
    )
    assert NsfTrend(spark, tmp_path).result().collect() == [("2025-01", 1, 0, 0)]


def test_cli_reports_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build", "in", "out", "--set", "dpd_95_edge=95"])
    assert "unknown setting 'dpd_95_edge'" in capsys.readouterr().err


def test_published_payments_are_restaged_only_when_source_rows_change(spark, tmp_path):
    def publish(*payments):
        feeds = building.portfolio(spark, raw_payments=payments).feeds
        build(feeds, tmp_path, select=[names.PAYMENTS], publish=True, checks=())
        amounts = column(
            spark.newSession().table("staging.stg_payments"), "payment_amount_cad"
        )
        staging_table = Warehouse(spark, tmp_path).table("staging", names.PAYMENTS)
        return amounts, set(staging_table.read().inputFiles())

    first_payment = payment(received_at=datetime(2025, 1, 15))
    second_payment = payment(
        "P2", payment_amount_cad="40", received_at=datetime(2025, 2, 15)
    )
    _, initial_files = publish(first_payment)
    amounts, files = publish(first_payment, second_payment)
    assert amounts == [25, 40] and initial_files < files
    amounts, files = publish(
        first_payment | {"payment_amount_cad": "30"}, second_payment
    )
    assert amounts == [30, 40] and initial_files.isdisjoint(files)
