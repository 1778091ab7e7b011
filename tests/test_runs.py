"""Test incremental jobs: what they write, what they leave unchanged and how they recover."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loanlens import Portfolio, Settings, catalog
from loanlens.marts.history import extract_dates
from loanlens.marts.warehouse import MONTH_KEY, Warehouse
from loanlens.plans import queries
from loanlens.plans.correction_runs import merge_corrections, store_statements
from loanlens.plans.history_runs import apply_extracts
from loanlens.plans.reporting_runs import backfill, finished_runs, update_reporting
from loanlens.plans.summary_runs import refresh_summary
from loanlens.storage.table import StoredTable
from tests.building import (
    account,
    borrower_extract,
    payment,
    portfolio,
    create_raw_df,
    statement,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    column,
    connect,
    run_reference_query,
)


def test_merge_preserves_old_partitions_and_is_idempotent(spark, awkward_dir, tmp_path):
    result_df = queries.credit_reporting_incremental(
        spark, awkward_dir, output_dir=tmp_path
    )
    table = Warehouse(spark, tmp_path).reporting()
    old_partitions = {
        folder for folder in table.commit_at(1).folders if folder[-6:] < "202506"
    }
    assert old_partitions and old_partitions <= set(table.head().folders)
    assert (
        table.read().select("run_id", "run_as_of", "loaded_at").distinct().count() == 2
    )

    update_reporting(table, Portfolio.open(spark, awkward_dir).corrected())
    assert_same_rows(
        table.read().select(result_df.columns).collect(), result_df.collect()
    )


@pytest.mark.parametrize(
    ("newest", "carried"), [("2025-12", "2025-08"), ("2024-06", "2024-03")]
)
def test_initial_carryover_state_covers_next_cutoff(spark, tmp_path, newest, carried):
    table = Warehouse(spark, tmp_path).reporting()
    update_reporting(table, portfolio(spark, raw_monthly_balances=[statement(newest)]))
    carryover_table = StoredTable(
        spark, table.folder.child("carry/raw_monthly_balances")
    )
    assert carryover_table.head().notes["first_day"] == f"{carried}-01"


def collect_incremental_and_rebuilt_rows(
    spark, warehouse_dir, initial_book, updated_book
):
    table = Warehouse(spark, warehouse_dir).reporting()
    update_reporting(table, initial_book)
    update_reporting(table, updated_book, run_id="second")
    merged = (
        table.read()
        .filter("run_id = 'second'")
        .select(updated_book.reporting.columns)
        .collect()
    )
    first_month = min(row.snapshot_month for row in merged)
    return (
        merged,
        updated_book.reporting.filter(col("snapshot_month") >= first_month).collect(),
    )


HISTORY = {
    "raw_monthly_balances": [
        statement(month, days_past_due=days)
        for month, days in (("2024-01", "5"), ("2024-06", "40"), ("2025-01", "20"))
    ],
    "raw_payments": [
        payment(month, payment_date=f"{month}-05", payment_status=status)
        for status, months in (
            ("returned", "2024-01 2024-06"),
            ("settled", "2024-03 2025-01"),
        )
        for month in months.split()
    ],
}
LATER = datetime(2025, 3, 1)
CHANGES = {
    "a late statement": (
        "raw_monthly_balances",
        statement("2024-08", received_at=LATER),
    ),
    "a backdated statement": ("raw_monthly_balances", statement("2024-08")),
    "a late payment": (
        "raw_payments",
        payment(
            payment_date="2024-04-05", payment_status="returned", received_at=LATER
        ),
    ),
    "a correction that uncovers an older statement": (
        "raw_balance_corrections",
        statement("2023-05", balance_id="A1-2024-06"),
    ),
}


@pytest.mark.parametrize("change", CHANGES)
def test_merge_reflects_changes_before_cutoff(spark, tmp_path, change):
    feed, row = CHANGES[change]
    initial_book = portfolio(spark, **HISTORY)
    updated_book = portfolio(
        spark, **HISTORY | {feed: [*HISTORY.get(feed, []), row]}
    ).corrected()
    merged, rebuilt = collect_incremental_and_rebuilt_rows(
        spark, tmp_path, initial_book, updated_book
    )
    assert merged == rebuilt and merged[0] not in initial_book.reporting.collect()


def test_merge_supports_widening_reprocessing_window(spark, tmp_path):
    loan_books = (
        portfolio(spark, Settings(reprocess_months=n), **HISTORY) for n in (3, 8)
    )
    merged, rebuilt = collect_incremental_and_rebuilt_rows(spark, tmp_path, *loan_books)
    assert len(merged) == 2
    assert_same_rows(merged, rebuilt)


def test_run_on_empty_table_loads_full_history(spark, tmp_path):
    loan_book = portfolio(
        spark, raw_monthly_balances=[statement("2023-01"), statement("2025-01")]
    )
    table = Warehouse(spark, tmp_path).reporting()
    update_reporting(table, loan_book.as_known_on(date(2022, 12, 31)))
    assert table.read().isEmpty()
    update_reporting(table, loan_book)
    assert table.partitions() == ["202301", "202501"]


def test_edge_case_data_covers_all_restatement_types(awkward_dir):
    restatements = run_reference_query(awkward_dir, "restatement_report")
    assert {row[3] for row in restatements} == {"missing", "obsolete", "changed"}


def test_interrupted_run_is_not_visible_to_readers(spark, tmp_path):
    loan_book = portfolio(
        spark, raw_monthly_balances=[statement("2025-01"), statement("2025-02")]
    )
    warehouse = Warehouse(spark, tmp_path)
    run_dates = [date(2025, 1, 31), date(2025, 2, 28)]

    def interrupt_second_commit(commit):
        if commit.version == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        backfill(
            warehouse.reporting(approve=interrupt_second_commit), loan_book, run_dates
        )
    table = warehouse.reporting()
    assert table.superseded_folders()
    assert column(table.read(), "run_as_of") == finished_runs(table) == run_dates[:1]
    assert backfill(table, loan_book, run_dates) == run_dates[1:]
    assert column(table.read(), "run_as_of") == [run_dates[1], run_dates[1]]
    assert backfill(table, loan_book, run_dates) == []


def test_refresh_summary_removes_groups_without_source_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    statements = [statement("2025-01"), statement("2025-06")]
    for product in ("CREDIT_LINE", None):
        accounts = [account(product_type=product)]
        loan_book = portfolio(
            spark, raw_accounts=accounts, raw_monthly_balances=statements
        )
        update_reporting(warehouse.reporting(), loan_book)
        refresh_summary(warehouse, loan_book.settings)
    refresh_summary(warehouse, loan_book.settings)
    summary = warehouse.summary()
    assert column(summary.read(), "snapshot_month") == [date(2025, 1, 1)]
    assert (summary.head().version, summary.head().folders) == (
        2,
        summary.commit_at(1).folders[:1],
    )


def test_borrower_scd2_history_tracks_update_delete_and_reinsert(spark, tmp_path):
    dates = [date(2024, month, 1) for month in range(1, 6)]
    rows = [
        borrower_extract("2024-01-01"),
        borrower_extract("2024-02-01", credit_score_band="GOOD", province_code="QC"),
        borrower_extract("2024-03-01", credit_score_band=None),
        borrower_extract("2024-04-01", borrower_id=None),
        borrower_extract("2024-05-01", credit_score_band=None),
    ]
    loan_book = portfolio(spark, raw_borrower_extracts=rows)
    table = Warehouse(spark, tmp_path).borrower_history()
    assert extract_dates(loan_book.feeds["raw_borrower_extracts"]) == dates
    closed_version_files = set()
    for extract_date in dates:
        assert apply_extracts(table, loan_book.borrower_extracts, [extract_date]) == [
            extract_date
        ]
        assert closed_version_files <= set(table.read([False]).inputFiles())
        closed_version_files = set(table.read([False]).inputFiles())
    assert apply_extracts(table, loan_book.borrower_extracts, dates) == []

    versions_df = table.read().select(
        "province_code", "credit_score_band", "valid_from", "valid_to"
    )
    assert versions_df.orderBy("valid_from").collect() == [
        ("ON", "good", dates[0], dates[2]),
        ("ON", None, dates[2], dates[3]),
        ("ON", None, dates[4], None),
    ]
    assert_same_rows(table.read().collect(), loan_book.borrower_history.collect())


def test_merge_corrections_is_idempotent(spark, tmp_path):
    loan_book = portfolio(
        spark, raw_monthly_balances=[statement(), statement(), statement("2025-02")]
    )
    moved_row = statement("2025-03", balance_id="A1-2025-01", days_past_due=None)
    invalid_row = statement("2025-02", snapshot_month="n/a")
    corrections_df = create_raw_df(
        spark, "raw_balance_corrections", [moved_row, invalid_row]
    )
    warehouse = Warehouse(spark, tmp_path)
    table = warehouse.table("ledger", "statements", partition_by=MONTH_KEY)
    quarantine = warehouse.table("quarantine", "corrections")

    store_statements(table, loan_book.statements)
    for _ in range(2):
        merge_corrections(table, quarantine, corrections_df, loan_book.settings)
        stored_rows = (
            table.read().select(MONTH_KEY, "days_past_due", "change_type").collect()
        )
        assert_same_rows(
            stored_rows, [(202502, 0, "unchanged"), (202503, None, "updated")]
        )
        assert column(quarantine.read(), "snapshot_month") == ["n/a"]


def test_skewed_accounts_match_reference_sql(spark, awkward_dir):
    reporting_df = Portfolio.open(
        spark, awkward_dir, Settings(hot_key_rows=200)
    ).reporting
    sql = catalog.standalone_sql("credit_reporting_monthly")
    assert_matches_sql(reporting_df, connect(awkward_dir), sql)
    rows = reporting_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.account_id == "A0"}) > 2
