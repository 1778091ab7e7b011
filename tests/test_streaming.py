"""Tests that streaming results are independent of arrival order, batching and restarts."""

from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens import Feeds, Portfolio, catalog
from loanlens.storage.table import StoredTable
from loanlens.streaming.job import is_batch_committed, read_feed_stream
from loanlens.streaming.payments import NsfTrend, PaymentIngest, ReturnRateWindows
from loanlens.streaming.replay import replay, run_available
from loanlens.streaming.reporting import LiveReporting
from loanlens.streaming.sinks import KeyedTable
from loanlens.streaming.statements import AccountDelinquencyStatus, DelinquencyTrend
from loanlens.streaming.watches import PendingResolution, ReturnBursts
from tests.awkward import generate_edge_case_tables
from tests.building import account, create_arrow_table, payment, portfolio, statement
from tests.comparing import assert_matches_sql, assert_same_rows, column, connect
from tests.measuring import measured

DEFINITIONS = {
    PaymentIngest: "stream_payment_ingest",
    NsfTrend: "stream_nsf_trend",
    DelinquencyTrend: "stream_delinquency_trend",
    AccountDelinquencyStatus: "stream_account_delinquency_state",
    LiveReporting: "stream_credit_reporting",
    ReturnRateWindows: "stream_return_rate_windows",
    PendingResolution: "stream_pending_resolution",
    ReturnBursts: "stream_return_sessions",
}


def land_and_process(job, base_dir, *rows_per_feed):
    """Write one Parquet file per feed to the landing directory and run the job on the new data."""
    for feed, rows in zip(job.feeds, rows_per_feed):
        (base_dir / "landing" / feed).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(feed, rows),
            base_dir / "landing" / feed / f"{uuid4()}.parquet",
        )
    run_available(job, str(base_dir / "landing"))


@pytest.fixture
def deliver(tmp_path):
    return lambda job, *rows_per_feed: land_and_process(job, tmp_path, *rows_per_feed)


def at(offset_hours, payment_id, status, **overrides):
    received_at = datetime(2025, 3, 1) + timedelta(hours=offset_hours)
    return payment(
        payment_id, payment_status=status, received_at=received_at, **overrides
    )


@pytest.mark.parametrize("kind", DEFINITIONS)
def test_crash_after_table_commit_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, deliver, monkeypatch, kind
):
    rows_per_feed = [generate_edge_case_tables()[feed] for feed in kind.feeds]
    static_inputs = [Portfolio.open(spark, awkward_dir).reportable_accounts] * (
        kind is LiveReporting
    )
    job = kind(spark, tmp_path, *static_inputs)
    monkeypatch.setattr(kind, "compact_at", 2)
    monkeypatch.setattr(kind, "accounts_per_bucket", 25, raising=False)
    deliver(job, *(rows[: len(rows) // 2] for rows in rows_per_feed))

    original_commit = StoredTable._commit

    def commit_then_fail(table, change):
        original_commit(table, change)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        deliver(job, *(rows[len(rows) // 2 : -50] for rows in rows_per_feed))
    deliver(job, *(rows[-50:] for rows in rows_per_feed))
    reference_sql = catalog.standalone_sql(DEFINITIONS[kind])
    assert_matches_sql(job.result(), connect(awkward_dir), reference_sql)


def test_rows_without_a_payment_id_are_quarantined(spark, tmp_path, deliver):
    job = PaymentIngest(spark, tmp_path)
    deliver(job, [payment("P1"), payment(None, payment_amount_cad="7")])
    assert column(job.result(), "payment_id") == ["P1"]
    assert column(job.quarantined(), "payment_amount_cad") == ["7"]


def test_running_stream_counts_each_account_once_across_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DelinquencyTrend(spark, tmp_path)
    landing_dir.mkdir()
    for i, days_past_due in enumerate(["0", "0", "45"]):
        arrow_table = create_arrow_table(
            "raw_monthly_balances", [statement(days_past_due=days_past_due)]
        )
        pq.write_table(arrow_table, landing_dir / f"{i}.parquet")
    stream_df = read_feed_stream(
        spark, "raw_monthly_balances", str(landing_dir), maxFilesPerTrigger="1"
    )
    (query,) = job.start(stream_df, processingTime="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert job.result().collect() == [("2025-01", 1, 0, 1, 0, 0, 1, 100)]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        is_batch_committed(job.output, 0)


def test_nsf_trend_moves_updated_payment_to_new_month(spark, tmp_path, deliver):
    job = NsfTrend(spark, tmp_path)
    deliver(job, [at(0, "P1", "settled")])
    assert job.result().collect() == [("2025-01", 1, 0, 0)]
    deliver(job, [at(1, "P1", "returned", payment_date="2025-02-01")])
    assert job.result().collect() == [("2025-02", 1, 1, 100)]
    deliver(
        job,
        [at(2, "P1", "settled", payment_date="2025-03-01"), at(2, "P2", "returned")],
    )
    deliver(
        job,
        [at(2, "P2", "returned"), at(1, "P1", "returned", payment_date="2025-04-01")],
    )
    assert sorted(job.result().collect()) == [
        ("2025-01", 1, 1, 100),
        ("2025-03", 1, 0, 0),
    ]


def test_pending_resolution_at_batch_boundaries_and_seven_day_deadline(
    spark, tmp_path, deliver
):
    job = PendingResolution(spark, tmp_path)
    pending = [
        at(0, payment_id, "pending")
        for payment_id in ("tie", "just in time", "too late")
    ]
    deliver(job, [*pending, at(0, "tie", "settled"), at(0, "outcome first", "settled")])
    deliver(
        job,
        [
            at(0, "tie", "returned"),
            at(0, "outcome first", "pending"),
            at(168, "x", None),
        ],
    )
    assert column(job.result(), "resolution") == [
        "returned",
        "settled",
        "waiting",
        "waiting",
    ]

    deliver(job, [at(168, "just in time", "settled"), at(400, "too late", "settled")])
    assert job.output.read([True]).isEmpty()
    deliver(job, [at(400, "too late", "pending")])
    assert_same_rows(
        job.result().drop("pending_at").collect(),
        [
            ("tie", "returned", 0),
            ("outcome first", "settled", 0),
            ("just in time", "settled", 168 * 3600),
            ("too late", "overdue", None),
        ],
    )


def test_return_sessions_span_batches_and_merge_on_late_data(spark, tmp_path, deliver):
    job = ReturnBursts(spark, tmp_path)
    deliver(
        job, [at(0, "P1", "returned"), at(240, "P1", "returned", payment_method="pad")]
    )
    assert job.result().isEmpty()
    deliver(job, [at(480, "P2", "returned", payment_method="pad")])
    deliver(job, [at(960, "P3", "returned"), at(9000, "P4", "returned")])
    assert job.result().collect() == [
        ("A1", datetime(2025, 3, 1), datetime(2025, 3, 21), 2, 1)
    ]
    deliver(job, [at(720, "P5", "returned")])
    assert job.result().collect() == [
        ("A1", datetime(2025, 3, 1), datetime(2025, 4, 10), 4, 3)
    ]


def test_late_data_updates_finalized_payment_resolutions(spark, tmp_path, deliver):
    job = PendingResolution(spark, tmp_path)
    outcomes = [at(0, "between", "settled"), at(802, "between", "returned")]
    pending = [at(500, payment_id, "pending") for payment_id in ("overdue", "settled")]
    deliver(
        job,
        [
            *pending,
            *outcomes,
            at(501, "settled", "settled"),
            at(9000, "between", "settled"),
        ],
    )
    assert column(job.result(), "resolution") == ["overdue", "settled"]
    late_events = [
        (501, "overdue", "settled"),
        (0, "settled", "pending"),
        (800, "between", "pending"),
    ]
    deliver(job, [at(*event) for event in late_events])
    assert_same_rows(
        job.result().drop("pending_at").collect(),
        [
            ("overdue", "settled", 3600),
            ("settled", "overdue", None),
            ("between", "returned", 7200),
        ],
    )


def test_late_data_is_counted_in_all_seven_sliding_windows(spark, tmp_path, deliver):
    job = ReturnRateWindows(spark, tmp_path)
    for offset_hours in (0, 5000, 9000, 1):
        deliver(job, [at(offset_hours, "P1", "settled")])
    assert sum(column(job.result(), "delivery_count")) == 28


@pytest.mark.parametrize(
    "kind",
    [
        NsfTrend,
        AccountDelinquencyStatus,
        LiveReporting,
        PendingResolution,
        ReturnBursts,
    ],
)
def test_rows_read_by_small_batch_do_not_scale_with_history_size(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(AccountDelinquencyStatus, "accounts_per_bucket", 50)

    def make_monthly_feeds(months_back, account_ids):
        month = f"{2030 - months_back // 12}-{12 - months_back % 12:02d}"
        statements = [statement(month, account_id) for account_id in account_ids]
        payments = [
            payment(
                row["balance_id"], payment_date=f"{month}-05", payment_status=status
            )
            | row
            for row in statements
            for status in ("pending", "returned")
        ]
        return {"raw_monthly_balances": statements, "raw_payments": payments}

    def measure_rows_read(scale):
        num_accounts, num_months = (
            (50 * scale, 3) if kind is AccountDelinquencyStatus else (50, 3 * scale)
        )
        account_ids = [f"A{i}" for i in range(num_accounts)]
        base_dir = tmp_path / str(scale)
        loan_portfolio = portfolio(spark, raw_accounts=map(account, account_ids))
        job = kind(
            spark,
            base_dir,
            *[loan_portfolio.reportable_accounts] * (kind is LiveReporting),
        )
        history = [
            make_monthly_feeds(months_back, account_ids)
            for months_back in range(1, num_months + 1)
        ]
        land_and_process(
            job,
            base_dir,
            *([row for month in history for row in month[feed]] for feed in job.feeds),
        )
        with measured(spark) as metrics:
            land_and_process(
                job,
                base_dir,
                *(make_monthly_feeds(0, ["A1"])[feed] for feed in job.feeds),
            )
        return metrics.rows_read

    trend_row_allowance = 30 * (kind is NsfTrend)
    assert 0 < measure_rows_read(10) <= 1.5 * measure_rows_read(1) + trend_row_allowance


def test_interrupted_backfill_completes_on_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feeds = Feeds(spark, awkward_dir)
    original_absorb = AccountDelinquencyStatus.absorb
    monkeypatch.setattr(AccountDelinquencyStatus, "accounts_per_bucket", 5)

    def fail_on_second_batch(job, batch, batch_id):
        if batch_id == 1:
            raise InterruptedError("stopped")
        original_absorb(job, batch, batch_id)

    older_balances_df = feeds["raw_monthly_balances"].filter(
        "received_at < '2025-06-01'"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AccountDelinquencyStatus, "absorb", fail_on_second_batch)
        replay(
            AccountDelinquencyStatus(spark, tmp_path),
            feeds.with_frames(raw_monthly_balances=older_balances_df),
        )
    reference_sql = catalog.standalone_sql(DEFINITIONS[AccountDelinquencyStatus])
    result_df = replay(AccountDelinquencyStatus(spark, tmp_path), feeds)
    assert_matches_sql(result_df, connect(awkward_dir), reference_sql)


def test_late_data_updates_only_its_own_and_later_months(spark, tmp_path, deliver):
    job = LiveReporting(spark, tmp_path, portfolio(spark).reportable_accounts)
    early_payment = payment(payment_date="2025-02-10", payment_status="returned")
    deliver(job, [statement("2025-01"), statement("2025-03")], [early_payment])
    january_files = job.output.read([202501_00000]).inputFiles()
    deliver(job, [statement("2025-02", days_past_due="20")], [])
    result_df = (
        job.result()
        .orderBy("snapshot_month")
        .select("roll_direction", "nsf_trailing_3m")
    )
    assert result_df.collect() == [
        ("new_account", 0),
        ("roll_worse", 1),
        ("roll_better", 0),
    ]
    assert (
        january_files and job.output.read([202501_00000]).inputFiles() == january_files
    )


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(StoredTable(spark, tmp_path), ["k"])
    for batch_id, key in enumerate(["'a'", "NULL", "'a'", "'b'", "NULL"]):
        table.upsert(
            spark.sql(f"SELECT CAST({key} AS STRING) AS k, {batch_id} AS v"), batch_id
        )
    assert_same_rows(table.read().collect(), [("a", 2), ("b", 3), (None, 4)])
    table.table.compact()
    assert len(table.table.head().folders) == 1
    assert_same_rows(table.read().collect(), [("a", 2), ("b", 3), (None, 4)])


def test_statements_for_new_months_avoid_redundant_shuffle(
    spark, tmp_path, deliver, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    account_ids = [f"A{i}" for i in range(20)]
    loan_portfolio = portfolio(spark, raw_accounts=map(account, account_ids))
    job = LiveReporting(spark, tmp_path, loan_portfolio.reportable_accounts)
    deliver(job, [statement("2024-12", "A0")], [])
    new_statements = [
        statement(month, account_id, snapshot_month=f"{month}-{day:02d}")
        for account_id in account_ids
        for month in ("2025-01", "2025-02")
        for day in range(1, 26)
    ]
    with measured(spark) as metrics:
        deliver(job, [statement("2024-12", "A1"), *new_statements], [])
    expected_shuffles = 2
    assert metrics.rows_shuffled < (expected_shuffles + 0.5) * len(new_statements)
    assert job.result().count() == len(new_statements) + 2
    assert job.result().filter("roll_direction = 'new_account'").count() == len(
        account_ids
    )
