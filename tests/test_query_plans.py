"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanlens import Portfolio, catalog
from loanlens.marts.warehouse import Warehouse
from loanlens.operators.joins import lookup_join
from loanlens.plans.reporting_runs import update_reporting
from loanlens.storage.table import StoredTable
from tests.building import account, payment, statement, write_tables
from tests.comparing import get_final_plan
from tests.measuring import measured

QUERIES = catalog.queries()


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    """Disable automatic broadcast joins so queries are planned as if every table were large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")


def get_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle, excluding reused exchanges."""
    return re.findall(r"[+:]- Exchange hashpartitioning\((?:coalesce\()?(\w+)", plan)


def test_reporting_shuffles_statements_once(spark, small_dir):
    plan = get_final_plan(Portfolio.open(spark, small_dir).reporting)
    statement_shuffles = 1
    account_shuffles = 1
    payment_shuffles_by_month_and_account = 2
    expected = (
        statement_shuffles + account_shuffles + payment_shuffles_by_month_and_account
    )
    assert get_shuffle_keys(plan).count("account_id") == expected
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_rollup_prunes_unused_inputs_and_pushes_down_filters(spark, small_dir):
    with measured(spark) as planning_metrics:
        curve_df = QUERIES["vintage_curve"](spark, small_dir)
    plan = get_final_plan(curve_df)
    assert planning_metrics.jobs == 0
    assert "raw_payments" not in plan and "Window" not in plan
    assert "minimum_payment_cad" not in plan
    assert "PushedFilters: [IsNotNull(balance_id), IsNotNull(account_id)" in plan


def test_statements_are_not_broadcast_based_on_size_estimate(
    spark, small_dir, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    Portfolio.open(spark, small_dir).positions.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [account_id" in plan
        and "BroadcastHashJoin [account_id" not in plan
    )


@pytest.mark.parametrize(
    "name", ["rolling_lookback", "dash_nsf_trend", "dash_portfolio_summary"]
)
def test_date_lower_bounds_are_pushed_down(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\((payment_date|snapshot_month),20", plan
    )


@pytest.mark.parametrize("name", ["top_exposures_by_province", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["dash_delinquency_trend", "dash_kpis", "portfolio_cube"]
)
def test_distinct_counts_avoid_expand_operator(spark, small_dir, name):
    assert "Expand" not in get_final_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "exposure_concentration",
        "signal_backtest",
        "audit_sample",
        "delinquency_forecast",
    ],
)
def test_statements_are_scanned_once(spark, small_dir, name):
    assert (
        get_final_plan(QUERIES[name](spark, small_dir)).count("raw_monthly_balances")
        <= 1
    )


def test_lookup_join_splits_skewed_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    id_col = col("id")
    skewed_df = spark.range(60_000).withColumn(
        "k", when(id_col % 9 > 0, 0).otherwise(id_col)
    )
    lookup_df = (
        spark.range(1000)
        .groupBy((id_col % 100).alias("k"))
        .agg(F.max(id_col).alias("v"))
    )
    assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_df, lookup_df, ["k"], "left")
    )


@pytest.mark.parametrize("name", ["run_checks", "check_not_null"])
def test_checks_run_reporting_joins_once(spark, small_dir, name):
    with measured(spark) as metrics:
        QUERIES[name](spark, small_dir).collect()
    final_plans = "".join(
        re.split("== Initial Plan ==|\n\n", plan)[0] for plan in metrics.plans
    )
    statement_account_joins = 1
    account_borrower_joins = 1
    assert (
        final_plans.count("Join Inner")
        == statement_account_joins + account_borrower_joins
    )


def test_merge_shuffle_volume_does_not_grow_with_history(spark, tmp_path):
    def count_shuffled_rows(years):
        account_ids = [f"A{i}" for i in range(20)]
        months = [
            f"{2025 - offset}-{month:02d}"
            for offset in range(years)
            for month in range(1, 13)
        ]
        statements = [
            statement(month, account_id)
            for account_id in account_ids
            for month in months
        ]
        payments = [
            payment(payment_date=row["snapshot_month"]) | row for row in statements
        ]
        data_dir = write_tables(
            tmp_path / str(years),
            raw_accounts=map(account, account_ids),
            raw_monthly_balances=statements,
            raw_payments=payments,
            raw_balance_corrections=[
                statement(month, days_past_due="9") for month in months[:12]
            ],
        )
        loan_book = Portfolio.open(spark, data_dir)
        table = Warehouse(spark, data_dir).reporting()
        update_reporting(table, loan_book.as_known_on(date(2025, 9, 30)))
        with measured(spark) as metrics:
            update_reporting(table, loan_book.corrected())
        return metrics.rows_shuffled

    assert 0 < count_shuffled_rows(10) <= 1.02 * count_shuffled_rows(1)


def test_merge_does_not_shuffle_duplicate_keys_to_one_task(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(10))
    with measured(spark) as metrics:
        table.merge(spark.range(50_000).select((col("id") * 0).alias("id")), "id")
    assert metrics.rows_shuffled < 100 and table.read().count() == 50_009


def test_initial_load_parses_each_feed_once(spark, tmp_path):
    feeds = {
        "raw_monthly_balances": [statement("2025-12")],
        "raw_payments": [payment()],
    }
    data_dir = write_tables(tmp_path, **feeds)
    with measured(spark) as metrics:
        update_reporting(
            Warehouse(spark, data_dir).reporting(), Portfolio.open(spark, data_dir)
        )
    for amount_col in ("statement_balance_cad", "payment_amount_cad"):
        assert sum(f"RLIKE({amount_col}" in plan for plan in metrics.plans) == 1


def test_merge_skips_anti_join_for_fully_replaced_partition(spark, tmp_path):
    def create_values_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(k, month, v)")

    table = StoredTable(spark, tmp_path, "month")
    table.replace(create_values_df("('a', 1, 10), (NULL, 1, 20)"))
    with measured(spark) as metrics:
        table.merge(
            create_values_df("('a', 1, 11), (NULL, 1, 21), ('b', 2, 30)"),
            "k",
            keys_move=False,
        )
    assert not any("LeftAnti" in plan for plan in metrics.plans)
    table.merge(
        create_values_df("('a', 1, 12), ('a', 1, 13), ('b', 2, 31)"),
        "k",
        keys_move=False,
    )
    assert sorted(row.v for row in table.read().collect()) == [12, 13, 21, 31]


def test_reporting_keys_are_hashed_after_final_shuffle_and_written_with_zstd(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, raw_monthly_balances=[statement()])
    table = Warehouse(spark, data_dir).reporting()
    with measured(spark) as metrics:
        update_reporting(table, Portfolio.open(spark, data_dir), full_refresh=True)
    assert metrics.plans[-1].index("REBALANCE_PARTITIONS") < metrics.plans[-1].index(
        "md5("
    )
    assert [path.endswith(".zstd.parquet") for path in table.read().inputFiles()] == [
        True
    ]
