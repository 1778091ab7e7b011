"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from loanlens.risk import queries, sketches
from tests.comparing import run_reference_query


def staged(data_dir, table, *columns):
    """Select the given columns from a staging table, dropping rows where any is null."""
    return [
        row for row in run_reference_query(data_dir, table, *columns) if None not in row
    ]


def payments_by_month(data_dir, status=None):
    """Return (payment_month, account_id) for staged payments, optionally filtered by status."""
    rows = run_reference_query(
        data_dir, "stg_payments", "payment_month", "account_id", "payment_status"
    )
    return [row[:2] for row in rows if None not in row[:2] and status in (None, row[2])]


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_paying_accounts_is_within_tolerance(spark, data_dir):
    settled_payments = payments_by_month(data_dir, "settled")
    payers_by_month = defaultdict(set)
    for month, account_id in settled_payments:
        payers_by_month[month.year * 12 + month.month].add(account_id)

    rows = queries.approx_paying_accounts(spark, data_dir).collect()
    assert {row.payment_month: row.settled_rows for row in rows} == Counter(
        m for m, _ in settled_payments
    )
    for row in rows:
        month_index = row.payment_month.year * 12 + row.payment_month.month
        for estimate, lookback in zip(row[2:], (1, 12, month_index)):
            exact_payers = set().union(
                *(
                    ids
                    for m, ids in payers_by_month.items()
                    if month_index - lookback < m <= month_index
                )
            )
            assert estimate == pytest.approx(len(exact_payers), rel=0.05, abs=2)


def test_estimates_ignore_row_order_and_duplicates(spark):
    def estimate_payers(ids_df):
        payments_df = ids_df.select(
            col("id").cast("string").alias("account_id"),
            lit("2025-01-01").cast("date").alias("payment_month"),
            lit(True).alias("is_settled"),
        )
        return sketches.estimate_paying_accounts(
            sketches.monthly_payer_sketches(payments_df)
        ).first()[2:]

    num_accounts = 200_000
    baseline = estimate_payers(spark.range(num_accounts, numPartitions=1))
    assert baseline == estimate_payers(
        spark.range(num_accounts - 1, -1, -1, numPartitions=1)
    )
    assert baseline == estimate_payers(
        spark.range(num_accounts).union(spark.range(500))
    )
    assert baseline[0] == pytest.approx(num_accounts, rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for measure in ("utilization_rate", "statement_balance_cad"):
        columns = ("snapshot_month_key", "dpd_bucket", measure)
        for month, bucket, value in sorted(
            staged(data_dir, "stg_monthly_balances", *columns)
        ):
            values_by_group[month, bucket, measure].append(value)

    rows = sorted(queries.approx_utilization_quantiles(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [
        (*g, p) for g in sorted(values_by_group) for p in (10, 50, 90, 99)
    ]
    for row, next_row in zip(rows, [*rows[1:], rows[0]]):
        values = values_by_group[row[:3]]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        target_rank = row.percentile * len(values) / 100
        tolerance = 0.005 * len(values) + 1
        assert row.value_count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
        assert row.percentile == 99 or row.estimate <= next_row.estimate


def test_approx_heavy_payers_includes_all_frequent_and_no_infrequent_payers(
    spark, data_dir
):
    counts, totals = Counter(), Counter()
    for scope, status in (("all", None), ("returned", "returned")):
        for month, account_id in payments_by_month(data_dir, status):
            quarter = month.replace(month=month.month - (month.month - 1) % 3)
            counts[scope, quarter, account_id] += 1
            totals[scope, quarter] += 1

    rows = queries.approx_heavy_payers(spark, data_dir).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[:2]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:3] for row in rows}
    for row in rows:
        assert row.total_rows == totals[row[:2]]
        assert counts[row[:3]] >= 0.005 * row.total_rows
        assert row.estimated_rows == pytest.approx(
            counts[row[:3]], abs=0.005 * row.total_rows
        )
