"""Evaluate the models on holdout data or against reference computations."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from loanlens import Portfolio
from loanlens.marts.warehouse import Warehouse
from loanlens.scoring import anomalies, queries, segments
from loanlens.scoring.cases import default_cases
from loanlens.scoring.default_model import default_features
from loanlens.scoring.next_balance import fit_next_balance
from loanlens.scoring.return_model import return_features
from loanlens.scoring.scorecard import Scorecard, BinnedFeature
from tests.building import account, payment, portfolio, statement, write_tables
from tests.comparing import assert_same_rows, column, run_reference_query

MODELS = {
    "default": (queries.default_probability_model, "default_model_cases", 0.82),
    "payment_return": (queries.payment_return_model, "return_model_cases", 0.70),
}


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("name", MODELS)
def test_holdout_auc_and_calibration(spark, large_dir, tmp_path, name):
    query, reference_query, min_auc = MODELS[name]
    rows = query(spark, large_dir, output_dir=tmp_path).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_reference_query(large_dir, reference_query)
    )
    labels, scores = (np.array([row[index] for row in rows]) for index in (-2, -1))
    assert compute_roc_auc(labels, scores) >= min_auc
    assert 1 / 1.5 <= scores.mean() / labels.mean() <= 1.5

    metrics = (
        Warehouse(spark, tmp_path).table("models", f"{name}_quality").read().first()
    )
    assert metrics.auc == pytest.approx(compute_roc_auc(labels, scores))
    assert metrics.predicted_rate == pytest.approx(scores.mean())


@pytest.mark.parametrize("name", MODELS)
def test_edge_cases_are_scored_deterministically(spark, set_conf, awkward_dir, name):
    query, reference_query, _ = MODELS[name]
    rows = sorted(query(spark, awkward_dir).collect())
    assert_same_rows(
        [row[:-1] for row in rows], run_reference_query(awkward_dir, reference_query)
    )
    assert all(0 <= row[-1] <= 1 for row in rows)
    set_conf("spark.sql.shuffle.partitions", "3")
    assert sorted(query(spark, awkward_dir).collect()) == rows


@pytest.mark.parametrize("case_count", [0, 1000])
def test_scorecard_fits_without_positive_labels(spark, case_count):
    training_df = spark.range(case_count).withColumn("bad", lit(False))
    scorecard = Scorecard.fit(training_df, [BinnedFeature("id", edges=(500,))], "bad")
    probability = scorecard.score(spark.range(1), "chance").first().chance
    assert probability < 0.01 if case_count else probability == pytest.approx(0.5)


def test_default_features_do_not_leak_future_data(spark, awkward_dir):
    loan_book = Portfolio.open(spark, awkward_dir)
    cutoff = date(2024, 6, 30)

    def collect_features(statements_df, payments_df):
        features_df = default_features(
            default_cases(statements_df, payments_df), loan_book.account_master
        )
        return (
            features_df.where(col("statement_month") <= cutoff)
            .drop("defaulted")
            .collect()
        )

    past_statements_df = loan_book.latest_statements.where(
        col("statement_month") <= cutoff
    )
    past_payments_df = loan_book.latest_payments.where(col("payment_date") <= cutoff)
    full_history_features = collect_features(
        loan_book.latest_statements, loan_book.latest_payments
    )
    assert_same_rows(
        collect_features(past_statements_df, past_payments_df), full_history_features
    )


def test_return_features_exclude_same_day_payments_and_same_month_statement(spark):
    loan_book = portfolio(
        spark,
        raw_monthly_balances=[statement("2025-01", days_past_due="40")],
        raw_payments=[
            payment("P1", payment_date="2025-01-31", payment_status="returned"),
            payment("P2", payment_date="2025-01-31"),
            payment("P3", payment_date="2025-02-01"),
        ],
    )
    features_df = return_features(
        loan_book.latest_payments, loan_book.latest_statements
    )
    actual_df = features_df.orderBy("payment_id").select(
        "days_since_return", "last_days_past_due"
    )
    assert actual_df.collect() == [(None, None), (None, None), (1, 40)]


def test_next_balance_matches_reference_least_squares_fit(spark, awkward_dir):
    training_pdf = pd.DataFrame(run_reference_query(awkward_dir, "next_balance_cases"))
    expected = []
    for product, group in training_pdf.groupby(0):
        values = group.iloc[:, 1:].to_numpy(float)
        coefficients, squared_error, *_ = np.linalg.lstsq(values[:, :-1], values[:, -1])
        if len(group) >= 100:
            rmse = float(np.sqrt(squared_error[0] / len(group)))
            expected.append((product, len(group), *coefficients.tolist(), rmse))
    assert expected
    assert_same_rows(queries.next_balance_model(spark, awkward_dir).collect(), expected)


def test_next_balance_fit_is_null_when_rank_deficient(spark):
    rng = Random(3)
    statements = [
        statement(
            f"2025-{month:02d}",
            statement_balance_cad=str(rng.randrange(900)),
            amount_paid_cad=str(rng.randrange(90)),
        )
        for month in range(1, 13)
    ]
    loan_book = portfolio(spark, raw_monthly_balances=statements)
    models_df = fit_next_balance(
        loan_book.latest_statements, loan_book.account_master, min_cases=11
    )
    assert models_df.collect() == [("CREDIT_LINE", 11, None, None, None, None, None)]


def spread(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def compute_reference_inertia(points, n_init=30):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(points, segments.SEGMENTS, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == k].mean(0) for k in set(labels)])
        best_inertia = min(best_inertia, spread(points, labels))
    return best_inertia


def test_segments_have_low_inertia_and_are_ordered_by_utilization(
    spark, medium_dir, tmp_path
):
    rows = queries.behaviour_segments(spark, medium_dir, output_dir=tmp_path).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_reference_query(medium_dir, "behaviour_profiles")
    )

    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert spread(points, labels) <= 1.1 * compute_reference_inertia(points)
    centroids_df = Warehouse(spark, tmp_path).table("models", "segment_centres").read()
    assert column(centroids_df, "segment", "mean_utilization") == [0, 1, 2, 3, 4]
    assert (
        column(centroids_df, "account_count", "segment") == np.bincount(labels).tolist()
    )


def test_large_portfolio_segments_have_low_inertia_and_are_partition_invariant(
    spark, tmp_path
):
    points = np.random.default_rng(1).beta([2, 0.5, 0.4], [3, 1, 2], (50_000, 3))
    profiles_df = spark.createDataFrame(
        pd.DataFrame(points, columns=segments.FEATURE_COLUMNS)
    )
    centroids_table = Warehouse(spark, tmp_path).table("models", "segment_centres")
    baseline, repartitioned = (
        np.array(
            sorted(
                segments.segment_accounts(
                    profiles_df.repartition(n), centroids_table
                ).collect()
            )
        )
        for n in (2, 7)
    )
    assert (baseline == repartitioned).all()
    reference_inertia_per_point = compute_reference_inertia(points[:3000]) / 3000
    assert spread(
        baseline[:, :3], baseline[:, 3]
    ) <= 1.1 * reference_inertia_per_point * len(points)


def test_segmentation_is_deterministic(spark, set_conf, small_dir):
    rows = sorted(queries.behaviour_segments(spark, small_dir).collect())
    set_conf("spark.sql.shuffle.partitions", "3")
    assert sorted(queries.behaviour_segments(spark, small_dir).collect()) == rows


def test_segment_count_is_limited_by_distinct_profiles(spark, tmp_path, empty_dir):
    rates = {"A1": "0.9", "A2": "0.1", "A3": "0.9"}
    statements = [
        statement(f"2025-{month:02d}", account_id, utilization_rate=rate)
        for account_id, rate in rates.items()
        for month in range(1, 7)
    ]
    data_dir = write_tables(tmp_path, raw_monthly_balances=statements)
    assert column(
        queries.behaviour_segments(spark, data_dir), "segment", "account_id"
    ) == [1, 0, 1]
    assert queries.behaviour_segments(spark, empty_dir).isEmpty()


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng, payments, statements = Random(4), [], []
    for account_id in [*(f"A{i}" for i in range(200)), "burst", "overpaid"]:
        for month in ("2025-01", "2025-02", "2025-03"):
            amount = (
                "30000" if account_id == "overpaid" else str(rng.randrange(25, 300))
            )
            statements.append(statement(month, account_id, amount_paid_cad=amount))
            fields = {
                "account_id": account_id,
                "payment_date": f"{month}-10",
                "payment_amount_cad": amount,
            }
            payments.append(payment(f"{account_id}{month}", **fields))
    payments += [
        payment(f"X{n}", account_id="burst", payment_status="pending")
        for n in range(30)
    ]
    payments += [
        payment("Y1", account_id=None),
        payment("Y2", account_id="new", payment_date=None),
    ]
    tables = {"raw_monthly_balances": statements, "raw_payments": payments}
    data_dir = write_tables(tmp_path, raw_accounts=[account()], **tables)

    rows = queries.payment_anomaly_scores(spark, data_dir).collect()
    leads = {row.account_id: row.main_reason for row in rows if row.is_lead}
    assert leads == {"burst": "payment_bursts", "overpaid": "payment_beyond_limit"}
    log_features = np.log1p(
        np.array([[row[name] for name in anomalies.REASONS] for row in rows], float)
    )
    non_constant = log_features[:, np.nanstd(log_features, 0) > 0]
    clipped_z_scores = np.nan_to_num(
        (non_constant - np.nanmean(non_constant, 0)) / np.nanstd(non_constant, 0)
    ).clip(0)
    assert len(rows) == 203
    assert [row.anomaly_score for row in rows] == pytest.approx(
        np.linalg.norm(clipped_z_scores, axis=1)
    )


def test_anomaly_scores_rank_confirmed_fraud_higher(spark, large_dir):
    scores_pdf = queries.payment_anomaly_scores(spark, large_dir).toPandas()
    fraud_pdf = pd.read_parquet(f"{large_dir}/fraud_cases.parquet")
    is_fraud = scores_pdf.account_id.isin(
        fraud_pdf.account_id[fraud_pdf.outcome.str.lower() == "confirmed"]
    )
    assert compute_roc_auc(is_fraud, scores_pdf.anomaly_score) >= 0.7
    assert is_fraud[scores_pdf.is_lead].mean() >= 3 * is_fraud.mean()
