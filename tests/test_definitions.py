"""Tests that each query with an SQL definition returns the same result as that SQL."""

import pytest

from loanlens import catalog
from tests.comparing import assert_matches_sql, connect

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.definitions()]
SINGLE_RUN_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if not name.startswith("stream_")
    and "reporting_by_run" not in catalog.standalone_sql(name)
]


def check(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    assert_matches_sql(result_df, connect(data_dir), catalog.standalone_sql(query_name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert connect(awkward_dir).sql(catalog.standalone_sql(name)).fetchall()
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SINGLE_RUN_QUERIES)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    check(spark, name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_all",
        "dash_kpis",
        "dpd_distribution_latest",
        "check_accepted_ranges",
        "raw_column_profile",
        "loss_exposure_rollforward",
        "audit_extract",
        "publish_catalog_tables",
        "quarantine_failing_rows",
        "borrower_snapshot_runs",
        "stream_credit_reporting",
        "stream_return_sessions",
        "stream_pending_resolution",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "late_arrival_profile",
        "payments_incremental_window",
        "stream_return_rate_windows",
        "stream_pending_resolution",
    ],
)
def test_matches_sql_in_time_zone_with_daylight_saving(
    spark, set_conf, awkward_dir, name
):
    set_conf("spark.sql.session.timeZone", "America/Vancouver")
    check(spark, name, awkward_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
