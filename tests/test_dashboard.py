"""Tests for the dashboard JSON export."""

import json
from decimal import Decimal

from loanlens import catalog
from loanlens.dashboard.queries import export_dashboard_json
from tests.comparing import assert_same_rows, connect

ORDER_BY_CLAUSES = {
    "kpis": "total_accounts",
    "delinquency_trend": "month",
    "portfolio_summary": "month, product_type NULLS LAST, dpd_bucket",
    "nsf_trend": "month",
    "province_breakdown": "account_count DESC, province_code NULLS LAST",
}


def get_expected_records(data_dir, dataset):
    sql = f"{catalog.standalone_sql(f'dash_{dataset}')} ORDER BY {ORDER_BY_CLAUSES[dataset]}"
    result = connect(data_dir).sql(sql)
    rows = [
        [float(v) if isinstance(v, Decimal) else v for v in row]
        for row in result.fetchall()
    ]
    return [dict(zip(result.columns, row)) for row in rows]


def test_export_writes_all_datasets_and_overwrites_previous_file(
    spark, awkward_dir, empty_dir, tmp_path
):
    expected = {
        dataset: get_expected_records(awkward_dir, dataset)
        for dataset in ORDER_BY_CLAUSES
    }
    values_df = export_dashboard_json(spark, awkward_dir, output_dir=tmp_path)
    document = json.loads((tmp_path / "data.json").read_bytes())
    assert document == {**expected, "kpis": expected["kpis"][0]}
    assert_same_rows(
        values_df.collect(),
        [
            (
                dataset,
                row_number,
                name,
                *((value, None) if isinstance(value, str) else (None, value)),
            )
            for dataset, records in expected.items()
            for row_number, record in enumerate(records, start=1)
            for name, value in record.items()
        ],
    )

    assert export_dashboard_json(spark, empty_dir, output_dir=tmp_path).count() == 9
    document = json.loads((tmp_path / "data.json").read_bytes())
    assert (
        document["nsf_trend"] == [] and document["kpis"]["delinquency_rate_pct"] is None
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["data.json"]
