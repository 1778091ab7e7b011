"""Builders for raw test rows. Each returns a valid row whose fields a test can override."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens import Feeds, Portfolio
from loanlens.settings import DEFAULTS
from loanlens.sources.schemas import SCHEMAS

DEFAULT_RECEIVED_AT = datetime(2025, 1, 31, 20)

RISK_BANDS = [
    dict(zip(SCHEMAS["risk_bands"].names, band))
    for band in [
        (1, "poor", 0, 499, "high"),
        (2, "fair", 500, 599, "medium_high"),
        (3, "good", 600, 699, "medium"),
        (4, "very_good", 700, 799, "low_medium"),
        (5, "excellent", 800, 999, "low"),
    ]
]


def borrower(borrower_id="B1", **changes):
    return {
        "borrower_id": borrower_id,
        "province_code": "ON",
        "onboarded_at": "2022-01-01",
        "credit_score_band": "good",
        "is_active": "True",
        "received_at": DEFAULT_RECEIVED_AT,
        **changes,
    }


def borrower_extract(day, borrower_id="B1", **changes):
    return borrower(borrower_id, extract_date=date.fromisoformat(day), **changes)


def account(account_id="A1", **changes):
    return {
        "account_id": account_id,
        "borrower_id": "B1",
        "product_type": "CREDIT_LINE",
        "opened_at": "2024-01-15",
        "closed_at": "",
        "credit_limit_cad": "1000",
        "account_status": "current",
        "cycle_due_day": "15",
        "received_at": DEFAULT_RECEIVED_AT,
        **changes,
    }


def statement(month="2025-01", account_id="A1", **changes):
    return {
        "balance_id": f"{account_id}-{month}",
        "account_id": account_id,
        "snapshot_month": f"{month}-01",
        "statement_balance_cad": "100.00",
        "credit_limit_cad": "1000",
        "utilization_rate": "0.1000",
        "minimum_payment_cad": "25.00",
        "amount_paid_cad": "25.00",
        "days_past_due": "0",
        "received_at": datetime.fromisoformat(f"{month}-28"),
        **changes,
    }


def payment(payment_id="P1", **changes):
    return {
        "payment_id": payment_id,
        "account_id": "A1",
        "payment_date": "2025-01-15",
        "payment_amount_cad": "25.00",
        "payment_method": "eft",
        "payment_status": "settled",
        "received_at": DEFAULT_RECEIVED_AT,
        **changes,
    }


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_raw_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def _with_default_tables(tables):
    defaults = {
        "raw_borrowers": [borrower()],
        "raw_accounts": [account()],
        "risk_bands": RISK_BANDS,
    }
    return {**dict.fromkeys(SCHEMAS, ()), **defaults, **tables}


def portfolio(spark, settings=DEFAULTS, **tables):
    """Build a portfolio from the given raw rows, defaulting to borrower B1 with account A1."""
    raw_dfs = {
        name: create_raw_df(spark, name, rows)
        for name, rows in _with_default_tables(tables).items()
    }
    return Portfolio(Feeds(spark, frames=raw_dfs), settings)


def write_tables(output_dir, **tables):
    """Write the raw tables to `output_dir` as Parquet, using the same defaults as `portfolio`."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in _with_default_tables(tables).items():
        pq.write_table(
            create_arrow_table(name, rows), Path(output_dir, f"{name}.parquet")
        )
    return str(output_dir)
