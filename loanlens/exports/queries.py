"""Export queries over a directory of raw tables.

Files are written to the `exports` layer of `output_dir`, or by default to a new directory in the
shared scratch space. Results are read back from the exported files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.exports import audit, submission, tradelines
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.reporting import with_audit_columns
from loanlens.marts.warehouse import Warehouse, new_run_id
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import materialize


def _export_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{Warehouse(spark, output_dir).folder}/exports/{name}"


def bureau_tradeline_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each account's status and two years of payment history as CSV for credit bureaus."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    trade_lines = tradelines.build_trade_lines(
        portfolio.latest_statements, portfolio.account_master, settings
    )
    folder = _export_folder(spark, output_dir, "tradelines")
    return tradelines.export_trade_lines(trade_lines, folder, settings)


def bureau_submission_file(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    reporter_id: str = "UNASSIGNED",
) -> DataFrame:
    """Write trade lines as fixed-width volumes with control totals, and return their records."""
    portfolio = Portfolio.open(spark, data_dir, settings)
    trade_lines = tradelines.build_trade_lines(
        portfolio.latest_statements, portfolio.account_master, settings
    )
    records = submission.build_detail_records(
        trade_lines, portfolio.latest_payments, settings
    )
    folder = _export_folder(spark, output_dir, "submissions")
    submission_path = submission.write_submission(
        records, folder, reporter_id, settings
    )
    return submission.read_submission(spark, submission_path)


def audit_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all reporting rows as CSV by year and province, and return the verified manifest."""
    rows = Portfolio.open(spark, data_dir, settings).reporting
    reporting = materialize(with_audit_columns(rows, new_run_id(), settings))
    return audit.write_extracts(reporting, _export_folder(spark, output_dir, "audit"))


def audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic audit sample of up to 50 account-months per year and DPD bucket."""
    return audit.stratified_sample(Portfolio.open(spark, data_dir, settings).positions)
