"""Build and export monthly trade lines, the per-account records reported to credit bureaus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    call_function,
    col,
    concat,
    lit,
    lpad,
    translate,
    when,
)

from loanlens.functions.credit import ALL_BUCKETS
from loanlens.functions.dates import calendar_months_between
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.csv_export import export_csv
from loanlens.storage.scratch import materialize, transient_scratch

_MASTER_COLUMNS = (
    "borrower_id",
    "province_code",
    "product_type",
    "opened_at",
    "closed_at",
    "account_status",
)
_STATEMENT_COLUMNS = ("statement_balance_cad", "credit_limit_cad", "days_past_due")
TRADE_LINE_COLUMNS = (
    "account_id",
    *_MASTER_COLUMNS,
    *_STATEMENT_COLUMNS,
    "high_balance_cad",
    "payment_history",
)

# Payment history codes: "-" for a month with no statement, then one per entry in ALL_BUCKETS.
_HISTORY_CODES = "-012345U"
_HISTORY_YEARS = 2


def _payment_history(months_ago: Column) -> Column:
    """Aggregate statements into a payment history string, one character per month, newest first.

    Each year is packed into an integer with one hex digit per month, so an account's history can
    be built with plain sums and shuffled as two integers.
    """
    bucket_index = array_position(lit(list(ALL_BUCKETS)), col("dpd_bucket"))
    shifted = call_function("shiftleft", bucket_index, (11 - months_ago % 12) * 4)
    packed_years = [
        F.sum(when(months_ago.between(12 * year, 12 * year + 11), shifted).otherwise(0))
        for year in range(_HISTORY_YEARS)
    ]
    hex_digits = concat(*[lpad(F.hex(packed), 12, "0") for packed in packed_years])
    return translate(hex_digits, "01234567", _HISTORY_CODES)


def build_trade_lines(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one trade line for each account with a statement in the report month.

    `withheld` is null for reportable lines, otherwise unknown_account or unknown_borrower.
    """
    months_ago = calendar_months_between("statement_month", lit(settings.as_of))
    is_report_month = col("statement_month") == settings.report_month
    histories = (
        latest_statements.filter(col("statement_month") <= settings.report_month)
        .groupBy("account_id")
        .agg(
            bool_or(is_report_month).alias("is_reported"),
            *[
                F.max(when(is_report_month, col(name))).alias(name)
                for name in _STATEMENT_COLUMNS
            ],
            F.max("statement_balance_cad").alias("high_balance_cad"),
            _payment_history(months_ago).alias("payment_history"),
        )
        .filter("is_reported")
    )
    borrower_known = col("borrower_known")
    withheld_reason = when(borrower_known.isNull(), "unknown_account").when(
        ~borrower_known, "unknown_borrower"
    )
    accounts = account_master.select("account_id", *_MASTER_COLUMNS, borrower_known)
    return histories.join(accounts, "account_id", "left").select(
        *TRADE_LINE_COLUMNS, withheld_reason.alias("withheld")
    )


def month_folder(base_dir: str, settings: Settings = DEFAULTS) -> str:
    """Return the report month's subdirectory of `base_dir`."""
    return f"{base_dir}/{settings.report_month:%Y-%m}"


def write_withheld_lines(
    trade_lines: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Write withheld trade lines for follow-up, outside the directory delivered to the bureau."""
    withheld = trade_lines.filter(col("withheld").isNotNull())
    export_csv(withheld, month_folder(f"{output_dir}/withheld", settings))


def export_trade_lines(
    trade_lines: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export reportable trade lines as CSV, replacing the month's directory, and return them."""
    with transient_scratch(trade_lines.sparkSession):
        trade_lines = materialize(trade_lines)
        write_withheld_lines(trade_lines, output_dir, settings)
        reportable = trade_lines.filter(col("withheld").isNull()).drop("withheld")
        return export_csv(reportable, month_folder(output_dir, settings))
