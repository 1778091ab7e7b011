"""Explicit input schemas. No types are inferred, and feed values remain strings until staging."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the four feeds, in source file order.
FEED_COLUMNS = {
    "raw_borrowers": (
        "borrower_id",
        "province_code",
        "onboarded_at",
        "credit_score_band",
        "is_active",
    ),
    "raw_accounts": (
        "account_id",
        "borrower_id",
        "product_type",
        "opened_at",
        "closed_at",
        "credit_limit_cad",
        "account_status",
        "cycle_due_day",
    ),
    "raw_monthly_balances": (
        "balance_id",
        "account_id",
        "snapshot_month",
        "statement_balance_cad",
        "credit_limit_cad",
        "utilization_rate",
        "minimum_payment_cad",
        "amount_paid_cad",
        "days_past_due",
    ),
    "raw_payments": (
        "payment_id",
        "account_id",
        "payment_date",
        "payment_amount_cad",
        "payment_method",
        "payment_status",
    ),
}


def _string_schema(feed: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in FEED_COLUMNS[feed]])


def _schema_with_received_at(feed: str) -> StructType:
    return _string_schema(feed).add("received_at", TimestampNTZType())


SCHEMAS = {
    **{feed: _schema_with_received_at(feed) for feed in FEED_COLUMNS},
    "raw_balance_corrections": _schema_with_received_at("raw_monthly_balances"),
    "raw_borrower_extracts": _string_schema("raw_borrowers").add(
        "extract_date", DateType()
    ),
    "risk_bands": (
        StructType()
        .add("band_id", LongType())
        .add("band_name", StringType())
        .add("min_score", IntegerType())
        .add("max_score", IntegerType())
        .add("risk_label", StringType())
    ),
}
