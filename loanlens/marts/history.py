"""SCD Type 2 history of each borrower's score band and active flag, for regulatory lookbacks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanlens.functions.dates import timestamp_ntz_literal
from loanlens.operators.ranking import max_row_per_key
from loanlens.operators.versions import build_scd2_versions

TRACKED_COLUMNS = ("credit_score_band", "is_active")
PROFILE_COLUMNS = (
    "borrower_id",
    "province_code",
    *TRACKED_COLUMNS,
    "is_thin_file",
    "onboarded_at",
)

_PROFILE_RANKING = (*TRACKED_COLUMNS, "province_code", "onboarded_at", "is_thin_file")


def extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        row[0] for row in extracts.select("extract_date").distinct().collect()
    )


def profiles_by_extract(extracts: DataFrame) -> DataFrame:
    """Deduplicate staged extracts by borrower and extract date, keeping the top-ranked row."""
    deduplicated = max_row_per_key(
        extracts, ["borrower_id", "extract_date"], _PROFILE_RANKING
    )
    return deduplicated.select(*PROFILE_COLUMNS, "extract_date")


def profile_versions(
    extracts: DataFrame, dates: Sequence[date], open_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD2 versions from the staged extracts for `dates`, continuing any `open_versions`.

    A new version starts when the score band or the active flag changes, or when a borrower
    reappears after being absent from an extract.
    """
    profiles = profiles_by_extract(
        extracts.filter(col("extract_date").isin(list(dates)))
    )
    return build_scd2_versions(
        profiles, dates, "borrower_id", TRACKED_COLUMNS, open_versions
    )


def snapshot_versions(
    borrowers: DataFrame, snapshot_at: datetime, open_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD2 versions from a snapshot of staged borrowers, using each one's latest record."""
    latest = max_row_per_key(
        borrowers, ["borrower_id"], ["received_at", *_PROFILE_RANKING]
    )
    profiles = latest.select(
        *PROFILE_COLUMNS, timestamp_ntz_literal(snapshot_at).alias("extract_date")
    )
    return build_scd2_versions(
        profiles, [snapshot_at], "borrower_id", TRACKED_COLUMNS, open_versions
    )


def valid_on(as_of: Column) -> Column:
    """Check that `as_of` is between `valid_from` (inclusive) and `valid_to` (exclusive, if set)."""
    return (col("valid_from") <= as_of) & (
        col("valid_to").isNull() | (as_of < col("valid_to"))
    )
