"""Build type 2 slowly changing dimensions (SCD2) from a series of full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType


def build_scd2_versions(
    extracts: DataFrame,
    extract_dates: Sequence[date],
    key: str,
    tracked_cols: Sequence[str],
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Convert full extracts into SCD2 versions with `valid_from`, `valid_to` and `is_current`.

    `extracts` has one row per key and `extract_date`, and `extract_dates` lists those dates. A
    version is closed on the first date its key is missing or any of `tracked_cols` changes.
    Untracked columns keep the version's initial values. `open_versions` from earlier extracts are
    extended or closed and included in the result. Dates may also be TIMESTAMP_NTZ values.

    Needs one shuffle for any number of extracts, with at most one row per key and extract.
    """
    attributes = [name for name in extracts.columns if name != "extract_date"]
    iso_dates = lit(
        [extract_date.isoformat() for extract_date in sorted(extract_dates)]
    )
    date_array = iso_dates.cast(ArrayType(extracts.schema["extract_date"].dataType))
    records = extracts.select(
        *attributes,
        col("extract_date").alias("valid_from"),
        array_position(date_array, col("extract_date")).cast("int").alias("_run"),
    )
    if open_versions is not None:
        open_records = open_versions.select(
            *attributes, "valid_from", lit(0).alias("_run")
        )
        records = records.unionByName(open_records)

    window = Window.partitionBy(key).orderBy("_run")
    run = col("_run")
    state = struct(*tracked_cols)
    matches_prev = (lag(run).over(window) == run - 1) & (
        lag(state).over(window) == state
    )
    matches_next = (lead(run).over(window) == run + 1) & (
        lead(state).over(window) == state
    )
    boundaries = records.withColumns(
        {
            "_begins": ~matches_prev.eqNullSafe(True),
            "_ends": ~matches_next.eqNullSafe(True),
        }
    ).filter(col("_begins") | col("_ends"))

    last_run = when(col("_ends"), run).otherwise(lead(run).over(window))
    versions = boundaries.withColumn(
        "valid_to", try_element_at(date_array, last_run + 1)
    )
    return versions.filter("_begins").select(
        *attributes,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
