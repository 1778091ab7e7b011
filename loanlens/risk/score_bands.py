"""Point-in-time credit score bands and band migration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    inline,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from loanlens.marts.history import profiles_by_extract, valid_on
from loanlens.operators.joins import lookup_join


def reporting_point_in_time(
    reporting: DataFrame, borrower_history: DataFrame, risk_bands: DataFrame
) -> DataFrame:
    """Join each reporting row to the borrower profile valid at month end, if any."""
    labels = risk_bands.select(
        col("band_name").alias("band_then"), col("risk_label").alias("risk_label_then")
    )
    versions = borrower_history.select(
        "borrower_id",
        "valid_from",
        "valid_to",
        col("credit_score_band").alias("band_then"),
        col("is_active").alias("is_active_then"),
    ).join(labels, "band_then", "left")
    snapshots = reporting.select(
        "snapshot_id",
        "account_id",
        "borrower_id",
        "snapshot_month",
        "credit_score_risk_label",
    )
    valid_at_month_end = valid_on(last_day("snapshot_month"))
    return lookup_join(
        snapshots, versions, ["borrower_id"], "left", where=valid_at_month_end
    ).select(
        *snapshots.columns,
        "valid_from",
        "band_then",
        "is_active_then",
        "risk_label_then",
    )


def band_migration(extracts: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count borrowers by score band transition between consecutive staged extracts.

    `presence` distinguishes borrowers in both extracts from those who entered or left.
    """
    sorted_dates = lit(sorted(dates)).cast("array<date>")
    extract_index = col("run")
    band = col("credit_score_band")
    window = Window.partitionBy("borrower_id").orderBy(extract_index)
    transitions = (
        profiles_by_extract(extracts)
        .withColumn(
            "run", array_position(sorted_dates, col("extract_date")).cast("int")
        )
        .withColumns(
            {
                "stayed": lag(extract_index).over(window) == extract_index - 1,
                "band_before": lag(band).over(window),
                "leaves": ~lead(extract_index)
                .over(window)
                .eqNullSafe(extract_index + 1),
            }
        )
    )
    presence_record = struct(
        extract_index.alias("run"),
        when(col("stayed"), "stayed").otherwise("entered").alias("presence"),
        when(col("stayed"), col("band_before")).alias("from_band"),
        band.alias("to_band"),
    )
    exit_record = struct(
        when(col("leaves"), extract_index + 1).alias("run"),
        lit("left").alias("presence"),
        band.alias("from_band"),
        lit(None).cast("string").alias("to_band"),
    )
    source_keys = ["extract_date", "presence", "from_band"]
    transition_counts = (
        transitions.select(inline(array(presence_record, exit_record)))
        .filter(extract_index.between(2, len(dates)))
        .withColumn("extract_date", element_at(sorted_dates, extract_index))
        .groupBy(*source_keys, "to_band")
        .agg(count("*").alias("borrower_count"))
    )
    source_total = F.sum("borrower_count").over(Window.partitionBy(*source_keys))
    return transition_counts.withColumn("share", col("borrower_count") / source_total)
