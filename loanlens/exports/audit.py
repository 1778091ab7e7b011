"""Audit exports: the full reporting table with control totals, and a stratified sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    least,
    lit,
    md5,
    when,
    year,
)

from loanlens.functions.numbers import money_total
from loanlens.operators.joins import union_by_name
from loanlens.operators.ranking import top_n_per_key
from loanlens.storage.csv_export import ExportFolder, read_csv, write_csv
from loanlens.storage.scratch import materialize

SAMPLE_SIZE = 50

_CONTROL_TOTALS = {
    "total_balance_cad": "statement_balance_cad",
    "total_shortfall_cad": "payment_shortfall_cad",
    "total_loss_exposure_cad": "estimated_loss_exposure_cad",
}


class ControlTotalError(RuntimeError):
    """Raised when the exported files do not reconcile with their source table."""


def _province_folder() -> Column:
    """Return the province partition value, hashing nonstandard codes to keep it path-safe."""
    code = col("province_code")
    return (
        when(code.isNull(), "missing")
        .when(code.rlike(r"\A[A-Z]{2}\z"), code)
        .otherwise(concat(lit("other-"), md5(code)))
    )


def _aggregate_by_extract(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, control totals and `extra_aggs` per year and province."""
    return rows.groupBy(
        year("snapshot_month").alias("report_year"), "province_code"
    ).agg(
        count("*").alias("row_count"),
        *[
            money_total(source_col).alias(name)
            for name, source_col in _CONTROL_TOTALS.items()
        ],
        *extra_aggs,
    )


def build_manifest(rows: DataFrame) -> DataFrame:
    """Build a manifest from reporting rows, with counts, totals and the ID range per extract."""
    return _aggregate_by_extract(
        rows,
        count_distinct("account_id").alias("account_count"),
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("last_snapshot_id"),
    ).select(
        "report_year",
        "province_code",
        "row_count",
        "account_count",
        *_CONTROL_TOTALS,
        "first_snapshot_id",
        "last_snapshot_id",
    )


def verify_manifest(manifest: DataFrame, reporting: DataFrame) -> None:
    """Raise `ControlTotalError` unless every extract's row count and totals match `reporting`."""
    expected = _aggregate_by_extract(reporting)
    combined = union_by_name([expected, manifest.select(expected.columns)])
    mismatch = (
        combined.groupBy(expected.columns).count().filter(col("count") != 2).first()
    )
    if mismatch:
        extract = (mismatch.report_year, mismatch.province_code)
        raise ControlTotalError(
            f"the files of extract {extract} differ from the reporting table"
        )


def write_extracts(reporting: DataFrame, folder: str) -> DataFrame:
    """Write stored reporting rows as CSV partitioned by year and province; return the manifest.

    The manifest is computed from the files and reconciled with the table before it is written and
    the export is published, so a manifest always describes a complete set of files. A large
    province can be written by multiple tasks.
    """
    spark = reporting.sparkSession
    export_folder = ExportFolder(spark, folder)
    staging_dir = export_folder.new_edition()
    partition_cols = {
        "report_year": year("snapshot_month"),
        "province": _province_folder(),
    }
    rebalanced = reporting.withColumns(partition_cols).hint(
        "rebalance", *partition_cols
    )
    write_csv(rebalanced, f"{staging_dir}/extracts", folders=list(partition_cols))

    exported_rows = read_csv(spark, f"{staging_dir}/extracts", reporting.schema)
    manifest = materialize(build_manifest(exported_rows))
    verify_manifest(manifest, reporting)
    write_csv(manifest.coalesce(1), f"{staging_dir}/manifest")
    export_folder.release(staging_dir)
    return read_csv(spark, f"{export_folder.path}/manifest", manifest.schema)


def stratified_sample(reporting: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample up to `size` snapshots per year and DPD bucket, and add sampling weights.

    The snapshots with the smallest IDs are selected. IDs are hashes, so the sample is effectively
    random, and an auditor can reproduce it without a seed.
    """
    strata = ["report_year", "dpd_bucket"]
    with_year = reporting.withColumn("report_year", year("snapshot_month"))
    population = with_year.select(
        *strata, "snapshot_id", "account_id", "snapshot_month"
    ).distinct()
    sizes = population.groupBy(*strata).agg(count("*").alias("stratum_size"))
    sample = top_n_per_key(population, strata, ["snapshot_id"], size, "draw_no").join(
        sizes, strata
    )
    return sample.withColumn(
        "weight", col("stratum_size") / least("stratum_size", lit(size))
    )
