"""Export trade lines as fixed-width credit bureau files with control totals.

A submission is split into numbered volumes of bounded size, written in parallel. Each volume is a
self-contained file: a header record, detail records sorted by account ID, and a trailer record with
control totals that let the receiver verify completeness. The trailer also counts the volume's
withheld lines, and how many of those did not fit the record layout. The layouts are specific to
this library; to meet a particular bureau's specification, define different field lists.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    position,
    raise_error,
    substring,
    when,
    xxhash64,
)

from loanlens.exports.fixed_width import Field, RecordLayout
from loanlens.exports.tradelines import month_folder, write_withheld_lines
from loanlens.functions.columns import translate_code
from loanlens.functions.numbers import money_total, coalesce_zero
from loanlens.operators.joins import union_by_name
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.csv_export import ExportFolder
from loanlens.storage.scratch import materialize

RECORD_LENGTH = 200
LINES_PER_VOLUME = 1_000_000

# Product and account status code mappings, with a default for unmapped values.
_PRODUCT_CODES = {"CREDIT_BUILDING": "CB", "CREDIT_LINE": "CL", "PREPAID_SECURED": "PS"}
_STATUS_CODES = {
    "current": "OK",
    "delinquent_30": "30",
    "delinquent_60": "60",
    "delinquent_90": "90",
    "charged_off": "CO",
    "closed": "CL",
}
_DEFAULT_CODE = "XX"
_DOES_NOT_FIT_REASON = "does_not_fit"

HEADER = RecordLayout(
    "H",
    RECORD_LENGTH,
    (
        Field("reporter_id", 20),
        Field("report_month", 8, "date"),
        Field("as_of", 8, "date"),
        Field("volume", 7, "count"),
        Field("volume_count", 7, "count"),
    ),
)
DETAIL = RecordLayout(
    "D",
    RECORD_LENGTH,
    (
        Field("account_id", 32),
        Field("borrower_id", 32),
        Field("province", 2),
        Field("product", 2),
        Field("status", 2),
        Field("opened_at", 8, "date"),
        Field("closed_at", 8, "date"),
        Field("credit_limit_cad", 13, "money"),
        Field("high_balance_cad", 13, "money"),
        Field("statement_balance_cad", 13, "money"),
        Field("settled_in_month_cad", 18, "money"),
        Field("last_payment_date", 8, "date"),
        Field("days_past_due", 11, "count"),
        Field("payment_history", 24),
    ),
)
TRAILER = RecordLayout(
    "T",
    RECORD_LENGTH,
    (
        Field("detail_count", 13, "count"),
        Field("past_due_count", 13, "count"),
        Field("total_balance_cad", 23, "money"),
        Field("total_limit_cad", 23, "money"),
        Field("withheld_count", 13, "count"),
        Field("misfit_count", 13, "count"),
    ),
)


def build_detail_records(
    trade_lines: DataFrame, latest_payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the encoded `record` to each trade line, marking lines that do not fit as `withheld`."""
    payment_date = col("payment_date")
    province = col("province_code")
    payment_summary = (
        latest_payments.filter(
            (col("payment_status") == "settled") & (payment_date <= settings.as_of)
        )
        .groupBy("account_id")
        .agg(
            F.max(payment_date).alias("last_payment_date"),
            money_total(
                "payment_amount_cad", where=payment_date >= settings.report_month
            ).alias("settled"),
        )
    )
    enriched = trade_lines.join(payment_summary, "account_id", "left").withColumns(
        {
            "province": when(province.rlike(r"\A[A-Z]{2}\z"), province).otherwise(
                _DEFAULT_CODE
            ),
            "product": translate_code("product_type", _PRODUCT_CODES, _DEFAULT_CODE),
            "status": translate_code("account_status", _STATUS_CODES, _DEFAULT_CODE),
            "settled_in_month_cad": coalesce_zero("settled"),
        }
    )
    encoded = enriched.select(*trade_lines.columns, DETAIL.encode().alias("record"))
    overflow_reason = when(col("record").isNull(), _DOES_NOT_FIT_REASON)
    return encoded.withColumn("withheld", coalesce("withheld", overflow_reason))


def _frames(
    records: DataFrame, num_volumes: int, reporter_id: str, settings: Settings
) -> DataFrame:
    """Build the header and trailer records for every volume, including empty volumes."""
    is_reported = col("withheld").isNull()
    volume_ids = records.sparkSession.range(1, num_volumes + 1, numPartitions=1).toDF(
        "volume"
    )
    control_totals = (
        union_by_name([records, volume_ids])
        .groupBy("volume")
        .agg(
            count(when(is_reported, col("record"))).alias("detail_count"),
            count_if(is_reported & (col("days_past_due") > 0)).alias("past_due_count"),
            money_total("statement_balance_cad", where=is_reported).alias(
                "total_balance_cad"
            ),
            money_total("credit_limit_cad", where=is_reported).alias("total_limit_cad"),
            count("withheld").alias("withheld_count"),
            count_if(col("withheld") == _DOES_NOT_FIT_REASON).alias("misfit_count"),
            lit(reporter_id).alias("reporter_id"),
            lit(settings.report_month).alias("report_month"),
            lit(settings.as_of).alias("as_of"),
            lit(num_volumes).alias("volume_count"),
        )
    )
    overflow_error = raise_error("a header or trailer value does not fit its field")
    record_exprs = [
        coalesce(layout.encode(), overflow_error) for layout in (HEADER, TRAILER)
    ]
    return control_totals.select("volume", explode(array(record_exprs)).alias("record"))


def write_submission(
    records: DataFrame,
    output_dir: str,
    reporter_id: str,
    settings: Settings = DEFAULTS,
    lines_per_volume: int = LINES_PER_VOLUME,
) -> str:
    """Write the report month's submission from `build_detail_records` and return its path."""
    records = materialize(records)
    is_reported = col("withheld").isNull()
    num_volumes = max(1, ceil(records.filter(is_reported).count() / lines_per_volume))
    with_volume = records.withColumn(
        "volume", pmod(xxhash64("account_id"), num_volumes) + 1
    )
    details = with_volume.filter(is_reported)
    control_records = _frames(with_volume, num_volumes, reporter_id, settings)

    export_folder = ExportFolder(
        records.sparkSession, month_folder(output_dir, settings)
    )
    version_path = export_folder.new_edition()
    record_types = "".join(layout.record_type for layout in (HEADER, DETAIL, TRAILER))
    record_type_order = position(substring("record", 1, 1), lit(record_types))
    sorted_records = (
        union_by_name([control_records, details.select(control_records.columns)])
        .repartition(num_volumes, "volume")
        .sortWithinPartitions("volume", record_type_order, "record")
    )
    sorted_records.write.option("maxRecordsPerFile", 0).partitionBy("volume").text(
        f"{version_path}/volumes"
    )
    write_withheld_lines(records.drop("record"), output_dir, settings)
    export_folder.release(version_path)
    return export_folder.path


def read_submission(spark: SparkSession, version_path: str) -> DataFrame:
    """Read a submission as one row per line, with `volume`, `record_type` and `record` columns."""
    lines = spark.read.schema("value string, volume int").text(
        f"{version_path}/volumes"
    )
    record = col("value")
    return lines.select(
        "volume", record.substr(1, 1).alias("record_type"), record.alias("record")
    )
