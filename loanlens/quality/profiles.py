"""Profile incoming feeds for data quality and arrival delay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, when

from loanlens.functions.dates import calendar_months_between
from loanlens.functions.numbers import money_total, coalesce_zero
from loanlens.operators.joins import union_by_name
from loanlens.settings import DEFAULTS, Settings


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per string column and value, adding zero counts so empty tables still appear."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)).alias("column_name"), lit(0).alias("rows")
    )
    return union_by_name([counts, zero_counts]).withColumn(
        "table_name", lit(table_name)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty, space-padded and exact distinct counts for every string column.

    All metrics are derived from value counts, so each table is scanned and shuffled once rather
    than once per column.
    """
    value, row_count = col("value"), col("rows")
    is_padded = value.startswith(" ") | value.endswith(" ")
    counts = union_by_name(_value_counts(name, df) for name, df in tables.items())
    return counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        coalesce_zero(F.sum(when(value.isNull(), row_count))).alias("null_count"),
        coalesce_zero(F.sum(when(value == "", row_count))).alias("empty_count"),
        coalesce_zero(F.sum(when(is_padded, row_count))).alias("padded_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def _arrival_delays(
    feed_name: str, df: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    return df.filter(col(date_column).isNotNull()).select(
        lit(feed_name).alias("feed"),
        calendar_months_between(date_column, "received_at").alias("months_late"),
        col(amount_column).alias("amount"),
    )


def profile_arrivals(
    statements: DataFrame,
    corrections: DataFrame,
    payments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate each staged feed's row count and amount by months from event date to arrival.

    Rows flagged `beyond_period` arrive too late for an incremental run and require a full refresh.
    """
    arrivals = union_by_name(
        [
            _arrival_delays(
                "balances", statements, "snapshot_month", "statement_balance_cad"
            ),
            _arrival_delays(
                "corrections", corrections, "snapshot_month", "statement_balance_cad"
            ),
            _arrival_delays("payments", payments, "payment_date", "payment_amount_cad"),
        ]
    )
    profile = arrivals.groupBy("feed", "months_late").agg(
        count("*").alias("row_count"), money_total("amount").alias("amount_cad")
    )
    feed_window = Window.partitionBy("feed")
    total_rows = F.sum("row_count")
    return profile.withColumns(
        {
            "cumulative_share": total_rows.over(feed_window.orderBy("months_late"))
            / total_rows.over(feed_window),
            "beyond_period": col("months_late") > settings.reprocess_months,
        }
    )
