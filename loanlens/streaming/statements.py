"""Streaming jobs on the statement feed: delinquency trend and per-account delinquency status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from loanlens.dashboard.datasets import (
    TRENDS_START_DATE,
    format_delinquency_trend,
    delinquency_count_conditions,
)
from loanlens.functions.columns import alias_columns
from loanlens.functions.credit import dpd_bucket
from loanlens.functions.dates import month_start, calendar_months_between
from loanlens.marts.latest import STATEMENT_RANKING
from loanlens.marts.staging import stage_statements
from loanlens.operators.joins import union_by_name
from loanlens.operators.ranking import max_row_per_key
from loanlens.streaming.job import StreamingJob, is_first_seen_in_batch
from loanlens.streaming.sinks import BUCKET, BucketedTable, add_to_counts

_SOURCE_TABLE = "raw_monthly_balances"


class DelinquencyTrend(StreamingJob):
    """Maintains the dashboard's exact distinct account counts per month and delinquency bucket.

    The state store tracks which counts already include each account for each month. There is no
    watermark, because a statement must update its month no matter how late it arrives.
    """

    name = "delinquency_trend"
    feeds = (_SOURCE_TABLE,)
    output_mode = "update"

    def transform(self, raw_df: DataFrame) -> DataFrame:
        increments = {
            name: is_first_seen_in_batch(where=condition).cast("long")
            for name, condition in delinquency_count_conditions().items()
        }
        return (
            stage_statements(raw_df, self.settings)
            .filter(col("snapshot_month") >= TRENDS_START_DATE)
            .groupBy(month_start("snapshot_month").alias("month"), "account_id")
            .agg(*alias_columns(increments))
            .drop("account_id")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        add_to_counts(self.output, "month", batch_df, batch_id)

    def result(self) -> DataFrame:
        return format_delinquency_trend(self.output.read())


class AccountDelinquencyStatus(StreamingJob):
    """Maintains each account's latest statement and count of consecutive delinquent months.

    A late-arriving statement can fill a gap anywhere in the history, so each account's row stores
    its top-ranked statement for every month. A batch touches only its accounts' hash buckets.
    """

    name = "account_standing"
    feeds = (_SOURCE_TABLE,)
    output_partition = BUCKET
    accounts_per_bucket = 500_000

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return stage_statements(raw_df, self.settings).select(
            "account_id",
            month_start("snapshot_month").alias("statement_month"),
            *STATEMENT_RANKING,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        accounts_table = BucketedTable(
            self.output, "account_id", self.accounts_per_bucket
        )
        candidate_dfs = [batch_df]
        if self.output.exists():
            candidate_dfs.append(
                accounts_table.rows_for(batch_df).select("account_id", inline("months"))
            )
        statement = struct("statement_month", *STATEMENT_RANKING)
        histories = (
            max_row_per_key(
                union_by_name(candidate_dfs),
                ["account_id", "statement_month"],
                STATEMENT_RANKING,
            )
            .groupBy("account_id")
            .agg(sort_array(collect_list(statement), asc=False).alias("months"))
        )
        accounts_table.upsert(self._standing(histories), batch_id)

    def _standing(self, histories: DataFrame) -> DataFrame:
        """Derive each account's delinquency status from its `months` array, sorted latest first."""
        months = col("months")
        latest, previous = months[0], get(months, 1)

        def extends_streak(statement: Column, index: Column) -> Column:
            is_consecutive = (
                calendar_months_between(
                    statement.statement_month, latest.statement_month
                )
                == index
            )
            return is_consecutive & (statement.days_past_due > 0).eqNullSafe(True)

        in_streak = array_append(F.transform(months, extends_streak), False)
        previous_bucket = dpd_bucket(previous.days_past_due, self.settings)
        output_fields = ("statement_month", "statement_balance_cad", "days_past_due")
        return histories.select(
            "account_id",
            *[latest[name].alias(name) for name in output_fields],
            dpd_bucket(latest.days_past_due, self.settings).alias("dpd_bucket"),
            when(previous.isNotNull(), previous_bucket).alias("prev_dpd_bucket"),
            size(months).alias("months_reported"),
            (array_position(in_streak, False) - 1)
            .cast("int")
            .alias("delinquent_streak"),
            months,
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("months", BUCKET)
