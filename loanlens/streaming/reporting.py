"""Incremental updates to the reporting table from the statement and payment streams."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_union,
    col,
    collect_set,
    concat,
    explode,
    sort_array,
)

from loanlens.functions.dates import month_key
from loanlens.marts import features
from loanlens.marts.reporting import (
    REPORTING_COLUMNS,
    derived_columns,
    reporting_rows,
    with_audit_columns,
)
from loanlens.marts.staging import stage_payments, stage_statements
from loanlens.marts.warehouse import MONTH_KEY, new_run_id
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import materialize
from loanlens.storage.table import StoredTable
from loanlens.streaming.job import StreamingJob, batch_metadata
from loanlens.streaming.sinks import NUM_BUCKETS_KEY, hash_bucket, append_idempotently

_MAX_BUCKETS = 100_000
_STATEMENT_COLUMNS = ("account_id", *features.STATEMENT_ORDER, MONTH_KEY)
_PAYMENT_COLUMNS = (
    "account_id",
    "payment_month",
    "payment_amount_cad",
    "is_settled",
    "is_returned",
    "is_nsf_return",
)


def _partition_key(num_buckets: int) -> Column:
    """Build the partition key: the month as YYYYMM followed by a five-digit account bucket."""
    return col(MONTH_KEY).cast("long") * _MAX_BUCKETS + hash_bucket(
        "account_id", num_buckets
    )


def _needed_months(months_col: str, lookback: int) -> Column:
    """Select the array's months from `changed_from` onward, plus the last `lookback` before it."""
    prior_months = F.filter(months_col, lambda month: month < col("changed_from"))
    lookback_months = F.slice(sort_array(prior_months, asc=False), 1, lookback)
    return concat(lookback_months, array_except(months_col, prior_months))


class LiveReporting(StreamingJob):
    """Keeps the reporting table identical to a full rebuild, however late rows arrive.

    An input row affects only its own account's reporting rows, from its month onward. Those rows
    depend on one prior statement and two prior months of payments, and the state store tracks the
    months in which each account has either. Statements, payment totals and the output are
    partitioned by month and account bucket, so a micro-batch reads and rewrites only the partitions
    it needs. Affected rows are recomputed with the batch pipeline's logic and merged on
    `snapshot_id`. All rows of the current batch are needed, so only earlier batches are filtered.
    """

    name = "reporting"
    feeds = ("raw_monthly_balances", "raw_payments")
    output_mode = "update"
    output_partition = "cell"
    accounts_per_bucket = 2_000_000

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        accounts: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        """Initialize the job with `accounts`, the static output of `reportable_accounts`."""
        super().__init__(spark, output_dir, settings)
        self.accounts = accounts

    def transform(
        self, raw_statements: DataFrame, raw_payments: DataFrame
    ) -> DataFrame:
        payments = stage_payments(raw_payments).dropna(subset=_PAYMENT_COLUMNS[:2])
        events = union_by_name(
            [
                stage_statements(raw_statements, self.settings).select(
                    *_STATEMENT_COLUMNS
                ),
                payments.select(
                    *_PAYMENT_COLUMNS, month_key("payment_month").alias(MONTH_KEY)
                ),
            ]
        )
        account_months = events.groupBy("account_id").agg(
            collect_set(month_key("snapshot_month")).alias("statement_months"),
            collect_set(month_key("payment_month")).alias("payment_months"),
        )
        return union_by_name([account_months, events])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        log_table = self.table("log", "cell")
        num_buckets = (
            log_table.head().notes.get(NUM_BUCKETS_KEY) or self._bucket_count()
        )
        totals = features.monthly_payment_totals(
            batch_df.dropna(subset="payment_month")
        )
        incoming_dfs = [
            batch_df.dropna(subset="balance_id").select(*_STATEMENT_COLUMNS),
            totals.withColumn(MONTH_KEY, month_key("payment_month")),
        ]
        partition_key = _partition_key(num_buckets)
        append_idempotently(
            log_table,
            union_by_name(incoming_dfs).withColumn("cell", partition_key),
            batch_id,
            {NUM_BUCKETS_KEY: num_buckets},
        )

        affected_accounts = materialize(self._touched(batch_df))
        history = log_table.read_delivered()
        if log_table.head().version > 1:
            history = history.unionByName(
                materialize(self._context(log_table, affected_accounts, partition_key))
            )
        run_id = new_run_id()
        updates = with_audit_columns(
            self._recompute(history, affected_accounts), run_id, self.settings
        )
        self.output.merge(
            updates.withColumn("cell", partition_key),
            "snapshot_id",
            batch_metadata(batch_id),
            keys_move=False,
            derived=derived_columns(run_id, self.settings),
        )

    def _bucket_count(self) -> int:
        return min(
            math.ceil((self.accounts.count() or 1) / self.accounts_per_bucket),
            _MAX_BUCKETS,
        )

    @staticmethod
    def _touched(batch_df: DataFrame) -> DataFrame:
        """Return each affected account, its earliest changed month and the `months` to read."""
        months = array_union(
            _needed_months("statement_months", 1),
            _needed_months("payment_months", features.TRAILING_PAYMENT_MONTHS - 1),
        )
        account_months = batch_df.select(
            "account_id", "statement_months", "payment_months"
        ).dropna()
        changes = batch_df.groupBy("account_id").agg(
            F.min(MONTH_KEY).alias("changed_from")
        )
        affected_accounts = changes.join(account_months.hint("merge"), "account_id")
        return affected_accounts.select(
            "account_id", "changed_from", months.alias("months")
        )

    @staticmethod
    def _context(
        log_table: StoredTable, affected_accounts: DataFrame, partition_key: Column
    ) -> DataFrame:
        """Read the rows logged by earlier batches for the months the affected accounts need."""
        partitions = (
            affected_accounts.withColumn(MONTH_KEY, explode("months"))
            .select(partition_key)
            .distinct()
        )
        history = log_table.read_earlier(row[0] for row in partitions.collect())
        start_months = affected_accounts.select(
            "account_id", array_min("months").alias("needed_from")
        )
        is_needed = col(MONTH_KEY) >= col("needed_from")
        return lookup_join(
            history, start_months, ["account_id"], "left_semi", is_needed
        )

    def _recompute(self, history: DataFrame, affected_accounts: DataFrame) -> DataFrame:
        changed_from = col("changed_from")
        # Each account has few logged totals, so the aggregation and window can share one shuffle.
        partial_totals = history.dropna(subset="payment_month").repartition(
            "account_id"
        )
        totals = features.combine_payment_totals(partial_totals)
        enriched_df = features.enrich_statements(
            history.dropna(subset="balance_id"),
            self.accounts.join(affected_accounts.drop("months"), "account_id"),
            features.with_trailing_nsf(totals),
            self.settings,
        )
        return reporting_rows(
            enriched_df.filter(col(MONTH_KEY) >= changed_from), self.settings
        )

    def result(self) -> DataFrame:
        return self.output.read().select(*REPORTING_COLUMNS)
