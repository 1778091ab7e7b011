"""Streaming monitors for stalled pending payments and bursts of returned payments.

Both jobs use `received_at` as event time and accept arbitrarily late data. Their history is
partitioned by month, so a batch reads only as far back as its own rows require. No state value
holds a list, so the cost of a hot key, such as a pooled account or a repeatedly resent payment,
stays proportional to its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from loanlens.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    month_key,
)
from loanlens.functions.numbers import floor_divide
from loanlens.marts.staging import stage_payments
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.operators.sessions import sessionize
from loanlens.storage.scratch import materialize
from loanlens.storage.table import StoredTable
from loanlens.streaming.job import StreamingJob, batch_metadata, is_batch_committed
from loanlens.streaming.sinks import KeyedTable, append_idempotently

PENDING_TIMEOUT_HOURS = 168
BURST_GAP_HOURS = 240

_CLOCK_METADATA_KEY = "clock"
_REOPENED_MONTHS_METADATA_KEY = "reopened_months"


def _hours_interval(hours: int) -> Column:
    return make_dt_interval(hours=lit(hours))


def _deadline() -> Column:
    return col("pending_at") + _hours_interval(PENDING_TIMEOUT_HOURS)


def _is_within_deadline() -> Column:
    return col("outcome.received_at").between(col("pending_at"), _deadline())


class PendingResolution(StreamingJob):
    """Tracks each pending payment until it settles, is returned, or becomes overdue after a week.

    The state store holds each payment's earliest pending time and earliest outcome, which resolves
    nearly every case. Only when an outcome precedes the pending event are later outcomes looked up,
    in the partitions of the `outcomes` log that cover that week. Every batch re-evaluates waiting
    payments against the maximum event time seen so far.
    """

    name = "pending_payments"
    feeds = ("raw_payments",)
    output_mode = "update"
    output_partition = "is_waiting"

    def transform(self, raw_df: DataFrame) -> DataFrame:
        # On a timestamp tie, min() picks the return because "returned" sorts before "settled".
        is_terminal = col("is_settled") | col("is_returned")
        outcome = when(is_terminal, struct("received_at", "payment_status"))
        payments = stage_payments(raw_df).withColumn("outcome", outcome)
        states = payments.groupBy("payment_id").agg(
            F.min(when(col("is_pending"), col("received_at"))).alias("pending_at"),
            F.min("outcome").alias("outcome"),
            F.max("received_at").alias("last_heard"),
        )
        return union_by_name(
            [states, payments.filter(is_terminal).select("payment_id", "outcome")]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        log_table = self.table("outcomes", "arrival_month")
        events = batch_df.filter(col("last_heard").isNull()).select(
            "payment_id", "outcome"
        )
        events = events.withColumn("arrival_month", month_key("outcome.received_at"))
        append_idempotently(log_table, events, batch_id)

        is_out_of_order = col("outcome.received_at") < col("pending_at")
        boundary_months = map(month_key, ("pending_at", _deadline()))
        month_sets = (
            collect_set(when(is_out_of_order, month)) for month in boundary_months
        )
        previous_max_time = lit(self.output.head().notes.get(_CLOCK_METADATA_KEY)).cast(
            "timestamp_ntz"
        )
        max_time_expr = greatest(F.max("last_heard"), previous_max_time).cast("string")
        max_event_time, lookup_months = batch_df.agg(
            max_time_expr, array_union(*month_sets)
        ).first()

        updates = batch_df.dropna(subset="pending_at").select(
            "payment_id", "pending_at", "outcome"
        )
        candidate_dfs = [
            updates.withColumn("outcome", when(_is_within_deadline(), col("outcome")))
        ]
        if lookup_months:
            out_of_order_df = updates.filter(is_out_of_order).drop("outcome")
            candidate_dfs.append(
                lookup_join(
                    log_table.read(lookup_months),
                    out_of_order_df,
                    ["payment_id"],
                    where=_is_within_deadline(),
                )
            )
        if self.output.exists():
            candidate_dfs.append(self.output.read([True]))
        resolutions = self._resolve(
            union_by_name(candidate_dfs), lit(max_event_time).cast("timestamp_ntz")
        )
        self._payments().upsert(
            resolutions,
            batch_id,
            {_CLOCK_METADATA_KEY: max_event_time},
            superseding=[True],
        )

    def result(self) -> DataFrame:
        return self._payments().read().drop("is_waiting")

    def _payments(self) -> KeyedTable:
        return KeyedTable(self.output, ["payment_id"])

    @staticmethod
    def _resolve(candidates: DataFrame, max_event_time: Column) -> DataFrame:
        elapsed_micros = epoch_micros("outcome.received_at") - epoch_micros(
            "pending_at"
        )
        unresolved_status = when(max_event_time > _deadline(), "overdue").otherwise(
            "waiting"
        )
        return (
            candidates.groupBy("payment_id")
            .agg(
                F.min("pending_at").alias("pending_at"),
                F.min("outcome").alias("outcome"),
            )
            .select(
                "payment_id",
                "pending_at",
                coalesce("outcome.payment_status", unresolved_status).alias(
                    "resolution"
                ),
                floor_divide(elapsed_micros, MICROS_PER_SECOND).alias(
                    "seconds_to_resolve"
                ),
            )
            .withColumn("is_waiting", col("resolution") == "waiting")
        )


class ReturnBursts(StreamingJob):
    """Sessionizes each account's returned payments into bursts with gaps of at most ten days.

    A distinct count over a session window would collect an entire burst into a single value.
    Instead, the `members` table stores one row per payment per burst, partitioned by the burst's
    end month. A batch rewrites only the months its earliest return could affect and any later ones.
    """

    name = "return_bursts"
    feeds = ("raw_payments",)
    output_partition = "end_month"
    _BURST = ("account_id", "started_at", "ended_at")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        returns = stage_payments(raw_df).filter(
            col("is_returned") & col("account_id").isNotNull()
        )
        interval_bounds = [
            col("received_at").alias(name) for name in ("started_at", "ended_at")
        ]
        return returns.select(
            "account_id", *interval_bounds, "payment_id", "is_nsf_return"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        members_table = self.table("members", "end_month")
        if not is_batch_committed(members_table, batch_id):
            self._extend(members_table, batch_df, batch_id)
        bursts = (
            members_table.read_delivered()
            .groupBy(*self._BURST, "end_month")
            .agg(
                count("*").alias("return_count"),
                count_if("is_nsf_return").alias("nsf_count"),
            )
            .filter(col("return_count") > 1)
        )
        self.output.append(
            bursts,
            batch_metadata(batch_id),
            members_table.head().notes[_REOPENED_MONTHS_METADATA_KEY],
        )

    def _extend(
        self, members_table: StoredTable, intervals: DataFrame, batch_id: int
    ) -> None:
        earliest_end = F.min("started_at") - _hours_interval(BURST_GAP_HOURS)
        min_end_month = intervals.agg(month_key(earliest_end)).first()[0]
        reopened_months = [
            month
            for month in members_table.partitions()
            if min_end_month and int(month) >= min_end_month
        ]
        if reopened_months:
            intervals = union_by_name(
                [intervals, members_table.read(reopened_months).drop("end_month")]
            )
        sessionized_df = (
            sessionize(intervals, *self._BURST, BURST_GAP_HOURS * MICROS_PER_HOUR)
            .groupBy(*self._BURST, "payment_id")
            .agg(bool_or("is_nsf_return").alias("is_nsf_return"))
            .withColumn("end_month", month_key("ended_at"))
        )
        members_table.append(
            sessionized_df,
            batch_metadata(batch_id) | {_REOPENED_MONTHS_METADATA_KEY: reopened_months},
            reopened_months,
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("end_month")
