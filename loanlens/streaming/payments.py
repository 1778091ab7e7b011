"""Streaming jobs on the payment feed: deduplicated payments, the NSF trend and return rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from loanlens.dashboard.datasets import TRENDS_START_DATE, format_nsf_trend
from loanlens.functions.dates import epoch_micros
from loanlens.functions.numbers import money_total
from loanlens.marts.latest import PAYMENT_RANKING
from loanlens.marts.staging import LOADED_AT, stage_payments
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.sources.schemas import FEED_COLUMNS, SCHEMAS
from loanlens.storage.scratch import materialize
from loanlens.streaming.job import (
    StreamingJob,
    batch_metadata,
    is_first_seen_in_batch,
    is_batch_committed,
)
from loanlens.streaming.sinks import KeyedTable, add_to_counts

_FEED = "raw_payments"
_VALUE_COLUMNS = FEED_COLUMNS[_FEED]
_FIRST_RECEIVED_AT = "first_received_at"


class PaymentIngest(StreamingJob):
    """Deduplicates staged payment rows, keeping the earliest arrival time of each.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains
    every row. New rows are appended and duplicates are dropped. A duplicate with an earlier
    timestamp is appended to the `is_backdating=true` partition, so nothing is rewritten.
    Rows without a payment ID are quarantined in their raw form.
    """

    name = "payments"
    feeds = (_FEED,)
    output_mode = "update"
    output_partition = "is_backdating"

    def transform(self, raw: DataFrame) -> DataFrame:
        earliest = F.min(struct("received_at", LOADED_AT))
        return (
            stage_payments(raw)
            .groupBy(*_VALUE_COLUMNS)
            .agg(
                earliest.alias("earliest"),
                (~is_first_seen_in_batch()).alias("is_backdating"),
            )
            .filter(col("earliest")[LOADED_AT] == current_timestamp())
            .select(
                *_VALUE_COLUMNS,
                col("earliest.received_at").alias(_FIRST_RECEIVED_AT),
                "is_backdating",
            )
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch, batch_metadata(batch_id))

    def result(self) -> DataFrame:
        backdated = (
            self.output.read([True])
            .groupBy(*_VALUE_COLUMNS)
            .agg(F.min(_FIRST_RECEIVED_AT).alias("backdated"))
        )
        payments = lookup_join(
            self.output.read([False]), backdated, _VALUE_COLUMNS, "left"
        )
        return payments.select(
            *_VALUE_COLUMNS,
            least(_FIRST_RECEIVED_AT, "backdated").alias(_FIRST_RECEIVED_AT),
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rows quarantined for a missing payment ID."""
        return self.spark.read.schema(SCHEMAS[_FEED]).parquet(
            f"{self.folder}/quarantine"
        )

    def start(self, raw: DataFrame, **trigger) -> list[StreamingQuery]:
        quarantine_writer = (
            raw.filter(col("payment_id").isNull())
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{self.folder}/quarantine_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        return [
            *super().start(raw, **trigger),
            quarantine_writer.start(f"{self.folder}/quarantine"),
        ]


class NsfTrend(StreamingJob):
    """Maintains the monthly NSF rate, counting each payment once in its latest state.

    The state store holds each payment's top-ranked row, plus its month and NSF flag after its first
    batch. Each batch applies deltas to the monthly counts, so a payment can move between months
    without any month being recomputed. Only the few payments whose month or NSF flag changes in a
    later batch are also stored in the `revisions` table.
    """

    name = "nsf_trend"
    feeds = (_FEED,)
    output_mode = "update"

    def transform(self, raw: DataFrame) -> DataFrame:
        is_nsf = col("is_nsf_return").eqNullSafe(True).alias("is_nsf")
        state_columns = {
            "counted_as": struct(col("payment_month").alias("month"), is_nsf),
            "seniority": -unix_micros(LOADED_AT),
        }
        negated_batch_time = -unix_micros(current_timestamp())
        is_new = col("first.seniority") == negated_batch_time
        previous_state = when(~is_new, col("first.counted_as")).alias("displaced")
        return (
            stage_payments(raw)
            .withColumns(state_columns)
            .groupBy("payment_id")
            .agg(
                F.max(struct(*PAYMENT_RANKING, "seniority", "counted_as")).alias(
                    "winner"
                ),
                F.max(struct("seniority", *PAYMENT_RANKING, "counted_as")).alias(
                    "first"
                ),
                (F.min("counted_as") != F.max("counted_as")).alias("varies"),
            )
            .filter(
                is_new
                | (col("varies") & (col("winner.seniority") == negated_batch_time))
            )
            .select("payment_id", "winner.counted_as", previous_state)
        )

    def _revise(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Upsert revisions, using a payment's last revision, if any, as the state to retract."""
        revisions = KeyedTable(self.table("revisions"), ["payment_id"])
        if not is_batch_committed(revisions.table, batch_id):
            if revisions.table.exists() and not updates.isEmpty():
                existing = revisions.rows_for(updates).selectExpr(
                    "payment_id", "counted_as AS last"
                )
                previous_state = coalesce("last", "displaced").alias("displaced")
                updates = updates.join(existing, "payment_id", "left")
                updates = updates.select("payment_id", "counted_as", previous_state)
            revisions.upsert(updates, batch_id)
        return revisions.last_upsert()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        is_new = col("displaced").isNull()
        states = union_by_name(
            [batch.filter(is_new), self._revise(batch.filter(~is_new), batch_id)]
        )

        def build_delta(state_col: str, sign: int) -> Column:
            return struct(
                col(state_col)["month"].alias("month"),
                lit(sign).alias("total_payments"),
                (col(state_col)["is_nsf"].cast("int") * sign).alias("nsf_count"),
            )

        deltas = inline(
            array(build_delta("counted_as", +1), build_delta("displaced", -1))
        )
        changes = states.select(deltas).filter(col("month") >= TRENDS_START_DATE)
        add_to_counts(self.output, "month", changes, batch_id)

    def result(self) -> DataFrame:
        return format_nsf_trend(self.output.read().filter(col("total_payments") > 0))


class ReturnRateWindows(StreamingJob):
    """Maintains each payment method's return rate over seven-day sliding windows.

    Windows use arrival time, start at every UTC midnight and are upserted whenever they change.
    There is no watermark, so late rows always count; the state is one row per day and method.
    """

    name = "return_rates"
    feeds = (_FEED,)
    output_mode = "update"
    query_conf = {"spark.sql.shuffle.partitions": "4"}
    _KEY = ("period_start", "payment_method")

    def transform(self, raw: DataFrame) -> DataFrame:
        windows = (
            stage_payments(raw)
            .withColumn("arrival", timestamp_micros(epoch_micros("received_at")))
            .groupBy(window("arrival", "7 days", "1 day"), "payment_method")
            .agg(
                count("*").alias("delivery_count"),
                count_if("is_returned").alias("returned_count"),
                money_total("payment_amount_cad", where=col("is_returned")).alias(
                    "returned_cad"
                ),
            )
        )
        start_date = date_from_unix_date(
            (unix_seconds("window.start") / 86_400).cast("int")
        )
        rate = col("returned_count") / col("delivery_count")
        return_rates = windows.select(
            start_date.alias("period_start"), "*", rate.alias("return_rate")
        )
        return return_rates.drop("window")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        KeyedTable(self.output, self._KEY).upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return KeyedTable(self.output, self._KEY).read()
