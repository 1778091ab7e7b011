"""Skew-tolerant event sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from loanlens.functions.dates import epoch_micros
from loanlens.functions.numbers import floor_divide
from loanlens.operators.joins import lookup_join


def sessionize(
    df: DataFrame, key: str, start: str, end: str, gap_micros: int
) -> DataFrame:
    """Replace each row's `start` and `end` (TIMESTAMP_NTZ) with the bounds of its session.

    An interval joins its key's current session if it starts at most `gap_micros` after the latest
    preceding end. Time is bucketed into slots of that length. Intervals starting in the same slot
    always share a session, so only one aggregate row per slot is sorted, however large the key.
    """
    bucketed = df.withColumn("_slot", floor_divide(epoch_micros(start), gap_micros))
    slot_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(start).alias(start), F.max(end).alias(end)
    )

    key_window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(epoch_micros(end)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(key, "_session")
    sessions = (
        slot_bounds.withColumn(
            "_breaks", epoch_micros(start) > prev_max_end + gap_micros
        )
        .withColumn("_session", count_if("_breaks").over(key_window))
        .withColumns(
            {
                start: F.min(start).over(session_window),
                end: F.max(end).over(session_window),
            }
        )
        .select(key, "_slot", start, end)
    )
    return lookup_join(bucketed.drop(start, end), sessions, [key, "_slot"]).select(
        df.columns
    )
