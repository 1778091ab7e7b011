"""Detect rows that have arrived in a feed since the previous run.

Feeds are expected to be append-only, with new rows having a later `received_at`. This is verified
with a checksum over previously processed rows, which requires a scan but no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from loanlens.storage.table import CommitMetadata


class FeedChanges(NamedTuple):
    """A feed's `new_rows` (None if prior rows cannot be verified) and the `notes` to commit."""

    new_rows: DataFrame | None
    notes: CommitMetadata


def detect_feed_changes(metadata: CommitMetadata, raw: DataFrame) -> FeedChanges:
    """Compare a feed against the watermark and checksum in the previous run's `metadata`."""
    received_at = col("received_at")
    watermark = lit(metadata.get("seen_through")).cast("timestamp_ntz")
    is_processed = (received_at <= watermark) | received_at.isNull()
    hash_inputs = [
        expr for name in raw.columns for expr in (col(name), col(name).isNull())
    ]
    hashed = raw.select(
        received_at, shiftright(xxhash64(*hash_inputs), 32).alias("hash")
    )
    processed_checksum, full_checksum, new_watermark = hashed.agg(
        F.sum(when(is_processed, col("hash"))),
        F.sum("hash"),
        F.max(received_at).cast("string"),
    ).first()
    checksum_matches = (
        processed_checksum is not None
        and processed_checksum == metadata.get("checksum")
    )
    new_rows = raw.filter(~is_processed) if checksum_matches else None
    return FeedChanges(
        new_rows, {"seen_through": new_watermark, "checksum": full_checksum}
    )
