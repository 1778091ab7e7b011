"""Incremental sinks whose write cost scales with batch size rather than table size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from loanlens.operators.joins import broadcast_if_small, union_by_name
from loanlens.storage.table import CommitMetadata, StoredTable
from loanlens.streaming.job import batch_metadata, is_batch_committed

BUCKET = "bucket"
NUM_BUCKETS_KEY = "buckets"

_WRITTEN_IN_BATCH = "written_in_batch"


def append_idempotently(
    table: StoredTable,
    df: DataFrame,
    batch_id: int,
    metadata: CommitMetadata | None = None,
) -> None:
    """Append `df` unless a previous attempt already committed this batch."""
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_metadata(batch_id) | (metadata or {}))


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket index for the `key` column."""
    return pmod(xxhash64(key), lit(num_buckets))


class KeyedTable:
    """A merge-on-read table: upserts only append, and reads return the latest row per `key`."""

    def __init__(self, table: StoredTable, key: Sequence[str]) -> None:
        self.table = table
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        metadata: CommitMetadata | None = None,
        superseding: Iterable[object] = (),
    ) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        versioned_df = df.withColumn(_WRITTEN_IN_BATCH, lit(batch_id))
        self.table.append(
            versioned_df, batch_metadata(batch_id) | (metadata or {}), superseding
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.table.read())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the given keys. Uses a full scan, so best for small tables."""
        lookup_keys = broadcast_if_small(keys_df.select(self.key))
        return self._newest(self.table.read().join(lookup_keys, self.key, "left_semi"))

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the most recent upsert."""
        return self.table.read_delivered().drop(_WRITTEN_IN_BATCH)

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(
            [name for name in df.columns if name not in (*self.key, _WRITTEN_IN_BATCH)]
        )
        latest_df = df.groupBy(self.key).agg(
            max_by(values, _WRITTEN_IN_BATCH).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")


class BucketedTable:
    """A table with one row per `key`, partitioned into hash buckets by the `BUCKET` column.

    A batch reads and rewrites only the buckets containing its keys. Once those average twice
    `bucket_rows`, the table is rebucketed, keeping bucket size independent of table size.
    """

    def __init__(self, table: StoredTable, key: str, bucket_rows: int) -> None:
        self.table = table
        self.key = key
        self.bucket_rows = bucket_rows

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        keys_df = keys_df.select(self.key).distinct()
        buckets = (
            keys_df.select(hash_bucket(self.key, self._buckets())).distinct().collect()
        )
        return self.table.read(row[0] for row in buckets).join(
            keys_df, self.key, "left_semi"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        num_buckets = self._buckets()
        metadata = batch_metadata(batch_id)
        self.table.merge(
            df.withColumn(BUCKET, hash_bucket(self.key, num_buckets)),
            self.key,
            metadata,
        )
        affected_buckets = self.table.head().delivered_partitions
        load_factor = self.table.read(affected_buckets).count() / (
            max(len(affected_buckets), 1) * self.bucket_rows
        )
        if load_factor >= 2:
            num_buckets = math.ceil(num_buckets * load_factor)
            rebucketed_df = self.table.read().withColumn(
                BUCKET, hash_bucket(self.key, num_buckets)
            )
            self.table.replace(rebucketed_df, metadata | {NUM_BUCKETS_KEY: num_buckets})

    def _buckets(self) -> int:
        return self.table.head().notes.get(NUM_BUCKETS_KEY, 1)


def add_to_counts(
    table: StoredTable, key: str, deltas: DataFrame, batch_id: int
) -> None:
    """Add `deltas`, which may be negative, to a small table of counts by `key`."""
    count_columns = [name for name in deltas.columns if name != key]
    combined_df = union_by_name([table.read(), deltas]) if table.exists() else deltas
    totals = combined_df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    table.replace(totals.coalesce(1), batch_metadata(batch_id))
