"""Shared support for streaming jobs: directory layout, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from loanlens.marts.staging import LOADED_AT
from loanlens.marts.warehouse import Warehouse
from loanlens.session import configured
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.schemas import SCHEMAS
from loanlens.storage.scratch import transient_scratch
from loanlens.storage.table import StoredTable

_BATCH_ID_KEY = "batch_id"

# Some jobs keep state for every key indefinitely, which requires a disk-backed state store.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed_stream(
    spark: SparkSession, feed: str, path: str, **options: str
) -> DataFrame:
    """Stream a feed's Parquet files from `path`, passing `options` to Spark's file source."""
    reader = spark.readStream.schema(SCHEMAS[feed]).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def is_first_seen_in_batch(where: Column | None = None) -> Column:
    """Return a streaming aggregate that is true if the key first appears in this micro-batch.

    If `where` is given, only staged rows matching it are considered. In a stream, both
    `current_timestamp` and the load time of the batch's rows equal the batch timestamp, which Spark
    logs and reuses on replay. Unlike `dropDuplicates`, this combines duplicates before the shuffle.
    """
    loaded_at = col(LOADED_AT) if where is None else when(where, col(LOADED_AT))
    batch_time = current_timestamp()
    return F.min(loaded_at).eqNullSafe(batch_time) & F.max(loaded_at).eqNullSafe(
        batch_time
    )


def batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the metadata that records a batch ID in the same commit as the batch's rows."""
    return {_BATCH_ID_KEY: batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether an earlier, interrupted attempt already committed the batch to the table."""
    last_batch_id = table.head().notes.get(_BATCH_ID_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.folder.path} is ahead of the stream; is its checkpoint lost?"
        )
    return last_batch_id == batch_id


class StreamingJob(ABC):
    """Base class for streaming jobs that update tables and can be stopped safely at any time.

    A job's tables and checkpoint are stored under `streams/<name>` in the warehouse `output_dir`.
    On restart, Spark replays the unfinished batch. Each table records its last committed batch ID,
    and `output` is written last, so every batch is applied exactly once to every table.

    Attributes:
        name: The job name, used for its directory and on the command line.
        feeds: The raw tables that the job reads as streams.
        output_mode: Spark's output mode for `transform`.
        output_partition: The partition column of `output`, if any.
        query_conf: Spark settings that apply only to this job's query.
        compact_at: The number of small directories in a partition that triggers compaction.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    output_partition: ClassVar[str | None] = None
    query_conf: ClassVar[dict[str, str]] = {}
    compact_at: ClassVar[int] = 16

    def __init__(
        self, spark: SparkSession, output_dir: str | None, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = f"{Warehouse(spark, output_dir).folder}/streams/{self.name}"
        self.settings = settings
        self._tables: dict[str, StoredTable] = {}
        self.output = self.table("output", self.output_partition)

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return the job's table called `name`, registering it on first use."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.folder}/{name}", partition_by
            )
        return self._tables[name]

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one raw stream per entry in `feeds`."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch from `transform` to the job's tables, committing `output` last."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it is already committed, then compact the job's tables."""
        if is_batch_committed(self.output, batch_id):
            # Spark commits a batch's state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with transient_scratch(self.spark):
                self.absorb(batch, batch_id)
        for table in self._tables.values():
            table.compact(self.compact_at)

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job. Without a `trigger`, process all available data and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        default_conf = {
            k: v
            for k, v in _STATE_STORE_CONF.items()
            if not self.spark.conf.get(k, None)
        }
        with configured(self.spark, {**default_conf, **self.query_conf}):
            return [writer.foreachBatch(self.write_batch).start()]
