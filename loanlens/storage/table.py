"""Versioned Parquet tables with atomic commits and snapshot isolation.

Plain Parquet has no MERGE, and a failed in-place overwrite corrupts the table. Instead, Spark
writes each change to a new directory, and a small commit file then lists the directories that make
up the table:

    <table>/data/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/commits/<version>.json

Nothing is ever deleted. `StoredTable.superseded_folders` lists candidates for a retention job.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType, StructType

from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.storage.files import Folder

CommitMetadata = dict[str, Any]
DerivedColumns = Mapping[str, Column]

# IDs and hashes make up most of the data. They lack the repeated sequences that Snappy relies on.
_CODEC = "zstd"


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table at one version.

    Attributes:
        version: The commit number, starting at 1; 0 means the table does not exist yet.
        schema: The table schema, in Spark's JSON representation.
        partition_by: The partition column, if any.
        folders: The data directories in this snapshot.
        delivered: The data directories holding the incoming rows of the last write.
        notes: Metadata that writers committed with the data, such as their completed runs.
    """

    version: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    delivered: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def delivered_partitions(self) -> set[str]:
        """The partition values, as strings, that received incoming rows in this commit."""
        return {_partition_of(folder) for folder in self.delivered}


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]


def _generation_of(folder: str) -> int:
    """Return how many times the rows in a data directory have been compacted."""
    return int(re.match(r"write=(?:g(\d+)-)?", folder)[1] or 0)


def _filter_by_partition(folders: Iterable[str], values: Iterable[object]) -> list[str]:
    partition_values = {str(value).lower() for value in values}
    return [folder for folder in folders if _partition_of(folder) in partition_values]


def _merge_schemas(base: Commit, incoming: StructType) -> StructType:
    """Append new columns to the committed schema, rejecting type changes to existing columns."""
    schema = StructType.fromJson(base.schema)
    for column in incoming:
        if column.name not in schema.names:
            schema.add(column.name, column.dataType)
        elif (
            schema[column.name].dataType.simpleString()
            != column.dataType.simpleString()
        ):
            raise ValueError(
                f"column {column.name} changed its type; replace the table instead"
            )
    return schema


class StoredTable:
    """A table at `path`, optionally partitioned by a boolean, integer or lowercase string column.

    The partition column must not contain nulls. Only writers need to specify it. `approve` is a
    pre-commit hook, called once the data is written but not yet visible; raising aborts the commit.

    A writer can pass expressions for columns `derived` from a row's other columns. These are
    computed after the rows have been clustered by partition, so they are never shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        approve: Callable[[Commit], None] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._approve = approve
        self._last_seen: Commit | None = None

    def commit_at(self, version: int) -> Commit:
        """Load the commit with the given `version`."""
        return Commit(**json.loads(self.folder.read_text(_commit_file(version))))

    def head(self) -> Commit:
        """Return the latest commit. The log is listed once; later calls probe for new versions."""
        if self._last_seen is None:
            versions = [
                int(name.removesuffix(".json")) for name in self.folder.names("commits")
            ]
            self._last_seen = self.commit_at(max(versions)) if versions else Commit()
        while self.folder.has(_commit_file(self._last_seen.version + 1)):
            self._last_seen = self.commit_at(self._last_seen.version + 1)
        return self._last_seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.head().version > 0

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, as strings."""
        return sorted({_partition_of(folder) for folder in self.head().folders})

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, or some of its `partitions`, isolated from later commits."""
        head = self.head()
        if not head.version:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        folders = (
            head.folders
            if partitions is None
            else _filter_by_partition(head.folders, partitions)
        )
        return self._scan(folders, StructType.fromJson(head.schema))

    def read_delivered(self) -> DataFrame:
        """Read the rows inserted or updated by the last write."""
        head = self.head()
        return self._scan(head.delivered, StructType.fromJson(head.schema))

    def read_earlier(self, partitions: Iterable[object]) -> DataFrame:
        """Read the given `partitions` as of the previous version."""
        head = self.head()
        previous = self.commit_at(head.version - 1).folders if head.version > 1 else []
        return self._scan(
            _filter_by_partition(previous, partitions), StructType.fromJson(head.schema)
        )

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        derived: DerivedColumns | None = None,
    ) -> None:
        """Overwrite the table's data with `rows` and its metadata with `notes`."""
        version = self.head().version + 1
        folders = self._write(rows, derived=derived)
        schema = _merge_schemas(Commit(), rows.schema).jsonValue()
        self._commit(
            Commit(version, schema, self.partition_by, folders, folders, notes or {})
        )

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        superseding: Iterable[object] = (),
    ) -> None:
        """Append `rows`, atomically dropping the existing rows of the `superseding` partitions."""
        base = self._base()
        schema = _merge_schemas(base, rows.schema)
        removed = _filter_by_partition(base.folders, superseding)
        self._advance(base, schema, self._write(rows), removed, [], notes)

    def merge(
        self,
        rows: DataFrame,
        on: str,
        notes: CommitMetadata | None = None,
        withdrawn: DataFrame | None = None,
        keys_move: bool = True,
        derived: DerivedColumns | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows that match on the merge key `on`.

        Only the partitions present in `rows` or `withdrawn` are scanned and rewritten. `withdrawn`
        lists additional keys to delete, each with its current partition: keys that move to another
        partition or have no replacement. New columns are appended and are null for existing rows.

        `rows` is computed once: it is written to its final location and its keys are read back.
        If `keys_move` is false, keys are assumed never to change partition, so those of new
        partitions are skipped, and only the keys of fully replaced partitions are read.
        """
        base = self._base()
        schema = _merge_schemas(base, rows.schema)
        incoming = self._write(rows, derived=derived)
        overlapping = incoming
        if self.partition_by and not keys_move:
            overlapping = _filter_by_partition(
                incoming, map(_partition_of, base.folders)
            )
        keys = self._scan(overlapping, schema).select(on)
        if withdrawn is not None:
            keys = keys.unionByName(withdrawn.select(on))

        affected = base.folders
        if self.partition_by:
            affected_partitions = [_partition_of(folder) for folder in incoming]
            affected_partitions += (
                [] if withdrawn is None else self._partitions_in(withdrawn)
            )
            affected = _filter_by_partition(base.folders, affected_partitions)

        rewritten, to_rewrite = [], affected
        if affected and self.partition_by and not keys_move:
            fully_replaced = self._replaced_whole(affected, overlapping, schema, on)
            to_rewrite = sorted(
                set(affected) - set(_filter_by_partition(affected, fully_replaced))
            )
        if to_rewrite:
            existing_rows = self._scan(to_rewrite, schema)
            rewritten = self._write(
                lookup_join(existing_rows, keys.distinct(), [on], "left_anti")
            )
        self._advance(base, schema, incoming, affected, rewritten, notes)

    def compact(self, crowd: int = 2) -> None:
        """Compact the small files from repeated appends, leaving rows and `notes` unchanged.

        A partition is compacted once it has `crowd` directories of the same generation. Write
        amplification and the directory count thus grow logarithmically with the number of appends.
        """
        base, groups = self._base(), defaultdict(list)
        for folder in base.folders:
            groups[_generation_of(folder), folder.partition("/")[2]].append(folder)
        eligible = {
            key: folders for key, folders in groups.items() if len(folders) >= crowd
        }
        if eligible:
            min_gen = min(eligible)[0]
            to_compact = [
                f
                for (gen, _), group in eligible.items()
                if gen == min_gen
                for f in group
            ]
            rows = self._scan(to_compact, StructType.fromJson(base.schema))
            folders = sorted(set(base.folders) - set(to_compact)) + self._write(
                rows, min_gen + 1
            )
            self._commit(replace(base, version=base.version + 1, folders=folders))

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories: older versions and failed or in-progress writes."""
        head = self.head()
        referenced = {*head.folders, *head.delivered}
        unused = []
        for write_dir in self.folder.names("data"):
            subdirs = [
                name for name in self.folder.names(f"data/{write_dir}") if "=" in name
            ]
            folders = [f"{write_dir}/{subdir}" for subdir in subdirs] or [write_dir]
            unused += [
                self.folder.child(f"data/{name}")
                for name in folders
                if name not in referenced
            ]
        return unused

    def _base(self) -> Commit:
        head = self.head()
        if head.version and head.partition_by != self.partition_by:
            raise ValueError(
                f"{self.folder.path} is partitioned by {head.partition_by}"
            )
        return head

    def _partitions_in(self, rows: DataFrame) -> list[object]:
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def _replaced_whole(
        self, existing: list[str], incoming: list[str], schema: StructType, on: str
    ) -> set[object]:
        """Return the partitions whose existing keys all appear in the incoming data."""

        def union_with_sign(old: list[str], new: list[str]) -> DataFrame:
            sides = (old, lit(-1)), (new, lit(1))
            return union_by_name(
                self._scan(side, schema).withColumn("_sign", sign)
                for side, sign in sides
            )

        by_partition = union_with_sign(existing, incoming).groupBy(self.partition_by)
        row_count_deltas = by_partition.agg(F.sum("_sign").alias("_growth"))
        candidates = self._partitions_in(row_count_deltas.filter("_growth >= 0"))
        if not candidates:
            return set()
        keys = union_with_sign(
            _filter_by_partition(existing, candidates),
            _filter_by_partition(incoming, candidates),
        )
        key_signs = keys.groupBy(self.partition_by, on).agg(
            F.max("_sign").alias("_sign")
        )
        return set(candidates) - set(self._partitions_in(key_signs.filter("_sign < 0")))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(nulls).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.child("data")
        )
        paths = [self.folder.child(f"data/{folder}") for folder in folders]
        return reader.parquet(*paths).select(schema.names)

    def _write(
        self,
        rows: DataFrame,
        generation: int = 0,
        derived: DerivedColumns | None = None,
    ) -> list[str]:
        """Write `rows` without committing them, and return the new data directories."""
        write_dir = f"write=g{generation}-{uuid4().hex}"
        path = self.folder.child(f"data/{write_dir}")
        if not self.partition_by:
            rows.write.parquet(path, compression=_CODEC)
            return [write_dir]
        if isinstance(rows.schema[self.partition_by].dataType, IntegralType):
            # Without a shuffle, every task writes a small file to each of many month partitions.
            # Rebalancing, unlike repartitioning, splits a skewed month across several tasks.
            rows = rows.hint("rebalance", self.partition_by)
        if derived:
            rows = rows.sortWithinPartitions(self.partition_by).withColumns(
                dict(derived)
            )
        rows.write.partitionBy(self.partition_by).parquet(path, compression=_CODEC)
        return [
            f"{write_dir}/{subdir}" for subdir in self.folder.names(f"data/{write_dir}")
        ]

    def _advance(
        self,
        base: Commit,
        schema: StructType,
        incoming: list[str],
        removed: list[str],
        rewritten: list[str],
        notes: CommitMetadata | None,
    ) -> None:
        unchanged = sorted(set(base.folders) - set(removed))
        self._commit(
            Commit(
                version=base.version + 1,
                schema=schema.jsonValue(),
                partition_by=self.partition_by,
                folders=unchanged + rewritten + incoming,
                delivered=incoming,
                notes={**base.notes, **(notes or {})},
            )
        )

    def _commit(self, commit: Commit) -> None:
        """Publish a commit, failing if a concurrent writer has already committed that version."""
        if self._approve:
            self._approve(commit)
        self.folder.create_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
