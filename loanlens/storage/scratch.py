"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import configured
from loanlens.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the session's shared checkpoint directory."""
    return f"{_shared_root(spark)}/loanlens/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating their lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner accurate
    size statistics. The files remain until the checkpoint directory is cleaned up. Inside
    `transient_scratch` they are deleted when the block completes, unless `lasting` is set.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "rows"), lasting)


def _write_and_reload(rows: DataFrame, path: str, lasting: bool) -> DataFrame:
    if not lasting:
        _scoped_scratch_paths.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A rolling checkpoint whose storage use does not grow with the number of iterations."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete their shuffle files and the previous checkpoint."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = scratch_folder(spark, "state")
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            materialized = _write_and_reload(rows, self._path, lasting=False)
        if previous_path:
            Folder(spark, previous_path).remove()
        return materialized


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary `materialize` output on success. Persist results elsewhere."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for path in scratch_paths:
        Folder(spark, path).remove()
