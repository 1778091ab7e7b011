"""Access to a job's raw input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.schemas import SCHEMAS
from loanlens.storage.files import Folder
from loanlens.storage.table import StoredTable


class InputError(ValueError):
    """An input table is missing or lacks a declared column."""


class Feeds:
    """Raw tables, looked up by name and loaded lazily.

    DataFrames in `frames` take precedence. Other tables are read from `folder`: either from
    `<name>.parquet` with the declared schema, or from the `<name>` table written by the CSV loader.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder) if folder else None
        self._frames = dict(frames or {})

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self._is_parquet(name) or self._is_loaded(name)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table, raising `InputError` if it or any declared column is missing.

        Without this check, a missing column would be read as all nulls.
        """
        if name in self._frames:
            df = self._frames[name]
            actual_columns = df.columns
        elif self._is_parquet(name):
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._parquet_path(name))
            actual_columns = (
                self._folder.parquet_columns(f"{name}.parquet") or df.columns
            )
        elif self._is_loaded(name):
            df = StoredTable(self.spark, self._folder.child(name)).read()
            actual_columns = df.columns
        else:
            raise InputError(f"the input has no table {name}")
        missing_columns = [
            column for column in SCHEMAS[name].names if column not in actual_columns
        ]
        if missing_columns:
            raise InputError(
                f"{name} lacks the declared columns {', '.join(missing_columns)}"
            )
        return df

    def require(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Open and validate the named tables up front, so that a job fails before it writes."""
        return {name: self[name] for name in names}

    def with_frames(self, **frames: DataFrame) -> Feeds:
        """Return a copy with the given tables overridden."""
        return Feeds(
            self.spark, self._folder and self._folder.path, self._frames | frames
        )

    def _parquet_path(self, name: str) -> str:
        return self._folder.child(f"{name}.parquet")

    def _is_parquet(self, name: str) -> bool:
        return self._folder is not None and self._folder.has(f"{name}.parquet")

    def _is_loaded(self, name: str) -> bool:
        return self._folder is not None and self._folder.has(f"{name}/commits")
