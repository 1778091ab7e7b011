"""CSV exports for external consumers, with options that round-trip any string losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.storage.files import Folder

# RFC 4180 quoting, with no trimming. Null is written as an empty field, an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory, partitioned by the `folders` columns."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.partitionBy(*folders).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the `write_csv` output under `path`, failing on any malformed record."""
    # Spark reads every field that equals `nullValue` as null, quoted or not. With a random
    # sentinel, only unquoted empty fields are null and "" stays an empty string.
    options = {
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "recursiveFileLookup": "true",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, mode="FAILFAST")
        .csv(path)
    )


class ExportFolder:
    """An output directory for an external consumer, fully replaced by each export.

    Each export is written to a staging directory and then renamed to `path`, so a listing never
    shows a partial export or a mix of two. The previous export is an audit record of what the
    lender reported, so it is archived in the `_superseded` directory next to `path`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent)

    def new_edition(self) -> str:
        """Return a unique staging path for the next export."""
        return self._parent.child(f"_drafts/{self._name}-{uuid4().hex}")

    def release(self, staging_path: str) -> None:
        """Archive any previous export and move the completed staged export to `path`."""
        if self._parent.has(self._name):
            archive = f"_superseded/{self._name}"
            self._parent.make(archive)
            self._parent.move(
                self._name, f"{archive}/{len(self._parent.names(archive)) + 1:06d}"
            )
        self._parent.move(f"_drafts/{staging_path.rpartition('/')[2]}", self._name)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Replace the directory at `path` with a CSV export of `rows`, and read it back."""
    export_dir = ExportFolder(rows.sparkSession, path)
    staging_path = export_dir.new_edition()
    write_csv(rows, staging_path)
    export_dir.release(staging_path)
    return read_csv(rows.sparkSession, export_dir.path, rows.schema)
