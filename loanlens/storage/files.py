"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop.Path(self.path).getFileSystem(self._conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def _locate(self, name: str):
        return self._fs.makeQualified(self._hadoop.Path(self.child(name)))

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves identically in every session."""
        return self._locate(name).toString()

    def depth(self) -> int:
        """Return the number of path segments from the file system root to this directory."""
        return self._locate("").depth()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of this directory or `subdir`, sorted; empty if missing."""
        if not self.has(subdir):
            return []
        entries = self._hadoop.FileUtil.stat2Paths(
            self._fs.listStatus(self._locate(subdir))
        )
        names = (entry.getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def parquet_columns(self, name: str) -> set[str] | None:
        """Return the column names of a Parquet file or directory, or None if there is no file.

        For a directory, this reads the first file's footer and adds the partition columns in its
        path. Unlike Spark's schema inference, it does not trigger a job.
        """
        path = self._locate(name)
        if self._fs.getFileStatus(path).isFile():
            parquet = self._gateway.jvm.org.apache.parquet.hadoop
            footer = parquet.ParquetFileReader.readFooter(self._conf, path)
            return {
                field.getName()
                for field in footer.getFileMetaData().getSchema().getFields()
            }
        entries = self._fs.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next().getPath().getName()
            columns = not entry.startswith(("_", ".")) and self.parquet_columns(
                f"{name}/{entry}"
            )
            if columns:
                return columns | {entry.partition("=")[0]} if "=" in entry else columns
        return None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, failing if `target` already exists."""
        if self.has(target):
            raise FileExistsError(self.child(target))
        if not self._fs.rename(self._locate(source), self._locate(target)):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._locate(name))

    def remove(self) -> None:
        """Recursively delete this directory. Use only on scratch directories the caller created."""
        self._fs.delete(self._locate(""), True)

    def publish(self, source_path: str, name: str) -> None:
        """Copy a completed file into this directory, atomically creating or replacing `name`."""
        source = self._hadoop.Path(source_path)
        temp_path = self._locate(f"_draft-{uuid4().hex}")
        target = self._locate(name)
        source_fs = source.getFileSystem(self._conf)
        self._hadoop.FileUtil.copy(
            source_fs, source, self._fs, temp_path, False, self._conf
        )
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(target.toUri(), self._conf)
        context.rename(temp_path, target, options)
