"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def mean_file_size(self) -> float:
        """Return the mean size in bytes of the files at or under this path, or 0 if none exist."""
        summary = self._files.getContentSummary(self._path) if self.exists() else None
        return summary.getLength() / max(summary.getFileCount(), 1) if summary else 0

    def full_name(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def write_text(self, text: str = "") -> None:
        """Write a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_early(self) -> None:
        """Delete a working directory now, but only if :meth:`remove_at_exit` registered it."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register a working directory just created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)
