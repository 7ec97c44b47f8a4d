"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system configured for the session. Names are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob, which may span directory levels."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes when a file is rewritten or a directory changes size."""
        summary = self._system.getContentSummary(self._entry(name))
        modified_at = self._system.getFileStatus(
            self._entry(name)
        ).getModificationTime()
        return f"{name}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path(name)}")

    def create_temporary(self, name: str) -> str:
        """Create a new directory that is deleted on application exit, and return its path."""
        temp_dir = self._entry(name)
        if self._system.exists(temp_dir) or not self._system.mkdirs(temp_dir):
            raise OSError(f"could not create {self.path(name)}")
        self._system.deleteOnExit(temp_dir)
        return self.path(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
