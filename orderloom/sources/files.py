"""Lightweight metadata operations on any Hadoop file system (HDFS, object store, local)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._system.globStatus(self._child(pattern)) or []
        return [entry.getPath().getName() for entry in entries]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        entries = self._system.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically via a temporary file. The target must not exist."""
        temp_name = f"_draft-{name}"
        stream = self._system.create(self._child(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )


class ScratchFolder(Folder):
    """Context manager for a randomly named temporary folder under ``parent``, deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._hadoop_path(self.path), True)
