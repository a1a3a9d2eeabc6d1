"""Read and write small files on any storage configured for the session (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, adding the default scheme if it has none."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted paths directly under ``directory``, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(
            f"{directory}/{status.getPath().getName()}" for status in statuses
        )

    def read(self, path: str) -> bytes:
        """Return the contents of a file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        self.create(temp_path, content)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"another writer published {path} first")
