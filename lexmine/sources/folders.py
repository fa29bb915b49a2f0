"""File utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which supports the ``s3`` scheme but not ``s3a`` or ``s3n``."""
    return re.sub("^s3[an]:", "s3:", uri)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI for PyArrow, which resolves identically on every node."""
        return to_arrow_uri(
            self._files.makeQualified(self._root).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._root)

    def require_new(self) -> None:
        """Raise if the directory exists, so that callers fail fast before computing their output."""
        if self.exists():
            raise FileExistsError(f"refusing to overwrite {self.path}")

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file with the given name."""
        return self._files.exists(self._new_path(self._root, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or ``None``."""
        statuses = self._files.globStatus(self._new_path(self._root, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._new_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._root, name)
        ):
            raise FileExistsError(f"another writer has created {self.path}/{name}")


class ScratchDirectory(Folder):
    """A randomly named directory that is private to this process and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)
