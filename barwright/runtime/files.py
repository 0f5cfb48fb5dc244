"""Small-file I/O and directory listings on any file system configured in Spark."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Location.uri` to a PyArrow file system and path, for direct file I/O in tasks."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )


class Location:
    """A path or URI, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it doesn't exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last_match(self) -> Location | None:
        """Expand this path as a glob and return the last match in sort order, if any."""
        matches = self._fs.globStatus(self._path)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create the file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)
