"""Small-file I/O through the Hadoop FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the file system of ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def last_of_series(self, get_path: Callable[[int], str]) -> int:
        """Find the highest file number by exponential search, without listing. Numbers must be consecutive from 1."""
        low, high = 0, 1
        while self.exists(get_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high) if self.exists(get_path(middle)) else (low, middle)
            )
        return low

    def subfolders(self, path: str) -> list[str]:
        """List the subdirectory names in ``path``, excluding hidden ones such as a committer's staging directory."""
        names = [
            item.getPath().getName()
            for item in self._system.listStatus(self._path(path))
            if item.isDirectory()
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the file already exists."""
        if self.exists(path):
            return False
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._system.rename(temp_path, self._path(path))
