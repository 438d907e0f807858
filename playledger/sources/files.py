"""File operations that DataFrame readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystemClient:
    """Reads and writes small files and lists directories under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def location(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(self.location(path)))

    def list(self, path: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._fs.listStatus(self._path(self.location(path)))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(self.location(path)))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(self.location(path)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self.location(f"{path}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(self.location(path))):
            raise OSError(f"could not create {self.location(path)}")
