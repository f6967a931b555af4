"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for managing directories and reading and writing small files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_new(self, prefix: str) -> str:
        """Create a directory named ``prefix`` plus a random suffix and return its path."""
        path = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._files.mkdirs(self._path(path))
        self._made.add(path)
        return path

    def rename(self, path: str, new_path: str) -> None:
        """Rename a directory. Raise ``OSError`` if the destination exists or the rename fails."""
        if self._files.exists(self._path(new_path)) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory created by this instance. Raise ``KeyError`` for any other path."""
        self._made.remove(path)
        self._files.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
