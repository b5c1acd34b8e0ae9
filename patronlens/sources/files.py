"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """A thin wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> list[int]:
        """Return a fingerprint (file count, size, modification time) used to detect that an input was replaced."""
        fs, hadoop_path = self._resolve(path)
        summary = fs.getContentSummary(hadoop_path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        ]

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def read(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Recursively delete ``path``. Intended for intermediate tables written by this application."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self, path: str) -> None:
        """Mark an intermediate table that this application has just written for deletion on exit."""
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
