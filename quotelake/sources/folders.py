"""File system helpers for tables, built on the Hadoop FileSystem API so they work with any cluster storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Characters that Spark and Hadoop treat as glob syntax when listing a path.
GLOB_CHARACTERS = "{}[]*?"


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._to_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._to_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of the files at or under the path."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def file_count(self) -> int:
        """Return the number of files at or under the path."""
        return self._files.getContentSummary(self._to_path(self.path)).getFileCount()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this directory and in ascending order."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._resolve(pattern))
        paths = (
            [statuses[i].getPath().toString() for i in range(len(statuses))]
            if statuses is not None
            else []
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_matching(self, pattern: str) -> str | None:
        """Return the name of the last file that matches a glob, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._resolve(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._resolve(name))

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file. The write is not atomic, so readers may see partial content."""
        stream = self._files.create(self._resolve(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        return not self.holds(name) and self._files.rename(
            self._resolve(temp_name), self._resolve(name)
        )


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete only that directory on exit."""
    temp_dir = Folder(spark, f"{prefix}-{uuid.uuid4().hex}")
    path = temp_dir._to_path(temp_dir.path)
    temp_dir._files.mkdirs(path)
    try:
        yield temp_dir.path
    finally:
        temp_dir._files.delete(path, True)
