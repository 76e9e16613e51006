"""Directory operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from bisect import bisect_left
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    @cached_property
    def _new_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def hadoop_path(self):
        return self._new_path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is a descendant of this directory."""
        return (
            Folder(self._spark, path)
            .absolute_path()
            .startswith(self.absolute_path().rstrip("/") + "/")
        )

    def create(self) -> "Folder":
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._new_path(self.hadoop_path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def count_numbered(self, format_name: Callable[[int], str]) -> int:
        """Count entries that are numbered consecutively from 0.

        Uses exponential search, so a million entries take forty existence checks and no directory listing.
        """
        end = 1
        while self.has(format_name(end - 1)):
            end *= 2
        return bisect_left(
            range(end - 1),
            True,
            lo=end // 2,
            key=lambda index: not self.has(format_name(index)),
        )

    def read_note(self, name: str) -> str:
        stream = self.file_system.open(self._new_path(self.hadoop_path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        self.add_file(name, text.encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        temp_path = self._new_path(self.hadoop_path, f"{name}.draft")
        stream = self.file_system.create(temp_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self.file_system.rename(
            temp_path, self._new_path(self.hadoop_path, name)
        ):
            raise OSError(f"Could not add {name} to {self.path}")
