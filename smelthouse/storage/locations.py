"""Paths on any Hadoop-compatible file system. Used only for metadata operations and small text files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path to a file or folder, which need not exist."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def absolute(self) -> Location:
        """Return the fully qualified location, including the scheme, as required by the catalog."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.fresh(prefix)
        folder.make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def partitions(self, partition_col: str) -> dict[str, Location]:
        """Return the partition subfolders for ``partition_col``, keyed by partition value."""
        return {
            name.removeprefix(f"{partition_col}="): self / name
            for name in self.names(f"{partition_col}=*")
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self.spark, self._hadoop_path.getParent().toString()
        ).fresh("_unfinished")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders that the caller created during this run."""
        self._file_system.delete(self._hadoop_path, True)

    def _matches(self, pattern: str) -> JavaObject | tuple[()]:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
