"""Path wrapper for small table metadata files, on any file system Spark can read."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, in the form Spark uses when reporting file paths."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not _is_hidden(name))

    def has_content(self) -> bool:
        """Return whether this directory has a non-hidden entry, stopping at the first match."""
        if not self.exists():
            return False
        statuses = self._file_system.listStatusIterator(self._hadoop_path)
        while statuses.hasNext():
            if not _is_hidden(statuses.next().getPath().getName()):
                return True
        return False

    def folders_with(self, file_name: str) -> list[str]:
        """Return the names of the immediate subdirectories that contain ``file_name``."""
        statuses = self._file_system.globStatus((self / f"*/{file_name}")._hadoop_path)
        return [status.getPath().getParent().getName() for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this directory, so readers never see a partial write."""
        temp_path = (self / f".{uuid.uuid4().hex}")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        target = self / name
        if target.exists() or not self._file_system.rename(
            temp_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
