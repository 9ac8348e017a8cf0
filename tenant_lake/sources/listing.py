"""Distributed directory listing that includes empty and hidden files.

Spark's own listing skips empty files and names that start with ``_`` or ``.``. Both matter here: a
failed upload leaves an empty file, and a tenant code may start with any character. Tasks access the
files through Arrow, which supports mounted disks, HDFS and the common object stores, and reads
credentials from the executors' environment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenant_lake.session import get_shuffle_partitions, stage
from tenant_lake.sources.inputs import SCHEMAS
from tenant_lake.sources.location import Location
from tenant_lake.sources.tasks import Record, flat_map_rows

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """Directory handle for use in executor tasks. Paths are relative to the directory."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(path)
        return cls(location.uri())

    def open(self, path: str) -> pa.NativeFile:
        file_system, root = _connect(self.uri)
        return file_system.open_input_file(f"{root}/{path}")

    def entries(self, parent: Record) -> Iterator[Record]:
        file_system, root = _connect(self.uri)
        prefix = f"{parent['file_path']}/".lstrip("/")
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{root}/{prefix}".rstrip("/"))
        ):
            yield {
                "file_path": prefix + entry.base_name,
                "is_directory": entry.type == fs.FileType.Directory,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List all files and directories under ``folder``, using the ``lake_files`` input schema.

    The directories at each level are distributed across tasks, and no paths are collected to the
    driver. The result is materialized so that all consumers see the same snapshot.
    """
    root, level_dfs = Folder.at(spark, folder), []
    parents_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while True:
        level_dfs.append(
            stage(flat_map_rows(parents_df, root.entries, SCHEMAS["lake_files"]))
        )
        directories_df = level_dfs[-1].filter("is_directory").select("file_path")
        if not recursive or not (n_directories := directories_df.count()):
            return reduce(lambda acc, df: acc.union(df), level_dfs)
        parents_df = directories_df.repartition(
            min(n_directories, get_shuffle_partitions(spark))
        )


@lru_cache(maxsize=16)
def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and root path.

    Arrow expects a percent-encoded path, but Hadoop leaves it unescaped.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
