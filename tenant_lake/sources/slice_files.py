"""Read and write a partitioned table's many small files on a mounted disk from Spark tasks.

A year of data for 1,000 tenants is 365,000 directories. On a mounted disk Hadoop spawns a process
for each directory and file it creates, the driver commits them sequentially, and every read holds
the full listing on the driver. Here Spark only distributes the rows or files, and tasks do the I/O
with Arrow. Directories follow Spark's naming, so each approach can read the other's output.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tenant_lake.session import ship_library, get_shuffle_partitions
from tenant_lake.sources.location import Location
from tenant_lake.sources.tasks import Record, flat_map_rows

ROW_GROUP_BYTES = 64 * 2**20
BATCH_ROWS = 4096
BATCH_FILES = 256
BUFFER_BYTES = 2**16
SMALL_FILE_BYTES = 2**16

# Below this row count, setting up dictionary encoding takes longer than writing the values.
DICTIONARY_ROWS = 256

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_FLAT_TYPES = {
    "string",
    "boolean",
    "integer",
    "long",
    "double",
    "decimal",
    "date",
    "timestamp",
}


def mounted_path(location: Location) -> str | None:
    """Return the local path of a ``file:`` location, or None for other file systems."""
    scheme, _, path = location.uri().partition(":")
    return path if scheme == "file" else None


def is_flat(fields: Iterable[StructField]) -> bool:
    """Return whether all fields have primitive types that Arrow and Spark store the same way."""
    return all(field.dataType.typeName() in _FLAT_TYPES for field in fields)


def write_new_partitions(
    df: DataFrame, root: str, by: Sequence[str], file_format: str
) -> int:
    """Write ``parquet`` or ``txt`` to partitions that do not exist yet and return the row count.

    Output is staged until all tasks finish. Each new directory is then committed atomically.
    """
    ship_library(df.sparkSession)
    write_id = uuid.uuid4().hex
    staging = f"{root}/.spark-staging-{write_id}"
    os.makedirs(staging)
    keys = (nullif(col(key).cast("string"), lit("")).alias(key) for key in by)
    keyed_df = df.select(*keys, *(column for column in df.columns if column not in by))
    write_file = {"parquet": _write_parquet, "txt": _write_lines}[file_format]
    write = partial(
        _write_partitions, staging, list(by), f"{write_id}.{file_format}", write_file
    )
    counts = (
        keyed_df.sortWithinPartitions(*reversed(by))
        .mapInArrow(write, "n bigint")
        .collect()
    )
    _commit_staged_files(staging, root)
    return sum(count for (count,) in counts)


def any_partition_exists(root: str, partitions: DataFrame) -> bool:
    """Return whether any of the partitions exists. Tasks check each path without listing files."""

    def check_exists(values: Record) -> Iterator[Record]:
        if os.path.exists("/".join([root, *starmap(_folder, values.items())])):
            yield {"found": True}

    values_df = partitions.select(
        *(col(key).cast("string") for key in partitions.columns)
    )
    return flat_map_rows(values_df, check_exists, "found boolean").count() > 0


def list_partition_files(
    spark: SparkSession, top_dirs: Sequence[str], by: Sequence[StructField]
) -> DataFrame:
    """List files under ``top_dirs`` with their ``_path``, ``table_folder`` and partition values."""
    num_tasks = max(min(len(top_dirs), get_shuffle_partitions(spark)), 1)
    dirs_by_task = lit(
        ["\0".join(top_dirs[task::num_tasks]) for task in range(num_tasks)]
    )
    tasks_df = spark.range(num_tasks, numPartitions=num_tasks)
    tasks_df = tasks_df.select(get(dirs_by_task, col("id").cast("int")).alias("tops"))
    partition_cols = [field.name for field in by]
    schema = ", ".join(
        f"{name} string" for name in ("_path", "table_folder", *partition_cols)
    )
    files = flat_map_rows(
        tasks_df, partial(_walk_partition_files, partition_cols), schema
    )
    return files.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in by}
    )


def list_top_level_folders(root: str) -> list[str]:
    return [f"{root}/{name}" for name in _list_visible_names(root)]


def read_parquet(files: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Read ``fields`` from files listed by :func:`list_partition_files`; missing fields are null."""
    metadata_fields = list(files.drop("_path").schema)
    schema = StructType([*metadata_fields, *fields]).toNullable()
    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "_path"
    )
    return repartitioned.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), len(metadata_fields)), schema
    )


def open_parquet(stream: pa.NativeFile) -> pq.ParquetFile:
    """Open a reader that verifies page checksums. Small files take one read, not one per column."""
    if stream.size() <= SMALL_FILE_BYTES:
        stream = pa.BufferReader(stream.read_buffer())
    return pq.ParquetFile(
        stream, page_checksum_verification=True, coerce_int96_timestamp_unit="us"
    )


def _list_visible_names(folder: str) -> list[str]:
    return [name for name in os.listdir(folder) if not name.startswith(("_", "."))]


def _commit_staged_files(staged: str, target: str) -> None:
    """Move staged output to ``target``, recursing only into directories that already exist."""
    for name in _list_visible_names(staged):
        move = _commit_staged_files if os.path.isdir(f"{target}/{name}") else os.rename
        move(f"{staged}/{name}", f"{target}/{name}")
    if not os.listdir(staged):
        os.rmdir(staged)


def _folder(key: str, value: str | None) -> str:
    return f"{key}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or _HIVE_DEFAULT_PARTITION)}"


def _write_partitions(
    staging: str,
    by: list[str],
    suffix: str,
    write_file: Callable[[str, Iterator[pa.RecordBatch]], int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per table partition, named after the task so that retries are idempotent."""

    def split_by_partition() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in by
            )
            data = batch.drop_columns(by)
            boundaries = sorted({0}.union(*run_ends))
            partitions = (
                batch.select(by).take(pa.array(boundaries[:-1], pa.int64())).to_pylist()
            )
            for partition_values, (start, end) in zip(partitions, pairwise(boundaries)):
                folder = "/".join(starmap(_folder, partition_values.items()))
                yield folder, data.slice(start, end - start)

    file_name = f"part-{TaskContext.get().partitionId():05d}-{suffix}"
    row_count = 0
    temp_name = f".{uuid.uuid4().hex}"
    for folder, chunks in groupby(split_by_partition(), itemgetter(0)):
        target = f"{staging}/{folder}"
        os.makedirs(target, exist_ok=True)
        row_count += write_file(f"{target}/{temp_name}", map(itemgetter(1), chunks))
        os.replace(f"{target}/{temp_name}", f"{target}/{file_name}")
    yield pa.record_batch({"n": [row_count]})


def _write_parquet(path: str, batches: Iterator[pa.RecordBatch]) -> int:
    row_groups, row_count = _row_groups(batches), 0
    first_group = next(row_groups)
    options = {
        "compression": "snappy",
        "write_page_checksum": True,
        "store_schema": False,
    }
    options["use_dictionary"] = len(first_group) >= DICTIONARY_ROWS
    with (
        pa.BufferedOutputStream(pa.OSFile(path, "wb"), BUFFER_BYTES) as sink,
        pq.ParquetWriter(sink, first_group.schema, **options) as writer,
    ):
        for group in chain([first_group], row_groups):
            writer.write_table(group)
            row_count += len(group)
    return row_count


def _row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, size_bytes = [], 0
    for batch in batches:
        if (
            pending
            and (size_bytes := size_bytes + pending[-1].nbytes) >= ROW_GROUP_BYTES
        ):
            yield pa.Table.from_batches(pending)
            pending, size_bytes = [], 0
        pending.append(batch)
    yield pa.Table.from_batches(pending)


def _write_lines(path: str, batches: Iterator[pa.RecordBatch]) -> int:
    row_count = 0
    with open(path, "wb") as file:
        for batch in batches:
            file.writelines(
                line + b"\n" for line in batch[0].cast(pa.large_binary()).to_pylist()
            )
            row_count += len(batch)
    return row_count


def _walk_partition_files(by: list[str], work: Record) -> Iterator[Record]:
    def walk(folder: str, keys: list[str], metadata: Record) -> Iterator[Record]:
        key, _, raw_value = folder.rpartition("/")[2].partition("=")
        if key != keys[0]:
            return
        metadata = metadata | {
            key: None if raw_value == _HIVE_DEFAULT_PARTITION else unquote(raw_value)
        }
        for path in (f"{folder}/{name}" for name in _list_visible_names(folder)):
            if keys[1:]:
                yield from walk(path, keys[1:], metadata)
            elif os.path.getsize(path):
                yield metadata | {"_path": path}

    for top_dir in filter(None, work["tops"].split("\0")):
        yield from walk(top_dir, by, {"table_folder": top_dir.split("/")[-2]})


def _read_files(
    schema: pa.Schema, n_own: int, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read Parquet files, combining small files into larger batches before casting them."""
    metadata_fields = list(schema)[:n_own]
    data_fields = list(schema)[n_own:]
    requested_cols = {field.name for field in data_fields}

    def combine_batches(parts: list[tuple[Record, pa.RecordBatch]]) -> pa.RecordBatch:
        part_indices = np.repeat(
            np.arange(len(parts)), [len(batch) for _, batch in parts]
        )
        columns = [
            pa.array([file[f.name] for file, _ in parts], f.type).take(part_indices)
            for f in metadata_fields
        ]
        schema_groups = groupby(
            (batch for _, batch in parts), lambda batch: batch.schema
        )
        merged = [
            (set(file_schema.names), pa.concat_batches(list(group)))
            for file_schema, group in schema_groups
        ]
        for f in data_fields:
            chunks = [
                (
                    rows[f.name].cast(f.type)
                    if f.name in column_names
                    else pa.nulls(len(rows), f.type)
                )
                for column_names, rows in merged
            ]
            columns.append(pa.concat_arrays(chunks))
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    pending, row_count = [], 0
    for file in (file for batch in files for file in batch.to_pylist()):
        with pa.OSFile(file["_path"]) as stream:
            reader = open_parquet(stream)
            present_cols = [
                name for name in reader.schema_arrow.names if name in requested_cols
            ]
            for batch in reader.iter_batches(
                BATCH_ROWS, columns=present_cols, use_threads=False
            ):
                pending.append((file, batch))
                row_count += len(batch)
                if row_count >= BATCH_ROWS or len(pending) >= BATCH_FILES:
                    yield combine_batches(pending)
                    pending, row_count = [], 0
    if pending:
        yield combine_batches(pending)
