"""Tables that are overwritten by partition, usually one per run date and tenant.

Writes use Spark's dynamic partition overwrite, which skips partitions that have no rows in the new
data. A writer therefore passes a *scope*, the partitions it is responsible for, so that stale rows
are also cleared from partitions that are now empty. Concurrent writes to a table are not supported.

On a mounted disk, new partitions are written through ``slice_files``, which has much lower overhead
per directory. Full table scans use it too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    element_at,
    floor,
    format_string,
    length,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from tenant_lake.session import get_shuffle_partitions, stage
from tenant_lake.sources import slice_files
from tenant_lake.sources.counting import write_and_count
from tenant_lake.sources.location import Location
from tenant_lake.sources.schemas import merge_retyped_columns, empty_dataframe
from tenant_lake.sources.stored_schema import StoredSchema

BY_TENANT = {"client": StringType()}
BY_DATE_AND_TENANT = {"run_date": DateType(), **BY_TENANT}

# Flags the placeholder row written to a partition that no longer has any data.
PLACEHOLDER_COLUMN = "_placeholder"
_PLACEHOLDER_FIELD = StructField(PLACEHOLDER_COLUMN, BooleanType())

RECORDS_PER_FILE = 100_000

# Stop Hadoop from writing a checksum file next to each Parquet file on a mounted disk. Readers
# verify Parquet's page checksums instead. Other file systems are not affected.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class _PartitionedTable:
    """Base partitioned table. ``run_date`` limits listings and reads, and is the write default."""

    def __init__(
        self,
        location: Location,
        partition_types: Mapping[str, DataType] = BY_DATE_AND_TENANT,
        run_date: date | None = None,
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.run_date = run_date
        self.partition_by = list(partition_types)
        self._partition_fields = [
            StructField(*column) for column in partition_types.items()
        ]
        self._visible = location / f"run_date={run_date}" if run_date else location

    def slices(self) -> DataFrame:
        """Return the existing partitions, including empty ones, using only the file listing."""
        if self.has_slices() and slice_files.mounted_path(self.location):
            return stage(self._files([self]).select(*self.partition_by).distinct())
        files = self._scan("binaryFile", *StructType.fromDDL(_BINARY_FILE_SCHEMA))
        return files.select(*self.partition_by).distinct()

    def has_slices(self) -> bool:
        return self._visible.has_content()

    def _files(self, tables: Sequence[_PartitionedTable]) -> DataFrame:
        """List the files of tables on a mounted disk that share this table's partitioning."""
        top_dirs = [slice_files.mounted_path(table._visible) for table in tables]
        if not self.run_date:
            top_dirs = [
                path
                for root in top_dirs
                for path in slice_files.list_top_level_folders(root)
            ]
        files = slice_files.list_partition_files(
            self.spark, top_dirs, self._partition_fields
        )
        return self._with_empty_texts(files)

    def _free_root(self, *dfs: DataFrame | None) -> str | None:
        """Return the table's mounted path if writing ``dfs`` cannot overwrite any partition."""
        has_run_date = any(df is not None and "run_date" in df.columns for df in dfs)
        target = self.location if has_run_date else self._visible
        return None if target.has_content() else slice_files.mounted_path(self.location)

    def _dated(self, rows: DataFrame | None) -> DataFrame | None:
        if rows is None or self.run_date is None or "run_date" in rows.columns:
            return rows
        return rows.withColumn("run_date", lit(self.run_date))

    def _scan(
        self, file_format: str, *fields: StructField, stream: bool = False
    ) -> DataFrame:
        data_fields = [field for field in fields if field.name not in self.partition_by]
        schema = StructType([*data_fields, *self._partition_fields])
        if not self.has_slices():
            return empty_dataframe(self.spark, schema)
        reader = (self.spark.readStream if stream else self.spark.read).options(
            **_PAGE_CHECKSUM_OPTIONS
        )
        rows = reader.load(
            self._visible.path, file_format, schema, basePath=self.location.path
        )
        return self._with_empty_texts(rows)

    def _with_empty_texts(self, rows: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads back as null."""
        string_cols = [
            f.name for f in self._partition_fields if isinstance(f.dataType, StringType)
        ]
        return rows.fillna("", string_cols)

    def _overwriter(self, writer: DataFrameWriter) -> DataFrameWriter:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        return writer.partitionBy(*self.partition_by)


class ParquetTable(_PartitionedTable):
    """A partitioned Parquet table whose schema evolves as new columns arrive."""

    def exists(self) -> bool:
        return StoredSchema(self.location).exists()

    def replace(
        self, rows: DataFrame, scope: DataFrame | None = None, rebalance: bool = True
    ) -> int:
        """Overwrite the partitions present in ``rows`` and clear the remaining ones in ``scope``.

        Other partitions are untouched. Rebalancing writes a small partition as one file and splits
        a large one across tasks; disable it to skip the shuffle when rows are already grouped by
        partition. Returns the number of rows written.
        """
        root = self._free_root(rows)
        rows = StoredSchema(self.location).admit(self._dated(rows))
        is_data_row = None
        if scope is not None and self.has_slices():
            existing = self.slices().join(
                self._dated(scope), self.partition_by, "left_semi"
            )
            to_clear = existing.subtract(rows.select(*self.partition_by).distinct())
            rows = rows.unionByName(
                to_clear.withColumn(PLACEHOLDER_COLUMN, lit(True)), True
            )
            is_data_row = col(PLACEHOLDER_COLUMN).isNull()

        def write(writer: DataFrameWriter) -> None:
            writer = self._overwriter(writer).options(**_NO_CHECKSUM_FILE_OPTIONS)
            writer.parquet(self.location.path, compression="snappy")

        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        if (
            root
            and slice_files.is_flat(rows.schema)
            and set(rows.columns) > set(self.partition_by)
        ):
            return slice_files.write_new_partitions(
                rows, root, self.partition_by, "parquet"
            )
        return write_and_count(rows, write, is_data_row)

    def read(self) -> DataFrame:
        """Read all rows with the evolved schema. Columns added later are null in older rows."""
        schema = StoredSchema(self.location).read()
        rows = self._scan("parquet", *schema, _PLACEHOLDER_FIELD)
        return merge_retyped_columns(
            rows.filter(col(PLACEHOLDER_COLUMN).isNull()).select(*schema.names)
        )

    def gather(self, partition_filter: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but optimized for full scans of the table or of selected partitions.

        On a mounted disk, tasks list the small files and open each once, and the result is staged.
        """
        schema = StoredSchema(self.location).read()
        predicate = lit(True) if partition_filter is None else partition_filter
        is_mounted = self.has_slices() and slice_files.mounted_path(self.location)
        if not is_mounted or not slice_files.is_flat(schema):
            return self.read().filter(predicate)
        fields = [field for field in schema if field.name not in self.partition_by]
        rows = _read_data_rows(self._files([self]).filter(predicate), fields)
        return merge_retyped_columns(stage(rows.select(*schema.names)))

    @staticmethod
    def read_together(
        tables: Sequence[ParquetTable], *fields: StructField
    ) -> DataFrame:
        """Read the partition columns, ``table_folder`` and shared ``fields`` from several tables.

        The tables must share a parent directory and partition columns, and each must have at least
        one partition. This takes one listing job and one scan, whereas a union would start a listing
        per table and run date. On a mounted disk every action relists them, so persist the results.
        """
        first = tables[0]
        if slice_files.mounted_path(first.location) and slice_files.is_flat(fields):
            names = [
                *first.partition_by,
                "table_folder",
                *(field.name for field in fields),
            ]
            return _read_data_rows(first._files(tables), fields).select(*names)
        partition_glob = "" if first.run_date else f"/{first.partition_by[0]}=*"
        rows = first.spark.read.options(**_PAGE_CHECKSUM_OPTIONS).load(
            [table._visible.path + partition_glob for table in tables],
            "parquet",
            StructType([*fields, _PLACEHOLDER_FIELD, *first._partition_fields]),
            basePath=first.location.path.rpartition("/")[0],
            # Allow partition discovery across different table directories.
            ignoreInvalidPartitionPaths=True,
        )
        path_parts = split("_metadata.file_path", "/")
        folder = element_at(path_parts, -len(first.partition_by) - 2).alias(
            "table_folder"
        )
        columns = [*first.partition_by, folder, *(field.name for field in fields)]
        return first._with_empty_texts(
            rows.filter(col(PLACEHOLDER_COLUMN).isNull()).select(*columns)
        )


class JsonLinesTable(_PartitionedTable):
    """A JSON Lines table that stores each ``doc`` with its position as ``{"pos":7,"record":...}``.

    The position does not depend on line order, so a large tenant's records can be written and read
    in parallel. An empty partition contains a blank line to distinguish it from one that was never
    written.
    """

    def replace(self, docs: DataFrame, scope: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``docs`` and write the rest of ``scope`` as empty.

        The ``part`` column, derived from the position by default, splits a large partition across
        write tasks. Line breaks are only whitespace in valid JSON and are replaced with spaces.
        """
        self._write(docs, scope, self._free_root(docs, scope))

    def extend(self, docs: DataFrame, scope: DataFrame) -> None:
        """Like :meth:`replace`, but cheaper when only adding new partitions to an existing table.

        Checking for this evaluates ``docs`` and ``scope`` again, so pass materialized DataFrames.
        """
        root = self._free_root(docs, scope)
        if root is None and (mounted_root := slice_files.mounted_path(self.location)):
            doc_keys, scope_keys = (
                self._dated(df).select(*self.partition_by) for df in (docs, scope)
            )
            if not slice_files.any_partition_exists(
                mounted_root, doc_keys.union(scope_keys).distinct()
            ):
                root = mounted_root
        self._write(docs, scope, root)

    def _write(
        self, docs: DataFrame, scope: DataFrame | None, root: str | None
    ) -> None:
        docs = self._dated(docs)
        scope = self._dated(scope)
        if "part" not in docs.columns:
            docs = docs.withColumn("part", floor(col("pos") / RECORDS_PER_FILE))
        chunk_key = [*self.partition_by, "part"]
        value = col("value")
        record = coalesce(regexp_replace("doc", r"[\r\n]", " "), lit("null"))
        line = format_string('{"pos":%s,"record":%s}', "pos", record)
        lines = docs.select(*chunk_key, line.alias("value"))
        if scope is not None:
            lines = lines.union(scope.select(*self.partition_by, lit(0), lit("")))
        lines = lines.repartition(get_shuffle_partitions(self.spark), *chunk_key)
        if scope is not None:
            is_empty = bool_and(value == "").over(Window.partitionBy(*chunk_key))
            lines = lines.withColumn("is_empty", is_empty).filter(
                (value != "") | col("is_empty")
            )
        lines = lines.select(*self.partition_by, value)
        if root:
            slice_files.write_new_partitions(lines, root, self.partition_by, "txt")
        else:
            self._overwriter(lines.write).text(self.location.path)

    def read(self, stream: bool = False) -> DataFrame:
        """Read the records, optionally streaming files as they arrive.

        A line with a malformed envelope gets a null position and is returned unchanged as ``doc``.
        """
        line = col("value")
        prefix = substring_index(line, ",", 1)
        start = length(prefix) + len(',"record":') + 1
        pos = when(
            line.endswith("}"), substring_index(prefix, ":", -1).try_cast("bigint")
        )
        doc = when(pos.isNull(), line).otherwise(
            line.substr(start, length(line) - start)
        )
        lines = self._scan("text", StructField("value", StringType()), stream=stream)
        records = lines.filter(line != "").withColumns({"pos": pos, "doc": doc})
        return records.select(*self.partition_by, "pos", "doc")


def _read_data_rows(files: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    rows = slice_files.read_parquet(files, [*fields, _PLACEHOLDER_FIELD])
    return rows.filter(col(PLACEHOLDER_COLUMN).isNull())
