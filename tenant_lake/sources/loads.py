"""Parquet tables updated by atomic loads, so an interrupted job leaves them unchanged.

Every write goes to a new ``load_no=N`` directory and is committed by a ``_SUCCESS`` marker. Existing
files are immutable, so the cost of a load scales with the size of the change rather than the table.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, MapType, StructField, StructType

from tenant_lake.operators.joins import join_on
from tenant_lake.sources.counting import write_and_count
from tenant_lake.sources.key_index import KeyIndex
from tenant_lake.sources.location import Location
from tenant_lake.sources.schemas import LOAD_NO, merge_retyped_columns, empty_dataframe
from tenant_lake.sources.stored_schema import StoredSchema

DELETED_COLUMN = "_deleted"
SUCCESS_MARKER = "_SUCCESS"
FULL_COPY_MARKER = "_FULL_COPY"
REPLACES_TENANTS_MARKER = "_REPLACES_TENANTS"
BATCH_MARKER_PREFIX = "_BATCH_"
REPLACED = "_replaced"

FILE_BYTES = 128 * 2**20


class _LoadTable:
    def __init__(self, location: Location, partition_by: Sequence[str] = ()) -> None:
        self.spark = location.spark
        self.location = location
        self.partition_by = list(partition_by)

    def loads(self, marked: str | None = None) -> list[int]:
        """List committed load numbers, oldest first, optionally filtered by marker file."""
        folders = set(self.location.folders_with(marked or SUCCESS_MARKER))
        if marked and folders:
            folders &= set(self.location.folders_with(SUCCESS_MARKER))
        return _parse_load_numbers(folders)

    def live_loads(self) -> list[int]:
        """List loads from the latest full snapshot onward. A retention policy may delete older ones."""
        snapshot_load_no = max(self.loads(FULL_COPY_MARKER), default=0)
        return [load_no for load_no in self.loads() if load_no >= snapshot_load_no]

    def exists(self) -> bool:
        return bool(self.loads())

    def _folder(self, load_no: int) -> Location:
        return self.location / f"{LOAD_NO}={load_no}"

    def _write(self, rows: DataFrame) -> tuple[int, int]:
        """Write an uncommitted load and return its load number and row count."""
        load_no = max(_parse_load_numbers(self.location.names()), default=0) + 1

        def write_parquet(writer: DataFrameWriter) -> None:
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer = writer.partitionBy(self.partition_by)
            writer.parquet(self._folder(load_no).path, compression="snappy")

        return load_no, write_and_count(rows, write_parquet)

    def _finish(self, load_no: int, *markers: str) -> None:
        for marker in (*markers, SUCCESS_MARKER):
            self._folder(load_no).add_file(marker, "")

    def _scan(self, loads: Sequence[int], schema: StructType) -> DataFrame:
        schema = StructType([*schema, StructField(LOAD_NO, IntegerType())])
        if not loads:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        rows = reader.parquet(*(self._folder(load_no).path for load_no in loads))
        # Spark reads empty-string partition values back as null.
        return rows.fillna("", self.partition_by)


class AppendTable(_LoadTable):
    """An append table with schema evolution, optionally partitioned by string columns.

    Every write is atomic and returns the number of rows written.
    """

    def append(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        key: Sequence[str] = (),
        unique: bool = False,
    ) -> int:
        """Append ``rows``. A table created with a ``key`` maintains an index on that key.

        Rebalancing produces well-sized files at the cost of a shuffle, and can be skipped when
        ``rows`` contains nearly all the output of the previous shuffle. Set ``unique`` if the keys
        are known to be distinct, which avoids a shuffle when updating the index.
        """
        load_no, n_rows = self._add(rows, rebalance, key, unique)
        self._finish(load_no)
        return n_rows

    def append_once(
        self, rows: DataFrame, batch_id: str, rebalance: bool = True
    ) -> int:
        """Append ``rows`` unless ``batch_id`` is already committed. Row contents are not compared."""
        marker = f"{BATCH_MARKER_PREFIX}{batch_id}"
        if existing_loads := self.loads(marker):
            return self.read(existing_loads).count()
        load_no, n_rows = self._add(rows, rebalance)
        self._finish(load_no, marker)
        return n_rows

    def replace_tenants(
        self, tenants: DataFrame, rows: DataFrame, key: Sequence[str] = ()
    ) -> int:
        """Atomically replace all data for ``tenants`` (identified by ``client``) with ``rows``.

        Their previous rows and keys are filtered out on read and dropped by the next compaction.
        """
        load_no, n_rows = self._add(rows, key=key)
        replaced_df = tenants.select(
            "client", lit(load_no).alias("replaced_by")
        ).distinct()
        replaced_df.write.parquet(self._replacement(load_no))
        self._finish(load_no, REPLACES_TENANTS_MARKER)
        return n_rows

    def compact(self, key: Sequence[str] = ()) -> int:
        """Compact the table into as few files as its size allows, sorted by tenant.

        Readers then skip all earlier loads. An existing index is rebuilt; otherwise one is created
        on ``key``, if given.
        """
        loads, index = self.live_loads(), self._index()
        rows = self._stored(loads)
        total_bytes = sum(self._folder(load_no).size() for load_no in loads)
        n_files = max(min(math.ceil(total_bytes / FILE_BYTES), self.file_count()), 1)
        sort_columns = self.partition_by or [
            name for name in ("client", "dwh_date") if name in rows.columns
        ]
        # Salt with a row hash so a large tenant can be split across several files.
        salt = xxhash64(
            *(f.name for f in rows.schema if not isinstance(f.dataType, MapType))
        )
        output_df = rows.repartitionByRange(n_files, *sort_columns, salt)
        load_no, n_rows = self._write(
            output_df.sortWithinPartitions(*sort_columns) if sort_columns else output_df
        )
        if key := (index.key if index else key):
            KeyIndex.empty(self.location, rows, key).add(
                load_no, self.read([load_no]), n_rows
            )
        self._finish(load_no, FULL_COPY_MARKER)
        return n_rows

    def read(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Read ``loads`` (default: all live loads). Columns added later are null in older rows."""
        return merge_retyped_columns(
            self._stored(self.live_loads() if loads is None else loads)
        )

    def file_count(self) -> int:
        """Return the number of data files in the live loads."""
        return len(
            self._scan(
                self.live_loads(), StoredSchema(self.location).read()
            ).inputFiles()
        )

    def index_on(self, key: Sequence[str]) -> KeyIndex | None:
        index = self._index()
        return index if index is not None and index.key == sorted(key) else None

    def without_replaced(self, rows: DataFrame) -> DataFrame:
        """Drop rows whose tenant was replaced by a later load. Requires ``client`` and ``load_no``."""
        replacement_loads = self.loads(REPLACES_TENANTS_MARKER)
        if not replacement_loads or not (
            live_replacements := sorted({*replacement_loads} & {*self.live_loads()})
        ):
            return rows
        reader = self.spark.read.schema("client string, replaced_by int")
        replaced_df = reader.parquet(*map(self._replacement, live_replacements)).toDF(
            "client", "_replaced_by"
        )
        is_superseded = col(LOAD_NO) < col("_replaced_by")
        return join_on(rows, replaced_df, ["client"], "left_anti", is_superseded)

    def _add(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        key: Sequence[str] = (),
        unique: bool = False,
    ) -> tuple[int, int]:
        index = self._index()
        if key and index is None and not self.exists():
            index = KeyIndex.empty(self.location, rows, key)
        rows = StoredSchema(self.location).admit(rows)
        output_df = rows.hint("rebalance", *self.partition_by) if rebalance else rows
        load_no, n_rows = self._write(output_df)
        if index is not None:
            index.add(load_no, self.read([load_no]), n_rows, unique)
        return load_no, n_rows

    def _stored(self, loads: Sequence[int]) -> DataFrame:
        schema = StoredSchema(self.location).read()
        return self.without_replaced(self._scan(loads, schema)).select(*schema.names)

    def _index(self) -> KeyIndex | None:
        loads = self.loads()
        return KeyIndex.after(self.location, loads[-1]) if loads else None

    def _replacement(self, load_no: int) -> str:
        return (self.location / f"{REPLACED}/{load_no}").path


class UpsertTable(_LoadTable):
    """A merge-on-read table where each load replaces or deletes all rows for the keys it contains.

    Compaction periodically writes the live rows as a full snapshot, after which readers skip earlier
    loads. It runs once at least ``compact_every`` new loads total at least half the size of the last
    snapshot, which bounds write amplification regardless of table size.
    """

    def __init__(
        self, location: Location, key: Sequence[str], compact_every: int = 20
    ) -> None:
        super().__init__(location)
        self.key = list(key)
        self.compact_every = compact_every

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Upsert ``rows`` by key and delete existing rows whose keys are in ``delete``.

        Rebalancing for file size is unnecessary when ``rows`` comes directly from a shuffle.
        """
        changes_df = StoredSchema(self.location).admit(rows)
        if delete is not None:
            tombstones_df = delete.select(*self.key, lit(True).alias(DELETED_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._finish(
            self._write(changes_df.hint("rebalance") if rebalance else changes_df)[0]
        )
        if len(loads := self.live_loads()) > self.compact_every:
            snapshot_size, *delta_sizes = (
                self._folder(load_no).size() for load_no in loads
            )
            if 2 * sum(delta_sizes) >= snapshot_size:
                self.compact()

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the live rows, optionally semi-joined to ``among`` and filtered by ``where``.

        Both filters may reference only key columns. They are applied before the loads are merged,
        so an update compares only the keys it affects.
        """
        schema = StoredSchema(self.location).read()
        loads = self.live_loads()
        rows = self._scan(
            loads, StructType([*schema, StructField(DELETED_COLUMN, BooleanType())])
        )
        if where is not None:
            rows = rows.filter(where)
        if among is not None:
            rows = join_on(rows, among, among.columns, "left_semi")
        if len(loads) > 1:
            changed_keys_df = (
                rows.filter(col(LOAD_NO) > loads[0])
                .groupBy(*self.key)
                .agg(F.max(LOAD_NO).alias("_last_load"))
            )
            is_superseded = col(LOAD_NO) < col("_last_load")
            rows = join_on(rows, changed_keys_df, self.key, "left_anti", is_superseded)
        return rows.filter(col(DELETED_COLUMN).isNull()).select(*schema.names)

    def compact(self) -> None:
        self._finish(self._write(self.read().hint("rebalance"))[0], FULL_COPY_MARKER)


def _parse_load_numbers(folder_names: Iterable[str]) -> list[int]:
    return sorted(int(name.removeprefix(f"{LOAD_NO}=")) for name in folder_names)
