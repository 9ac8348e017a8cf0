"""Find lake folders that readers and writers no longer need, as input to a retention policy.

Compactions, index run merges and interrupted jobs all leave orphaned folders. Age alone cannot
identify them, since a table's oldest load or index run may still be in use. This module does not
delete anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tenant_lake.session import run_concurrently
from tenant_lake.sources import key_index
from tenant_lake.sources.key_index import KeyIndex
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import (
    BATCH_MARKER_PREFIX,
    FULL_COPY_MARKER,
    REPLACED,
    AppendTable,
)
from tenant_lake.sources.location import Location
from tenant_lake.sources.schemas import LOAD_NO

_UNUSED_FOLDERS_SCHEMA = pa.schema(
    {
        "table_path": pa.string(),
        "path": pa.string(),
        "reason": pa.string(),
        "n_bytes": pa.int64(),
    }
)


def find_unused_folders(lake: Lake) -> DataFrame:
    """Return the folders that are safe to delete once all currently running queries have finished.

    Reads only folder names and sizes (a few per load), never table rows.
    """

    def describe_unused_folders(location: Location) -> list[dict]:
        table_path = location.path.removeprefix(f"{lake.root.path}/")
        return [
            {
                "table_path": table_path,
                "path": folder.uri(),
                "reason": reason,
                "n_bytes": folder.size(),
            }
            for folder, reason in _find_unused_in_table(location)
        ]

    rows_per_table = run_concurrently(
        lake.spark,
        [partial(describe_unused_folders, location) for location in lake.load_tables()],
    )
    rows = [row for table_rows in rows_per_table for row in table_rows]
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(rows, _UNUSED_FOLDERS_SCHEMA)
    )


def _find_unused_in_table(location: Location) -> Iterator[tuple[Location, str]]:
    """Yield folders unused as of the latest committed load, so a concurrent writer is unaffected.

    Loads of named batches are always retained, because their markers prevent a replayed batch from
    being written twice.
    """
    table = AppendTable(location)
    committed_loads = set(table.loads())
    latest_load = max(committed_loads)
    latest_full_copy = max(
        committed_loads.intersection(table.loads(FULL_COPY_MARKER)), default=0
    )
    active_loads = {
        load_no for load_no in committed_loads if load_no >= latest_full_copy
    }
    index = KeyIndex.after(location, latest_load)
    index_run_loads = {run.load_no for run in index.runs} if index else set()

    def find_unreferenced_folders(
        parent: Location, retained_loads: set[int]
    ) -> Iterator[tuple[int, Location]]:
        for name in parent.names():
            load_no = int(name.removeprefix(f"{LOAD_NO}="))
            if load_no < latest_load and load_no not in retained_loads:
                yield load_no, parent / name

    for parent, retained_loads, reason in (
        (
            location,
            active_loads.union(table.loads(f"{BATCH_MARKER_PREFIX}*")),
            "compacted",
        ),
        (location / REPLACED, active_loads, "compacted"),
        (location / key_index.FOLDER, index_run_loads, "old index"),
    ):
        for load_no, folder in find_unreferenced_folders(parent, retained_loads):
            yield folder, reason if load_no in committed_loads else "unfinished"
