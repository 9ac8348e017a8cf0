"""Silver dimension tables, one per artifact collection found in the data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tenant_lake.session import run_concurrently
from tenant_lake.sources.partitioned import ParquetTable
from tenant_lake.sources.schemas import safe_folder_name, empty_dataframe

FOLDER = "dimensions"


class DimensionStore:
    """Stores dimension tables in a dedicated folder under collision-free names, so a collection
    cannot overwrite another table. Each row keeps its raw ``collection_name``.
    """

    def __init__(self, open_table: Callable[[str], ParquetTable]) -> None:
        self._open_table = open_table
        self._folder = open_table(FOLDER).location

    def __getitem__(self, collection: str) -> ParquetTable:
        return self._table(safe_folder_name(collection))

    def stored(self) -> list[ParquetTable]:
        tables = (self._table(name) for name in self._folder.names())
        return [table for table in tables if table.exists()]

    def replace(
        self,
        rows_by_collection: Mapping[str, DataFrame],
        scope: DataFrame,
        rebalance: bool = True,
    ) -> dict[str, int]:
        """Overwrite the ``scope`` partitions of each table, clearing them for absent collections.

        An absent collection's table is skipped if it has no data for the run date. Returns the
        number of rows written per collection.
        """
        spark = scope.sparkSession
        by_table = {
            safe_folder_name(collection): df
            for collection, df in rows_by_collection.items()
        }
        for name in self._folder.names():
            if name not in by_table and self._table(name).has_slices():
                by_table[name] = empty_dataframe(spark, scope.schema)
        writes = [
            partial(self._table(name).replace, df, scope, rebalance)
            for name, df in by_table.items()
        ]
        return dict(zip(rows_by_collection, run_concurrently(spark, writes)))

    def _table(self, name: str) -> ParquetTable:
        return self._open_table(f"{FOLDER}/{name}")
