"""Persist a Parquet table's schema alongside its data so readers need not merge file footers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tenant_lake.sources.location import Location
from tenant_lake.sources.schemas import conform_to_schema


class StoredSchema:
    """Schema versions in the table's ``_schema`` directory, each extending the previous one."""

    def __init__(self, table: Location) -> None:
        self._table = table
        self._folder = table / "_schema"
        self._versions = self._folder.names()

    def exists(self) -> bool:
        return bool(self._versions)

    def read(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self._table.path}")
        return StructType.fromJson(
            json.loads((self._folder / self._versions[-1]).read_text())
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Add any new columns to the schema and return ``df`` with the stored column names."""
        current_schema = self.read() if self.exists() else StructType()
        df, evolved_schema = conform_to_schema(df, current_schema)
        if evolved_schema != current_schema:
            file_name = f"{len(self._versions) + 1:08d}.json"
            self._folder.add_file(file_name, evolved_schema.json())
            self._versions.append(file_name)
        return df
