"""Data lake layout: maps each table to its path under the lake root."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StringType

from tenant_lake.session import configure, scratch_path
from tenant_lake.sources.dimensions import DimensionStore
from tenant_lake.sources.loads import AppendTable, UpsertTable
from tenant_lake.sources.location import Location
from tenant_lake.sources.partitioned import (
    BY_DATE_AND_TENANT,
    BY_TENANT,
    JsonLinesTable,
    ParquetTable,
)

BY_DATE_AND_PROCESS = {"run_date": DateType(), "process_name": StringType()}


def gold_path(name: str) -> str:
    """Return a table's relative path within a star schema."""
    return f"dimensions/{name}" if name.startswith("dim_") else f"facts/{name}"


class Lake:
    """Access to the tables under one root path, on any file system Spark can write to."""

    def __init__(
        self, spark: SparkSession, root: str, run_date: date | None = None
    ) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, root)
        self.run_date = run_date

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def on(self, run_date: date | None) -> Lake:
        """Return the same lake with its date-partitioned tables scoped to one run date."""
        return Lake(self.spark, self.root.path, run_date)

    def bronze(self, dataset: str) -> JsonLinesTable:
        """Return a table of raw API records, partitioned by run date and tenant."""
        return JsonLinesTable(self.root / "bronze" / dataset, run_date=self.run_date)

    def bronze_activities(self) -> JsonLinesTable:
        """Return the raw audit records, partitioned by run date, tenant and activity date."""
        partitions = {**BY_DATE_AND_TENANT, "activity_date": DateType()}
        return JsonLinesTable(
            self.root / "bronze/activities", partitions, self.run_date
        )

    def bronze_costs(self) -> JsonLinesTable:
        """Return the raw cost table, with one file per extract and one line per page.

        A page's position is that of its first row.
        """
        cost_partitions = {"subscription_id": StringType(), "file_kind": StringType()}
        return JsonLinesTable(
            self.root / "bronze/costs",
            BY_DATE_AND_TENANT | cost_partitions,
            self.run_date,
        )

    def silver(self, name: str) -> ParquetTable:
        """Return a flattened table, partitioned by run date and tenant."""
        return ParquetTable(self.root / "silver/dated" / name, run_date=self.run_date)

    def silver_current(self, name: str) -> ParquetTable:
        """Return a flattened table containing only each tenant's latest scan."""
        return ParquetTable(self.root / "silver/current" / name, BY_TENANT)

    def dimensions(self) -> DimensionStore:
        """Return a store with one date-partitioned silver table per artifact collection."""
        return DimensionStore(self.silver)

    def current_dimensions(self) -> DimensionStore:
        return DimensionStore(self.silver_current)

    def silver_spend(self) -> AppendTable:
        """Return the cost history, partitioned by tenant and subscription."""
        return AppendTable(self.root / "silver/spend", ["client", "subscription_id"])

    def gold(self, name: str) -> AppendTable:
        """Return a ``dim_*`` or ``fact_*`` table from the star schema shared by all tenants."""
        return AppendTable(self.root / "gold" / gold_path(name))

    def gold_names(self) -> list[str]:
        """List the names of the existing star schema tables."""
        folders = (self.root / "gold" / prefix for prefix in ("dimensions", "facts"))
        return [
            name
            for folder in folders
            for name in folder.names()
            if self.gold(name).exists()
        ]

    def load_tables(self) -> list[Location]:
        """List the locations of all load-based tables with at least one committed load."""
        prefixes = ["gold/dimensions", "gold/facts", "state", "ledgers", "quarantine"]
        folders = (self.root / prefix for prefix in prefixes)
        tables = [
            AppendTable(folder / name) for folder in folders for name in folder.names()
        ]
        return [
            table.location for table in (self.silver_spend(), *tables) if table.exists()
        ]

    def state(self, name: str, key: Sequence[str]) -> UpsertTable:
        """Return a state table maintained by upserts."""
        return UpsertTable(self.root / "state" / name, key)

    def ledger(self, name: str) -> AppendTable:
        """Return a job's ledger of processed input, used to detect duplicate input."""
        return AppendTable(self.root / "ledgers" / name)

    def quarantine(self, name: str) -> ParquetTable:
        """Return the rejected records of one type, partitioned by run date and tenant."""
        return ParquetTable(self.root / "quarantine" / name, run_date=self.run_date)

    def rejects(self, name: str) -> AppendTable:
        """Return the quarantine table for a job that loads incrementally rather than by full day."""
        return AppendTable(self.root / "quarantine" / name)

    def unadopted(self, name: str) -> ParquetTable:
        """Return the legacy gold rows that could not be assigned a tenant, partitioned by reason."""
        return ParquetTable(
            self.root / "quarantine/old_gold" / name, {"reason": StringType()}
        )

    def run_logs(self) -> Location:
        """Return the location of raw job logs for all attempts, partitioned by run date and process."""
        return self.root / "logs/runs"

    def audit_log(self) -> ParquetTable:
        """Return the table of repaired and typed log entries."""
        return ParquetTable(
            self.root / "logs/audit", BY_DATE_AND_PROCESS, self.run_date
        )

    def progress(self, name: str) -> Location:
        """Return the checkpoint location for a resumable job."""
        return self.root / "progress" / name
