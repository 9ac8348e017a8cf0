"""Round-trip queries that write and read a scratch table in each of the lake's formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenant_lake.functions import variants as V
from tenant_lake.operators import normalize, widen
from tenant_lake.operators.snapshots import SNAPSHOT_KEY, split_latest_run
from tenant_lake.session import materialize
from tenant_lake.sources.inputs import Inputs
from tenant_lake.sources.lake import Lake


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workspace lists and read every row back with a ``status`` showing its destination.

    Valid documents are ``stored`` as bronze JSON Lines. Null and malformed ones are ``quarantined``.
    """
    raw_df = Inputs(spark, data_dir)["workspace_lists"]
    lake = Lake.scratch(spark)
    table = lake.bronze("workspaces")
    quarantine = lake.quarantine("workspaces")
    is_valid = V.parse(col("doc")).isNotNull()
    table.replace(raw_df.filter(is_valid))
    quarantine.replace(
        normalize.rejected_records(normalize.parse_records(raw_df.filter(~is_valid)))
    )
    stored_df = table.read().select(
        *SNAPSHOT_KEY, "pos", "doc", lit("stored").alias("status")
    )
    rejected_df = quarantine.read().select(
        *SNAPSHOT_KEY, "pos", "raw_text", lit("quarantined")
    )
    return stored_df.union(rejected_df)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the usage records through a Parquet table partitioned by tenant."""
    table = Lake.scratch(spark).silver_current("usage")
    table.replace(Inputs(spark, data_dir)["usage_records"])
    return table.read()


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append workspace records in two loads with different schemas and read them as one table."""
    table = Lake.scratch(spark).ledger("workspaces")
    for load_df in split_latest_run(Inputs(spark, data_dir)["workspace_lists"]):
        parsed_df = materialize(normalize.parse_records(load_df))
        table.append(widen.widen_records(normalize.workspace_records(parsed_df)))
    wide_df = table.read()
    return wide_df.select(
        *SNAPSHOT_KEY, "workspace_id", widen.filled_count(wide_df).alias("filled_count")
    )
