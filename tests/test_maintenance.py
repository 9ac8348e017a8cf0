"""Test tenant rebuilds from source files and gold compaction. The malformed files are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql.functions import col, input_file_name, lit
from tenant_lake.operators import merge
from tenant_lake.sources import loads
from tests.builders import multiset, table


def deliver(folder: Path, client: str, day: int, **names: str) -> None:
    folder.mkdir(exist_ok=True)
    records = [
        {"id": workspace_id, "name": name} for workspace_id, name in names.items()
    ]
    (folder / f"{client}_workspaces_0{day}032024").write_text(json.dumps(records))


def read_workspaces(lake, client: str):
    workspaces_df = lake.gold("dim_workspaces").read().filter(col("client") == client)
    return multiset(workspaces_df, "workspace_id", "workspace_name", "dwh_date")


def test_compaction_splits_large_tenant_into_evenly_sized_files(
    spark, lake, monkeypatch
):
    target = lake.gold("fact_t")
    source_df = spark.range(6000, numPartitions=12).select(
        lit("acme").alias("client"), "id"
    )
    target.append(source_df, rebalance=False)
    monkeypatch.setattr(loads, "FILE_BYTES", target.location.size() // 3)
    target.compact()
    rows_per_file = multiset(target.read(), input_file_name()).values()
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 6000
        and max(rows_per_file) < 3000
    )
