"""Deduplicate workspaces and artifacts per scan, and select each tenant's latest snapshot.

A *snapshot* is a tenant's workspace trees for one run date. A scan can list a workspace or artifact
twice; deduplication keeps the last occurrence. *Current* means the latest snapshot, deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    flatten,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    rank,
    sort_array,
)

from tenant_lake.operators import trees
from tenant_lake.operators.joins import broadcast_if_small, join_on
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.session import materialize

SNAPSHOT_KEY = ["client", "run_date"]
NODE_KEY = [
    *SNAPSHOT_KEY,
    "workspace_id",
    "collection_name",
    "object_type",
    "object_id",
]
_DOCUMENT_ORDER = ["pos", "collection_index", "item_index"]


def settled(
    scans: DataFrame,
    *,
    artifacts: bool = True,
    entries: bool = False,
    **columns: Column,
) -> DataFrame:
    """Return the deduplicated workspace and artifact nodes of every snapshot.

    ``columns`` are computed from each node's ``body`` up front, so only the requested data is
    shuffled. ``entries`` adds the node's valid user entries.
    """
    if entries:
        columns["entries"] = trees.slim_entries()
    nodes = trees.valid_nodes(
        trees.flatten_scans(scans, artifacts=artifacts, entries=entries)
    ).select(
        *NODE_KEY,
        *_DOCUMENT_ORDER,
        *(value.alias(name) for name, value in columns.items()),
    )
    workspace_window = Window.partitionBy("workspace_id", *SNAPSHOT_KEY).orderBy(
        desc("pos")
    )
    latest_tree_nodes = (
        nodes.withColumn("_tree_rank", rank().over(workspace_window))
        .filter(col("_tree_rank") == 1)
        .withColumn("_is_workspace", trees.is_workspace())
    )
    if not artifacts:
        return latest_tree_nodes.select(*NODE_KEY, *columns)
    dedup_key = ["object_id", "object_type", "_is_workspace", *SNAPSHOT_KEY]
    deduplicated = first_row_per_group(
        latest_tree_nodes, dedup_key, [desc(name) for name in _DOCUMENT_ORDER]
    )
    return deduplicated.select(*NODE_KEY, *columns)


def read_latest_snapshot(
    scans: DataFrame, parse_scans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each tenant's latest snapshot into nodes with ``parse_scans`` and materialize them.

    Only a tenant's latest run date is parsed. If it has no valid workspace, fall back to the
    tenant's older scans and keep all nodes dated on or after its latest valid snapshot.
    """
    latest_runs = materialize(
        scans.groupBy("client").agg(F.max("run_date").alias("run_date"))
    )
    nodes = materialize(
        parse_scans(
            scans.join(broadcast_if_small(latest_runs), SNAPSHOT_KEY, "left_semi")
        )
    )
    tenants_with_workspaces = trees.workspaces(nodes).select("client").distinct()
    fallback_tenants = latest_runs.select("client").join(
        tenants_with_workspaces, "client", "left_anti"
    )
    if fallback_tenants.isEmpty():
        return nodes
    fallback_tenants = broadcast_if_small(fallback_tenants)
    fallback_nodes = materialize(
        parse_scans(scans.join(fallback_tenants, "client", "left_semi"))
    )
    latest_valid_runs = (
        trees.workspaces(fallback_nodes)
        .groupBy("client")
        .agg(F.max("run_date").alias("_latest"))
    )
    is_outdated = col("run_date") < col("_latest")
    return materialize(
        nodes.join(fallback_tenants, "client", "left_anti").unionByName(
            join_on(
                fallback_nodes, latest_valid_runs, ["client"], "left_anti", is_outdated
            )
        )
    )


def get_current_nodes(
    scans: DataFrame,
    *,
    artifacts: bool = True,
    entries: bool = False,
    **columns: Column,
) -> DataFrame:
    """Apply :func:`settled` to each tenant's latest snapshot and return the materialized nodes."""
    return read_latest_snapshot(
        scans, partial(settled, artifacts=artifacts, entries=entries, **columns)
    )


def entries(nodes: DataFrame) -> DataFrame:
    """Explode deduplicated nodes into user entries with user id, access right and principal type."""
    return nodes.select(*NODE_KEY, inline("entries"))


def members(nodes: DataFrame) -> DataFrame:
    return entries(trees.workspaces(nodes))


def reports(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("object_type") == "report")


def build_snapshot_calendar(nodes: DataFrame) -> DataFrame:
    """Return one row per snapshot, with the tenant's previous and next run dates."""
    tenant_window = Window.partitionBy("client").orderBy("run_date")
    return (
        nodes.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("previous_run_date", lag("run_date").over(tenant_window))
        .withColumn("next_run_date", lead("run_date").over(tenant_window))
    )


def with_as_of_run_date(rows: DataFrame, nodes: DataFrame, date_col: str) -> DataFrame:
    """Add the ``run_date`` of the tenant's latest snapshot on or before each row's ``date_col``.

    Each tenant's calendar is an array with one element per day, so this as-of join is an index
    lookup and does not need to sort the rows.
    """
    days_valid = coalesce(datediff("next_run_date", "run_date"), lit(1))
    daily_run_dates = sort_array(
        flatten(collect_list(array_repeat("run_date", days_valid)))
    )
    calendars = (
        build_snapshot_calendar(nodes)
        .groupBy("client")
        .agg(daily_run_dates.alias("_by_day"))
    )
    index = least(datediff(date_col, col("_by_day")[0]), array_size("_by_day") - 1)
    joined = join_on(rows, broadcast_if_small(calendars), ["client"], "left")
    return joined.select(*rows.columns, get("_by_day", index).alias("run_date"))


def split_latest_run(
    rows: DataFrame, only: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (remaining, latest run). The ``only`` predicate restricts the latter."""
    latest_run_date = rows.agg(F.max("run_date")).first()[0]
    is_latest = col("run_date") == lit(latest_run_date).cast("date")
    if only is not None:
        is_latest &= only
    return rows.filter(~is_latest), rows.filter(is_latest)
