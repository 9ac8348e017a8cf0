"""Change-tracking tables: current workspace state and artifact version history (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    first,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.keys import WORKSPACE_KEY
from tenant_lake.operators import snapshots, trees
from tenant_lake.operators.joins import broadcast_if_small, join_on
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import UpsertTable

ARTIFACT_KEY = ["client", "object_type", "object_id"]


def workspace_state_table(lake: Lake) -> UpsertTable:
    return lake.state("workspaces", WORKSPACE_KEY)


def artifact_history_table(lake: Lake) -> UpsertTable:
    return lake.state("artifact_history", [*ARTIFACT_KEY, "version_no"])


def update_state_day(lake: Lake, run_date: date) -> None:
    """Update both tables from the workspace lists and scans that landed on ``run_date``."""
    daily_lake = lake.on(run_date)
    run_concurrently(
        lake.spark,
        [
            lambda: upsert_workspaces(lake, daily_lake.bronze("workspaces").read()),
            lambda: update_artifact_history(
                lake, daily_lake.bronze("workspace_content").read()
            ),
        ],
    )


def upsert_workspaces(lake: Lake, lists: DataFrame) -> None:
    """Upsert workspace state from the workspace lists of one or more run dates.

    A workspace is soft-deleted when it is missing from its tenant's latest list, so a skipped run
    date deletes nothing. Dates may arrive out of order, and only changed rows are written.
    """
    table = workspace_state_table(lake)
    record = col("record")
    workspaces = (
        with_columns_no_pushdown(lists, record=V.parse(col("doc")))
        .select(
            "client",
            V.identifier(record, "id").alias("workspace_id"),
            V.string(record, "name").alias("workspace_name"),
            V.string(record, "state").alias("workspace_state"),
            col("run_date").alias("first_seen"),
            col("run_date").alias("last_seen"),
            "pos",
        )
        .filter(col("workspace_id").isNotNull())
    )
    stored = None
    if table.exists():
        stored = materialize(table.read(among=lists.select("client").distinct()))
        workspaces = workspaces.unionByName(stored, allowMissingColumns=True)
    latest = max_by(
        struct("workspace_name", "workspace_state"), struct("last_seen", "pos")
    )
    states = materialize(
        workspaces.groupBy(*WORKSPACE_KEY)
        .agg(
            latest.alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*WORKSPACE_KEY, "newest.*", "first_seen", "last_seen")
    )
    last_list_dates = states.groupBy("client").agg(
        F.max("last_seen").alias("last_list")
    )
    rows = join_on(states, last_list_dates, ["client"]).select(
        *states.columns, (col("last_seen") < col("last_list")).alias("is_removed")
    )
    table.upsert(
        rows if stored is None else join_on(rows, stored, rows.columns, "left_anti")
    )


def update_artifact_history(lake: Lake, scans: DataFrame) -> None:
    """Merge one or more snapshots into the artifact history, closing and opening versions.

    A version stays open while the artifact remains in one workspace with the same attributes.
    Snapshots on or before a tenant's last recorded change are skipped, so reloads are idempotent.
    """
    table = artifact_history_table(lake)
    stored = materialize(_get_latest_versions(table.read())) if table.exists() else None
    if stored is not None:
        last_change = F.max(greatest("valid_from", "valid_to")).alias("last_change")
        watermarks = broadcast_if_small(stored.groupBy("client").agg(last_change))
        is_processed = col("run_date") <= col("last_change")
        scans = join_on(scans, watermarks, ["client"], "left_anti", is_processed)
    nodes = materialize(
        snapshots.settled(
            scans,
            artifact_name=trees.text_field("name"),
            attributes=trees.attribute_set(),
        )
    )
    calendar = broadcast_if_small(snapshots.build_snapshot_calendar(nodes))
    intervals = join_on(
        trees.artifacts(nodes), calendar, snapshots.SNAPSHOT_KEY
    ).select(
        *ARTIFACT_KEY,
        lit(None).cast("int").alias("version_no"),
        "workspace_id",
        "artifact_name",
        col("run_date").alias("valid_from"),
        col("next_run_date").alias("valid_to"),
        "attributes",
        lit(False).alias("was_closed"),
    )
    if stored is not None:
        intervals = intervals.unionByName(_get_stored_intervals(stored, calendar))
    table.upsert(_compute_changed_versions(intervals))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return open versions, plus the number and dates of each artifact's last closed version."""
    is_open = col("valid_to").isNull()
    max_exprs = (
        F.max(name).alias(name) for name in ("version_no", "valid_from", "valid_to")
    )
    last_closed = versions.filter(~is_open).groupBy(*ARTIFACT_KEY).agg(*max_exprs)
    return versions.filter(is_open).unionByName(last_closed, allowMissingColumns=True)


def _get_stored_intervals(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return versions for tenants in ``calendar``, ending open ones at the first new snapshot."""
    first_dates = calendar.filter(col("previous_run_date").isNull()).select(
        "client", "run_date"
    )
    return (
        join_on(stored, first_dates, ["client"])
        .withColumn("was_closed", col("valid_to").isNotNull())
        .withColumn("valid_to", coalesce("valid_to", "run_date"))
        .drop("run_date")
    )


def _compute_changed_versions(intervals: DataFrame) -> DataFrame:
    """Merge each artifact's adjacent, unchanged intervals; return new and newly closed versions."""
    window = Window.partitionBy(*ARTIFACT_KEY).orderBy("valid_from")
    tracked_fields = struct("workspace_id", "attributes")
    is_stored = col("version_no").isNotNull()
    is_continuation = (lag("valid_to").over(window) == col("valid_from")) & (
        lag(tracked_fields).over(window) == tracked_fields
    )
    max_stored_version = coalesce(F.max("version_no").over(window), lit(0))
    version_no = (max_stored_version + F.sum("opens").over(window)).cast("int")
    versions = (
        intervals.withColumns(
            {
                "is_stored": is_stored,
                "opens": when(is_stored | is_continuation, 0).otherwise(1),
            }
        )
        .withColumn("version_no", version_no)
        .filter(~col("was_closed"))
        .groupBy(*ARTIFACT_KEY, "version_no")
        .agg(
            first("workspace_id").alias("workspace_id"),
            first("artifact_name").alias("artifact_name"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            first("attributes").alias("attributes"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    return versions.filter(~col("is_stored") | col("valid_to").isNotNull()).drop(
        "is_stored"
    )
