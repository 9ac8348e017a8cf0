"""Current-state silver tables that hold each tenant's latest scan as it was received.

Unlike the date-partitioned tables, they are not deduplicated, keep every member field, and label
objects with their raw collection name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from tenant_lake.operators import normalize, snapshots, trees, widen
from tenant_lake.operators.joins import broadcast_if_small, join_on
from tenant_lake.operators.snapshots import SNAPSHOT_KEY
from tenant_lake.plans import run_log
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake

DEFAULT_COLLECTIONS = ("reports", "datasets")


def refresh_day(
    lake: Lake, run_date: date, collections: Sequence[str] = DEFAULT_COLLECTIONS
) -> None:
    """Refresh the current tables for tenants whose scan landed on ``run_date``."""
    daily_lake = lake.on(run_date)
    refresh_current(
        daily_lake, daily_lake.bronze("workspace_content").read(), collections
    )


def refresh_current(
    lake: Lake, scans: DataFrame, collections: Sequence[str] = DEFAULT_COLLECTIONS
) -> None:
    """Overwrite each tenant's current tables with its latest snapshot in ``scans``.

    Snapshots older than the one already loaded for the tenant are skipped.
    """
    ledger = lake.ledger("current_snapshots")
    if ledger.exists():
        last_dates = ledger.read().groupBy("client").agg(F.max("shown").alias("shown"))
        watermarks = broadcast_if_small(last_dates)
        scans = join_on(
            scans, watermarks, ["client"], "left_anti", col("run_date") < col("shown")
        )
    nodes = snapshots.read_latest_snapshot(
        scans, partial(normalize.flatten, members=normalize.member_fields())
    )
    refreshed = materialize(trees.workspaces(nodes).groupBy(*SNAPSHOT_KEY).count())
    ledger.append(refreshed.select("client", col("run_date").alias("shown")))
    scope = refreshed.select("client")
    type_label = coalesce("collection_name", lit("workspace")).alias("type_label")

    def write_users() -> None:
        members = nodes.select(*SNAPSHOT_KEY, explode("members").alias("fields"))
        lake.silver_current("users").replace(widen.widen_records(members), scope)

    def write_dimensions() -> None:
        attribute_sets = materialize(normalize.artifact_attributes(nodes, collections))
        lake.current_dimensions().replace(
            widen.widen_collections(attribute_sets), scope
        )

    access = trees.user_entries(nodes).select(
        *SNAPSHOT_KEY, "user_id", "object_id", "access_right", type_label
    )
    content = trees.artifacts(nodes).select(
        *SNAPSHOT_KEY, "workspace_id", "object_id", type_label
    )
    run_concurrently(
        lake.spark,
        [
            write_users,
            write_dimensions,
            partial(lake.silver_current("user_access").replace, access, scope),
            partial(lake.silver_current("workspace_content").replace, content, scope),
        ],
    )
    reject_counts = (
        normalize.rejected_scan_items(nodes).groupBy(*SNAPSHOT_KEY, "reason").count()
    )
    operation = "Refresh current tables"
    run_log.save(
        lake,
        "current_tables",
        lake.run_date,
        run_log.info(refreshed, operation, "Refreshed from %s workspaces", "count"),
        run_log.error(
            reject_counts, operation, "Skipped %s records: %s", "count", "reason"
        ),
    )
