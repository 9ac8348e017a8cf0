"""Maintain each workspace's current member list from scans that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    inline,
    struct,
    transform,
    when,
)

from tenant_lake.keys import WORKSPACE_KEY
from tenant_lake.operators import trees
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import insert_new
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import AppendTable, UpsertTable
from tenant_lake.streaming.files import Inbox

DOCUMENT_KEY = ["client", "run_date", "pos"]


def track_members(lake: Lake, inbox: Inbox) -> None:
    """Overwrite each workspace's member list from its latest valid scan, ignoring older scans."""
    inbox.feed(
        lake, "current_members", "workspace_scans", apply_member_lists, member_lists
    )


def current_members(lake: Lake) -> DataFrame:
    """Return one row per workspace, member and access right, with the source scan's date."""
    return (
        _member_lists_table(lake)
        .read()
        .select(*WORKSPACE_KEY, inline("members"), "run_date")
    )


def rejected_scans_table(lake: Lake) -> AppendTable:
    return lake.rejects("streamed_scans")


def member_lists(scans: DataFrame) -> DataFrame:
    """Parse each scan document into a list of distinct members or a rejection reason."""
    members = transform(
        trees.slim_entries(), lambda entry: entry.dropFields("principal_type")
    )
    return trees.flatten_scans(scans, artifacts=False, entries=True).select(
        *DOCUMENT_KEY,
        "workspace_id",
        array_distinct(members).alias("members"),
        "reason",
        when(col("reason").isNotNull(), col("source")).alias("raw_text"),
    )


def apply_member_lists(lake: Lake, batch: DataFrame) -> None:
    """Upsert the latest member lists, keeping empty ones so stale scans cannot replace them."""
    table = _member_lists_table(lake)
    is_valid = col("reason").isNull()

    def upsert_latest_scans() -> None:
        valid_scans = batch.filter(is_valid).drop("reason", "raw_text")
        latest_scans = first_row_per_group(
            valid_scans, WORKSPACE_KEY, [desc("run_date"), desc("pos")]
        )
        if table.exists():
            latest_scans = materialize(latest_scans)
            version = struct("run_date", "pos")
            existing = table.read(among=latest_scans.select(*WORKSPACE_KEY))
            versions = existing.select(*WORKSPACE_KEY, version.alias("stored"))
            latest_scans = join_on(
                latest_scans,
                versions,
                WORKSPACE_KEY,
                "left_anti",
                version <= col("stored"),
            )
        table.upsert(latest_scans)

    def quarantine_invalid_scans() -> None:
        rejects = batch.filter(~is_valid).select(*DOCUMENT_KEY, "reason", "raw_text")
        insert_new(rejected_scans_table(lake), rejects.distinct(), DOCUMENT_KEY)

    run_concurrently(lake.spark, [upsert_latest_scans, quarantine_invalid_scans])


def _member_lists_table(lake: Lake) -> UpsertTable:
    return lake.state("workspace_members", WORKSPACE_KEY)
