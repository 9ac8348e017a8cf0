"""Access reports: effective permissions, permission changes and security audits."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from tenant_lake.analytics.estate import ADMIN_ROLE
from tenant_lake.functions import dates
from tenant_lake.keys import USER_KEY, WORKSPACE_KEY
from tenant_lake.operators import events, overlap, snapshots, trees
from tenant_lake.operators.directory import Directory
from tenant_lake.operators.joins import broadcast_if_small, fan_out_join, join_on
from tenant_lake.operators.snapshots import SNAPSHOT_KEY
from tenant_lake.session import materialize

MEMBERSHIP_KEY = [*WORKSPACE_KEY, "user_id"]
OBJECT_KEY = ["object_type", "object_id"]
NO_ACCESS = "(none)"
RESTRICTED_LABEL = "Restricted"


def effective_access(scans: DataFrame) -> DataFrame:
    """List who can access each current artifact through membership, a direct grant, or both.

    The member-by-artifact product dominates the result, so it is generated in blocks and never
    shuffled. Users with a direct grant are excluded from it and unioned in separately.
    """
    nodes = snapshots.get_current_nodes(scans, entries=True)
    rights = _format_rights(collect_set("access_right"))
    members = materialize(
        snapshots.members(nodes)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(rights.alias("workspace_rights"))
    )
    artifacts = trees.artifacts(nodes)
    artifact_acls = artifacts.select(
        *WORKSPACE_KEY, *OBJECT_KEY, col("entries.user_id").alias("named")
    )
    inherited = (
        fan_out_join(artifact_acls, members, WORKSPACE_KEY)
        .filter(~array_contains("named", col("user_id")).eqNullSafe(True))
        .withColumns({"access_path": lit("workspace"), "direct_rights": lit("")})
    )
    grants = (
        snapshots.entries(artifacts)
        .groupBy(*MEMBERSHIP_KEY, *OBJECT_KEY)
        .agg(rights.alias("direct_rights"))
    )
    access_path = when(col("workspace_rights").isNull(), "direct").otherwise("both")
    direct = (
        join_on(grants, members, MEMBERSHIP_KEY, "left")
        .withColumn("access_path", access_path)
        .fillna("", ["workspace_rights"])
    )
    columns = ["client", *OBJECT_KEY, "user_id", "workspace_id", "access_path"]
    columns += ["workspace_rights", "direct_rights"]
    return inherited.select(*columns).union(direct.select(*columns))


def access_changes(scans: DataFrame) -> DataFrame:
    """Return the rights granted, revoked or changed between each tenant's consecutive snapshots."""
    nodes = materialize(snapshots.settled(scans, entries=True))
    calendar = broadcast_if_small(snapshots.build_snapshot_calendar(nodes))

    def build_comparison(
        previous_date_col: str, current_date_col: str, is_new: bool
    ) -> Column:
        return struct(
            col(current_date_col).alias("run_date"),
            col(previous_date_col).alias("previous_run_date"),
            lit(is_new).alias("is_new"),
        )

    def collect_rights(condition: Column) -> Column:
        access_right = coalesce("access_right", lit(NO_ACCESS))
        return sort_array(collect_set(when(condition, access_right)))

    comparisons = array(
        build_comparison("previous_run_date", "run_date", is_new=True),
        build_comparison("run_date", "next_run_date", is_new=False),
    )
    group_key = [*SNAPSHOT_KEY, "previous_run_date", "user_id", *OBJECT_KEY]
    old = col("old_rights")
    new = col("new_rights")
    is_new = col("is_new")
    change_kind = (
        when(old.isNull(), "granted").when(new.isNull(), "revoked").otherwise("changed")
    )
    return (
        join_on(snapshots.entries(nodes), calendar, SNAPSHOT_KEY)
        .select(*USER_KEY, *OBJECT_KEY, "access_right", inline(comparisons))
        .dropna(subset=["run_date", "previous_run_date"])
        .groupBy(*group_key)
        .agg(
            collect_rights(~is_new).alias("old_rights"),
            collect_rights(is_new).alias("new_rights"),
        )
        .filter(old != new)
        .withColumns(
            {
                name: _format_rights_or_null(name)
                for name in ("old_rights", "new_rights")
            }
        )
        .select(*group_key, change_kind.alias("change_kind"), old, new)
    )


def orphaned_workspaces(scans: DataFrame, directory: Directory) -> DataFrame:
    """Find active workspaces with no enabled admin account in the tenant's directory."""
    nodes = snapshots.get_current_nodes(
        scans,
        entries=True,
        workspace_name=trees.text_field("name"),
        state=trees.text_field("state"),
    )
    active_workspaces = trees.workspaces(nodes).filter(col("state") == "Active")
    admins = snapshots.members(active_workspaces).filter(
        col("access_right") == ADMIN_ROLE
    )
    admin_counts = (
        join_on(
            admins.select(*MEMBERSHIP_KEY).distinct(), directory.users, USER_KEY, "left"
        )
        .groupBy(*WORKSPACE_KEY)
        .agg(
            count_if(~col("is_disabled")).alias("enabled_admins"),
            count_if("is_disabled").alias("disabled_admins"),
            count_if(col("is_disabled").isNull()).alias("unknown_admins"),
        )
    )
    artifact_counts = (
        trees.artifacts(nodes)
        .groupBy(*WORKSPACE_KEY)
        .agg(count("*").alias("artifact_count"))
    )
    return (
        join_on(active_workspaces, directory.clients, ["client"], "left_semi")
        .join(admin_counts, WORKSPACE_KEY, "left")
        .join(artifact_counts, WORKSPACE_KEY, "left")
        .fillna(0)
        .filter(col("enabled_admins") == 0)
        .select(
            *WORKSPACE_KEY,
            "workspace_name",
            "disabled_admins",
            "unknown_admins",
            "artifact_count",
        )
    )


def risky_accounts(
    scans: DataFrame, directory: Directory, deliveries: DataFrame
) -> DataFrame:
    """Find accounts with access that are disabled, guests or missing from the directory.

    Each row includes the number of workspaces and artifacts granted, and the last activity time.
    """
    access_counts = (
        snapshots.entries(snapshots.get_current_nodes(scans, entries=True))
        .filter(_is_user_principal())
        .select(*USER_KEY, *OBJECT_KEY, trees.is_workspace().alias("is_workspace"))
        .distinct()
        .groupBy(*USER_KEY)
        .agg(
            count_if("is_workspace").alias("workspace_count"),
            count_if(~col("is_workspace")).alias("artifact_count"),
        )
    )
    reason = (
        when(col("is_disabled").isNull(), "not_in_directory")
        .when(col("is_disabled"), "disabled")
        .when(col("user_type") == "Guest", "guest")
    )
    return (
        join_on(access_counts, directory.clients, ["client"], "left_semi")
        .join(directory.users, USER_KEY, "left")
        .select(*USER_KEY, reason.alias("reason"), "workspace_count", "artifact_count")
        .filter(col("reason").isNotNull())
        .join(events.last_activity(deliveries, USER_KEY), USER_KEY, "left")
    )


def views_without_grant(deliveries: DataFrame, scans: DataFrame) -> DataFrame:
    """Summarize report views with no matching grant in the snapshot as of the view date."""
    daily_views = (
        events.get_view_events(deliveries)
        .dropna(subset=["user_id", "object_id"])
        .groupBy(*USER_KEY, "object_id", to_date("creation_time").alias("day"))
        .agg(
            count("*").alias("views"),
            F.min("creation_time").alias("first_view"),
            F.max("creation_time").alias("last_view"),
        )
    )
    return (
        flag_missing_grants(daily_views, scans)
        .filter(col("reason").isNotNull())
        .groupBy(*USER_KEY, col("object_id").alias("report_id"), "reason")
        .agg(
            F.sum("views").alias("view_count"),
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
        )
    )


def flag_missing_grants(report_usage: DataFrame, scans: DataFrame) -> DataFrame:
    """Add a ``reason`` to report usage rows (client, user_id, object_id, day) that lack a grant.

    The reason is ``unknown_report`` or ``no_grant``, based on the latest snapshot as of that day.
    It is null if the user is a member of the report's workspace or has a direct grant on the
    report, or if no snapshot exists on or before that day.
    """
    nodes = materialize(snapshots.settled(scans, entries=True))
    reports = snapshots.reports(nodes)
    report_key = [*SNAPSHOT_KEY, "object_id"]
    member_key = [*SNAPSHOT_KEY, "workspace_id", "user_id"]
    members = (
        snapshots.members(nodes)
        .select(*member_key, lit(True).alias("is_member"))
        .distinct()
    )
    direct_grants = snapshots.entries(reports).select(
        *report_key, "user_id", lit(True).alias("is_named")
    )

    joined = snapshots.with_as_of_run_date(report_usage, nodes, "day")
    joined = join_on(
        joined, reports.select(*report_key, "workspace_id"), report_key, "left"
    )
    joined = join_on(joined, members, member_key, "left")
    joined = join_on(joined, direct_grants.distinct(), [*report_key, "user_id"], "left")
    reason = (
        when(col("run_date").isNull() | col("is_member") | col("is_named"), None)
        .when(col("workspace_id").isNull(), "unknown_report")
        .otherwise("no_grant")
    )
    return joined.select(*report_usage.columns, reason.alias("reason"))


def restricted_report_outflow(
    deliveries: DataFrame, scans: DataFrame, label: str = RESTRICTED_LABEL
) -> DataFrame:
    """Count each user's exports and shares of reports with the given sensitivity ``label``.

    A report's label is taken from the snapshot as of the event date.
    """
    nodes = materialize(
        snapshots.settled(scans, sensitivity=trees.text_field("sensitivity"))
    )
    labelled_reports = snapshots.reports(nodes).filter(col("sensitivity") == label)
    activity = col("activity")
    outflow_events = (
        events.deduplicate_events(deliveries)
        .filter(activity.isin(events.EXPORT, events.SHARE))
        .withColumn("day", to_date("creation_time"))
    )
    events_with_run_date = snapshots.with_as_of_run_date(outflow_events, nodes, "day")
    return (
        join_on(
            events_with_run_date,
            labelled_reports,
            ["object_id", *SNAPSHOT_KEY],
            "left_semi",
        )
        .groupBy(*USER_KEY, col("object_id").alias("report_id"))
        .agg(
            count_if(activity == events.EXPORT).alias("export_count"),
            count_if(activity == events.SHARE).alias("share_count"),
            F.min("creation_time").alias("first_time"),
            F.max("creation_time").alias("last_time"),
        )
    )


def dormant_memberships(
    scans: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Find current user memberships that predate the lookback window and had no activity in it."""
    window_start = dates.first_day(run_date)
    nodes = snapshots.get_current_nodes(scans, artifacts=False, entries=True)
    memberships = snapshots.members(nodes).filter(_is_user_principal())
    prior_nodes = trees.flatten_scans(
        scans.filter(col("run_date") < window_start), artifacts=False, entries=True
    )
    first_seen = (
        trees.members(prior_nodes)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min("run_date").alias("member_since"))
    )
    last_activity = col("last_activity")
    return (
        first_seen.join(memberships, MEMBERSHIP_KEY, "left_semi")
        .join(events.last_activity(deliveries, MEMBERSHIP_KEY), MEMBERSHIP_KEY, "left")
        .filter(last_activity.isNull() | (last_activity < dates.midnight(window_start)))
    )


def frequent_workspace_sets(scans: DataFrame, min_users: int = 5) -> DataFrame:
    """Find workspace pairs and triples with at least ``min_users`` members in common.

    Triples are mined by repeating the pair search on each workspace's projected database: the
    workspaces it forms frequent pairs with, restricted to its own members.
    """
    memberships = materialize(_get_memberships(scans))
    member_sets = memberships.toDF("client", "owner", "token")
    shared_members = materialize(
        overlap.overlap_tokens(member_sets, ["client"], min_users).withColumnsRenamed(
            {"owner_a": "workspace_a", "owner_b": "owner"}
        )
    )
    pairs = shared_members.groupBy(
        "client", "workspace_a", col("owner").alias("workspace_b")
    ).agg(lit(None).cast("string").alias("workspace_c"), count("*").alias("user_count"))
    triples = overlap.overlap_counts(
        shared_members, ["client", "workspace_a"], min_users
    )
    user_counts = memberships.groupBy("client").agg(
        count_distinct("user_id").alias("users")
    )
    support = (col("user_count") / col("users")).alias("support")
    return join_on(pairs.union(triples), user_counts, ["client"]).select(
        *pairs.columns, support
    )


def access_peers(scans: DataFrame, threshold: Fraction = Fraction(3, 5)) -> DataFrame:
    """Find pairs of users with similar memberships, among users in at least two workspaces."""
    memberships = materialize(_get_memberships(scans))
    eligible_users = memberships.groupBy(*USER_KEY).count().filter(col("count") >= 2)
    workspace_sets = join_on(memberships, eligible_users, USER_KEY, "left_semi").toDF(
        "client", "token", "owner"
    )
    pairs = overlap.find_similar_sets(workspace_sets, ["client"], threshold)
    return pairs.toDF("client", "user_a", "user_b", "shared_workspaces", "similarity")


def _get_memberships(scans: DataFrame) -> DataFrame:
    nodes = snapshots.get_current_nodes(scans, artifacts=False, entries=True)
    return nodes.select(
        *WORKSPACE_KEY, explode(array_distinct("entries.user_id")).alias("user_id")
    )


def _is_user_principal() -> Column:
    return col("principal_type") == "User"


def _format_rights(rights: Column) -> Column:
    return array_join(sort_array(rights), ",")


def _format_rights_or_null(rights_col: str) -> Column:
    return when(array_size(rights_col) > 0, _format_rights(col(rights_col)))
