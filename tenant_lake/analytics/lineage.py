"""Data lineage from sources through dataflows and datasets to reports and dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    transform,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.operators import events, graph, snapshots, trees
from tenant_lake.operators.joins import fan_out_join, join_on
from tenant_lake.session import materialize

# An artifact's upstream ids come from one top-level field and one field per element of each array.
UPSTREAM_FIELD = "datasetId"
UPSTREAM_ARRAY_FIELDS = {
    "tiles": "reportId",
    "upstreamDataflows": "targetDataflowId",
    "upstreamDatasets": "targetDatasetId",
    "datasourceUsages": "datasourceInstanceId",
}


def datasource_ids() -> Column:
    """Return the ids of the data sources that a node reads directly."""
    return _extract_upstream_ids("datasourceUsages")


def upstream_ids() -> Column:
    """Return the distinct ids of a node's direct upstream dependencies."""
    dataset_ids = array_compact(array(V.identifier(col("body"), UPSTREAM_FIELD)))
    return array_distinct(
        concat(
            dataset_ids,
            *(_extract_upstream_ids(name) for name in UPSTREAM_ARRAY_FIELDS),
        )
    )


def downstream_impact(scans: DataFrame) -> DataFrame:
    """List the transitive dependents of each data source and artifact, with minimum hop counts."""
    paths = graph.shortest_paths(_build_edges(_get_current_nodes(scans)))
    return paths.select(*graph.EDGE_COLUMNS, "hops").toDF(
        "client", "upstream_id", "downstream_id", "hops"
    )


def refresh_order(scans: DataFrame) -> DataFrame:
    """Assign artifacts to refresh waves in topological order, flagging those blocked by a cycle."""
    nodes = _get_current_nodes(scans)
    artifact_ids = trees.artifacts(nodes).select("client", "object_id").distinct()
    sources = artifact_ids.toDF("client", "source")
    edges = join_on(_build_edges(nodes), sources, sources.columns, "left_semi")
    depths = graph.longest_paths(edges).select(
        "client",
        col("target").alias("object_id"),
        "depth",
        col("depth").isNull().alias("is_blocked"),
    )
    refresh_wave = when(col("is_blocked").isNull(), 0).otherwise(col("depth"))
    return (
        artifact_ids.join(depths, artifact_ids.columns, "left")
        .select(*artifact_ids.columns, refresh_wave.alias("refresh_wave"), "is_blocked")
        .fillna(False)
    )


def dependency_groups(scans: DataFrame) -> DataFrame:
    """Group workspaces into connected components by their artifact dependencies.

    Workspaces in the same group must be migrated together.
    """
    nodes = _get_current_nodes(scans)
    source_workspaces = trees.artifacts(nodes).select(
        "client", col("object_id").alias("source"), col("workspace_id").alias("holder")
    )
    workspace_edges = join_on(
        _build_edges(nodes), source_workspaces, ["client", "source"]
    ).select(
        "client", col("holder").alias("source"), col("workspace_id").alias("target")
    )
    components = graph.connected_components(workspace_edges).toDF(
        "client", "workspace_id", "group_id"
    )
    group_sizes = components.groupBy("client", "group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    workspace_groups = (
        trees.workspaces(nodes)
        .join(components, ["client", "workspace_id"], "left")
        .select(
            "client",
            "workspace_id",
            coalesce("group_id", "workspace_id").alias("group_id"),
        )
    )
    return join_on(
        workspace_groups, group_sizes, ["client", "group_id"], "left"
    ).fillna(1)


def usage_rollup(scans: DataFrame, deliveries: DataFrame, run_date: date) -> DataFrame:
    """Roll up downstream report counts and lookback-window usage to each upstream dependency."""
    nodes = _get_current_nodes(scans)
    report_key = ["client", "target"]
    upstream_key = ["client", "source"]
    downstream_reports = materialize(_get_downstream_reports(nodes))
    view_counts = materialize(
        events.filter_by_creation_date(
            events.get_view_events(deliveries), dates.first_day(run_date), run_date
        )
        .groupBy("client", col("object_id").alias("target"), "user_id")
        .count()
    )
    usage_totals = (
        fan_out_join(downstream_reports, view_counts, report_key)
        .groupBy(*upstream_key)
        .agg(
            F.sum("count").alias("view_count"),
            count_distinct("user_id").alias("viewer_count"),
        )
    )
    report_counts = downstream_reports.groupBy(*upstream_key).agg(
        count("*").alias("downstream_reports")
    )
    return (
        _build_edges(nodes)
        .select(*upstream_key)
        .distinct()
        .join(report_counts, upstream_key, "left")
        .join(usage_totals, upstream_key, "left")
        .withColumnRenamed("source", "upstream_id")
        .fillna(0)
    )


def refresh_value(scans: DataFrame, deliveries: DataFrame, run_date: date) -> DataFrame:
    """Compare each current dataset's refreshes with downstream report views in the lookback window.

    A dataset is ``wasted`` if refreshed but not viewed, and ``stale`` if viewed but not refreshed.
    """
    nodes = _get_current_nodes(scans)
    dataset_key = ["client", "source"]
    recent_events = events.filter_by_creation_date(
        events.deduplicate_events(deliveries), dates.first_day(run_date), run_date
    )
    event_counts = materialize(
        recent_events.groupBy("client", col("object_id").alias("target")).agg(
            count_if(events.is_view()).alias("views"),
            count_if(col("activity") == events.REFRESH).alias("refresh_count"),
        )
    )
    view_counts = (
        join_on(_get_downstream_reports(nodes), event_counts, ["client", "target"])
        .groupBy(*dataset_key)
        .agg(F.sum("views").alias("view_count"))
    )
    is_refreshed = col("refresh_count") > 0
    is_viewed = col("view_count") > 0
    usage_status = (
        when(is_refreshed & is_viewed, "in_use")
        .when(is_refreshed, "wasted")
        .when(is_viewed, "stale")
        .otherwise("idle")
    )
    return (
        nodes.filter(col("object_type") == "dataset")
        .select("client", col("object_id").alias("source"), "workspace_id")
        .join(
            event_counts.withColumnRenamed("target", "source").drop("views"),
            dataset_key,
            "left",
        )
        .join(view_counts, dataset_key, "left")
        .fillna(0)
        .withColumn("verdict", usage_status)
        .withColumnRenamed("source", "dataset_id")
    )


def _get_downstream_reports(nodes: DataFrame) -> DataFrame:
    """Pair each ``source`` with every current report (``target``) downstream of it."""
    reports = snapshots.reports(nodes).select(
        "client", col("object_id").alias("target")
    )
    return graph.ancestors(_build_edges(nodes), reports)


def _extract_upstream_ids(array_field: str) -> Column:
    elements = V.elements(col("body"), array_field)
    return array_compact(
        transform(
            elements,
            lambda element: V.identifier(element, UPSTREAM_ARRAY_FIELDS[array_field]),
        )
    )


def _get_current_nodes(scans: DataFrame) -> DataFrame:
    return snapshots.get_current_nodes(scans, upstream_ids=upstream_ids())


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build an edge from each upstream id to the artifact that references it.

    ``workspace_id`` is the workspace of the target artifact.
    """
    return trees.artifacts(nodes).select(
        "client",
        explode("upstream_ids").alias("source"),
        col("object_id").alias("target"),
        "workspace_id",
    )
