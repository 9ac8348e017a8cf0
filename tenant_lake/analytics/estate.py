"""Tenant inventory reports: workspaces, artifacts and their data sources."""

from __future__ import annotations

import string
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from tenant_lake.analytics.lineage import datasource_ids
from tenant_lake.functions import dates, money
from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let
from tenant_lake.keys import WORKSPACE_KEY
from tenant_lake.operators import events, overlap, snapshots, trees
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.session import materialize
from tenant_lake.sources.services import SCAN_CALL_KEY

COMMON_ARTIFACT_TYPES = ["report", "dataset", "dashboard", "dataflow"]
ADMIN_ROLE = "Admin"


def workspace_inventory(scans: DataFrame) -> DataFrame:
    """Return one row per current workspace with counts of members, admins and artifacts by type.

    ``outside_users`` counts non-members with a direct grant on any of the workspace's artifacts.
    """
    nodes = snapshots.get_current_nodes(
        scans,
        entries=True,
        workspace_name=trees.text_field("name"),
        workspace_state=trees.text_field("state"),
    )
    is_member = trees.is_workspace()
    object_type = col("object_type")
    user_counts = (
        snapshots.entries(nodes)
        .groupBy(*WORKSPACE_KEY, "user_id")
        .agg(
            bool_or(is_member).alias("is_member"),
            bool_or(is_member & (col("access_right") == ADMIN_ROLE)).alias("is_admin"),
        )
        .groupBy(*WORKSPACE_KEY)
        .agg(
            count_if("is_member").alias("member_count"),
            count_if("is_admin").alias("admin_count"),
            count_if(~col("is_member")).alias("outside_users"),
        )
    )
    type_conditions = {
        f"{name}_count": object_type == name for name in COMMON_ARTIFACT_TYPES
    }
    type_conditions["other_count"] = ~object_type.isin(COMMON_ARTIFACT_TYPES)
    artifact_counts = (
        trees.artifacts(nodes)
        .groupBy(*WORKSPACE_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            )
        )
    )
    count_cols = ["member_count", "admin_count", *type_conditions, "outside_users"]
    return (
        trees.workspaces(nodes)
        .join(user_counts, WORKSPACE_KEY, "left")
        .join(artifact_counts, WORKSPACE_KEY, "left")
        .select(*WORKSPACE_KEY, "workspace_name", "workspace_state", *count_cols)
        .fillna(0)
    )


def datasource_usage(calls: DataFrame, scans: DataFrame) -> DataFrame:
    """Count the artifacts and workspaces that read each data source.

    Includes every data source described in a scan or referenced by a current artifact.
    """
    datasource_key = ["client", "datasource_id"]
    source = col("source")
    instances = V.elements(V.parse(col("result_body")), "datasourceInstances")
    source_records = (
        calls.filter(col("error_text").isNull())
        .select(*SCAN_CALL_KEY, posexplode(instances).alias("index", "source"))
        .select(
            "client",
            struct("batch_no", "detail_level", "index").alias("place"),
            V.identifier(source, "datasourceId").alias("datasource_id"),
            lit(True).alias("is_described"),
            V.string(source, "datasourceType").alias("datasource_type"),
            V.string(source, "connectionDetails", "server").alias("server_name"),
            V.string(source, "connectionDetails", "database").alias("database_name"),
        )
        .filter(col("datasource_id").isNotNull())
    )
    source_metadata = first_row_per_group(
        source_records, datasource_key, ["place"]
    ).drop("place")
    usage_counts = (
        trees.artifacts(snapshots.get_current_nodes(scans, sources=datasource_ids()))
        .select(
            *WORKSPACE_KEY, explode(array_distinct("sources")).alias("datasource_id")
        )
        .groupBy(*datasource_key)
        .agg(
            count("*").alias("artifact_count"),
            count_distinct("workspace_id").alias("workspace_count"),
        )
    )
    return (
        source_metadata.join(usage_counts, datasource_key, "full")
        .fillna(0)
        .fillna(False)
    )


def duplicate_datasets(
    scans: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of current datasets within a tenant that have near-duplicate schemas."""

    def normalize_name(value: Column) -> Column:
        return translate(
            V.string(value, "name"), string.ascii_uppercase, string.ascii_lowercase
        )

    def get_qualified_columns(table: Column) -> Column:
        return let(
            normalize_name(table),
            lambda name: transform(
                V.elements(table, "columns"),
                lambda column: concat(
                    length(name), lit(":"), name, normalize_name(column)
                ),
            ),
        )

    is_dataset = col("object_type") == "dataset"
    columns = flatten(
        transform(V.elements(col("body"), "tables"), get_qualified_columns)
    )
    nodes = snapshots.get_current_nodes(
        scans, schema=when(is_dataset, array_compact(columns))
    )
    column_sets = nodes.filter(is_dataset).select(
        "client",
        col("object_id").alias("owner"),
        explode(array_distinct("schema")).alias("token"),
    )
    pairs = overlap.find_similar_sets(column_sets, ["client"], threshold)
    return pairs.toDF(
        "client", "dataset_a", "dataset_b", "shared_columns", "similarity"
    )


def tenant_scorecard(
    tenants: DataFrame,
    scans: DataFrame,
    deliveries: DataFrame,
    usage: DataFrame,
    run_date: date,
) -> DataFrame:
    """Summarize each tenant's current inventory, and its usage and cost in the lookback window."""
    window_start = dates.first_day(run_date)
    nodes = snapshots.get_current_nodes(scans, entries=True)
    view_counts = materialize(
        events.filter_by_creation_date(
            events.get_view_events(deliveries), window_start, run_date
        )
        .groupBy("client", "user_id", "object_id")
        .count()
    )
    reports = snapshots.reports(nodes)
    count_inputs = {
        "workspace_count": trees.workspaces(nodes),
        "report_count": reports,
        "member_count": snapshots.members(nodes).select("client", "user_id").distinct(),
        "viewer_count": view_counts.select("client", "user_id").dropna().distinct(),
        "reports_viewed": reports.join(
            view_counts.select("client", "object_id").distinct(),
            ["client", "object_id"],
            "left_semi",
        ),
    }
    measure_dfs = [
        *(df.select("client", lit(1).alias(name)) for name, df in count_inputs.items()),
        view_counts.select("client", col("count").alias("view_count")),
        usage.filter(dates.in_date_range("usage_ts", window_start, run_date)).select(
            "client", "cost_amount"
        ),
    ]
    measures = [*list(count_inputs)[:3], "view_count", *list(count_inputs)[3:]]
    totals = (
        union_by_name(measure_dfs)
        .groupBy("client")
        .agg(*(F.sum(name).alias(name) for name in (*measures, "cost_amount")))
    )
    cost = money.zero_if_null("cost_amount")
    return (
        tenants.join(totals, "client", "left")
        .select(
            "client",
            *measures,
            cost.alias("total_cost"),
            try_divide(cost.cast("double"), "viewer_count").alias("cost_per_viewer"),
        )
        .fillna(0, measures)
    )
