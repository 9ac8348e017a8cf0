"""Run individual job steps on a directory of input tables, without writing to the lake."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    inline,
    lit,
    map_keys,
    sort_array,
    to_date,
)

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.operators import (
    costs,
    events,
    manifest,
    merge,
    normalize,
    paging,
    trees,
    widen,
)
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.operators.snapshots import SNAPSHOT_KEY, split_latest_run
from tenant_lake.session import materialize
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs


def user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user access rights on workspaces and artifacts, per tenant and run date."""
    scans = Inputs(spark, data_dir)["workspace_scans"]
    return normalize.user_access(normalize.flatten(scans))


def workspace_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct profiles of workspace members, per tenant and run date."""
    scans = Inputs(spark, data_dir)["workspace_scans"]
    return normalize.user_profiles(normalize.flatten(scans, artifacts=False))


def workspace_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in each workspace, across all object types."""
    return normalize.workspace_content(_flat_artifacts(spark, data_dir))


def cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all cost files into named, typed columns and flag malformed rows."""
    rows = costs.read_files(Inputs(spark, data_dir)["cost_files"])
    return rows.filter(col("status") != "empty_file").drop("raw_text")


def daily_cost(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sum the last 365 days of charges by subscription, day and labels."""
    usage = Inputs(spark, data_dir)["usage_records"]
    start_date = dates.first_day(run_date, costs.HISTORY_DAYS)
    return costs.daily_totals(
        usage.filter(dates.in_date_range("usage_ts", start_date, run_date))
    )


def lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's files by dataset, owner and day."""
    return manifest.build_file_catalogue(Inputs(spark, data_dir)["lake_files"]).drop(
        "modified_at"
    )


def activity_refetch_plan(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each tenant's missing or incomplete activity days."""
    inputs = Inputs(spark, data_dir)
    return manifest.refetch_plan(inputs["tenants"], inputs["lake_files"], run_date)


def cost_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's registry entries and whether their subscriptions need a backfill."""
    inputs = Inputs(spark, data_dir)
    matches = manifest.match_subscriptions(
        inputs["tenants"], inputs["subscription_registry"]
    )
    return manifest.with_pull_mode(materialize(matches), inputs["lake_files"])


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored page chain is complete and where incomplete chains stop."""
    return paging.audit_chains(Inputs(spark, data_dir)["api_pages"])


def unnest_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scanned artifact, with its position in the document."""
    artifacts = trees.artifacts(
        trees.flatten_scans(Inputs(spark, data_dir)["workspace_scans"])
    )
    return artifacts.select(*trees.POSITION_COLUMNS, "workspace_id", "object_id")


def workspace_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access rights of workspace members, including duplicates."""
    nodes = trees.flatten_scans(
        Inputs(spark, data_dir)["workspace_scans"], artifacts=False, entries=True
    )
    return trees.members(nodes).select(*SNAPSHOT_KEY, *normalize.GRANT_KEY)


def artifact_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access rights of users listed on artifacts, including duplicates."""
    nodes = trees.flatten_scans(
        Inputs(spark, data_dir)["workspace_scans"], entries=True
    )
    return trees.user_entries(trees.artifacts(nodes)).select(
        *SNAPSHOT_KEY, *normalize.GRANT_KEY
    )


def string_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artifact and JSON string field, including duplicates."""
    attribute_sets = normalize.artifact_attributes(_flat_artifacts(spark, data_dir))
    attribute_cols = inline("attributes").alias("attribute_name", "attribute_value")
    return attribute_sets.select(
        *SNAPSHOT_KEY, "collection_name", "object_id", attribute_cols
    )


def distinct_attribute_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate artifacts on all columns, keeping different attribute sets that share an id."""
    attribute_sets = normalize.artifact_attributes(_flat_artifacts(spark, data_dir))
    attribute_count = array_size("attributes").alias("attribute_count")
    return attribute_sets.distinct().select(
        *SNAPSHOT_KEY, "collection_name", "object_id", attribute_count
    )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workspace lists to a wide table with one typed column per JSON key."""
    parsed = materialize(
        normalize.parse_records(Inputs(spark, data_dir)["workspace_lists"])
    )
    return widen.widen_records(normalize.workspace_records(parsed))


def stamped_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workspace records with their tenant, load date and remaining source field names."""
    parsed = normalize.parse_records(Inputs(spark, data_dir)["workspace_lists"])
    field_names = array_join(sort_array(map_keys("fields")), ",").alias("field_names")
    return normalize.workspace_records(parsed).select(
        *normalize.LOAD_METADATA_COLUMNS, "workspace_id", field_names
    )


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that would be quarantined from each bronze input, by tenant and reason."""
    inputs = Inputs(spark, data_dir)
    workspace_lists = normalize.parse_records(inputs["workspace_lists"])
    scans = normalize.flatten(inputs["workspace_scans"])
    rejects = {
        "workspace_lists": normalize.rejected_records(workspace_lists),
        "workspace_scans": normalize.rejected_scan_items(scans),
        "cost_files": costs.rejected_rows(costs.read_files(inputs["cost_files"])),
    }
    return _count_by_input(rejects, col("reason"))


def load_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the records in each input and the new events, by tenant and run date."""
    inputs = Inputs(spark, data_dir)
    raw_events = inputs["activity_events"].withColumn("run_date", to_date("landed_at"))
    is_user_listing = (col("endpoint") == "users") & (col("request_key") == "all")
    pages = inputs["api_pages"].filter(is_user_listing)
    users = paging.assemble_responses(
        pages, pages.select(*paging.CHAIN_KEY).distinct()
    ).records
    responses = inputs["license_lookups"].filter(col("error_text").isNull()).distinct()
    licenses = responses.select(
        "client", explode(V.elements(V.parse(col("body")), "value"))
    )
    records = {
        "workspace_lists": inputs["workspace_lists"],
        "workspace_scans": inputs["workspace_scans"],
        "activity_events": raw_events,
        "inserted_events": events.deduplicate_events(raw_events),
        "cost_files": costs.valid_rows(costs.read_files(inputs["cost_files"])),
        "users": users.withColumn("run_date", lit(run_date)),
        "licenses": licenses.withColumn("run_date", lit(run_date)),
    }
    return _count_by_input(records, col("run_date"))


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated report view events."""
    views = events.get_view_events(Inputs(spark, data_dir)["activity_events"])
    day = to_date("creation_time").alias("day")
    detail_cols = ["user_id", "workspace_id", "object_id", "extra_json"]
    return views.select("client", "event_id", "creation_time", day, *detail_cols)


def activity_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE - timedelta(days=1)
) -> DataFrame:
    """Return the audit records for one UTC day, defaulting to the last complete day."""
    return events.filter_by_creation_date(
        Inputs(spark, data_dir)["activity_events"], day, day
    )


def tenant_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match subscription registry entries to tenants and flag ambiguous matches."""
    inputs = Inputs(spark, data_dir)
    return manifest.match_subscriptions(
        inputs["tenants"], inputs["subscription_registry"]
    )


def new_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants that first appear on the latest run date."""
    previous_grants, latest_grants = (
        normalize.user_access(normalize.flatten(scans))
        for scans in split_latest_run(Inputs(spark, data_dir)["workspace_scans"])
    )
    return merge.filter_new_rows(
        latest_grants, previous_grants, ["client", *normalize.GRANT_KEY]
    )


def merged_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reported costs, plus metered totals for unreported days and labels."""
    reported, metered = _reported_and_metered_costs(Inputs(spark, data_dir))
    return merge.merge_new_rows(materialize(reported), metered, costs.SPEND_KEY)


def stacked_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reported and metered costs for comparison. Metered rows have a null ``file_kind``."""
    return merge.union_by_name(_reported_and_metered_costs(Inputs(spark, data_dir)))


def _flat_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.flatten(Inputs(spark, data_dir)["workspace_scans"], entries=False)


def _reported_and_metered_costs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return reported and metered costs per day and labels, deduplicating overlapping files."""
    reported = costs.valid_rows(costs.read_files(inputs["cost_files"]))
    deduplicated = first_row_per_group(
        reported, costs.SPEND_KEY, ["run_date", "file_kind", "total_cost"]
    )
    return deduplicated, costs.daily_totals(inputs["usage_records"])


def _count_by_input(tables: dict[str, DataFrame], group_col: Column) -> DataFrame:
    rows = merge.union_by_name(
        table.select("client", lit(name).alias("input_name"), group_col)
        for name, table in tables.items()
    )
    return rows.groupBy(*rows.columns).agg(count("*").alias("row_count"))
