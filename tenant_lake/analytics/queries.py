"""Report entry points that run each analytics query on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenant_lake.analytics import (
    access,
    estate,
    licenses,
    lineage,
    operations,
    sketches,
    spend,
    usage,
)
from tenant_lake.operators.directory import read_directory
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs
from tenant_lake.sources.lake import Lake


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per tenant and process."""
    inputs = Inputs(spark, data_dir)
    return operations.failure_streaks(inputs["run_logs"], inputs["tenants"])


def activity_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery lag and delivery counts for each day's audit records."""
    return operations.delivery_lag(Inputs(spark, data_dir)["activity_events"])


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scan's missing and extra workspaces relative to the workspace list."""
    inputs = Inputs(spark, data_dir)
    return operations.scan_coverage(
        inputs["workspace_lists"], inputs["workspace_scans"]
    )


def cost_file_gaps(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the date ranges that need a cost backfill for each subscription."""
    return operations.cost_gaps(Inputs(spark, data_dir)["cost_files"], run_date)


def scan_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artifact fields and their JSON types by run date."""
    return operations.schema_drift(Inputs(spark, data_dir)["workspace_scans"])


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for fact rows whose foreign key has no matching dimension row."""
    inputs = Inputs(spark, data_dir)
    return operations.star_integrity(
        inputs["workspace_lists"], inputs["workspace_scans"], inputs["activity_events"]
    )


def workspace_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the members, administrators and content of each current workspace."""
    return estate.workspace_inventory(Inputs(spark, data_dir)["workspace_scans"])


def datasource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the artifacts and workspaces that read each data source."""
    inputs = Inputs(spark, data_dir)
    return estate.datasource_usage(inputs["scan_calls"], inputs["workspace_scans"])


def duplicate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets with near-duplicate schemas as candidates for consolidation."""
    return estate.duplicate_datasets(Inputs(spark, data_dir)["workspace_scans"])


def tenant_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row of inventory, usage and spend metrics per tenant."""
    inputs = Inputs(spark, data_dir)
    return estate.tenant_scorecard(
        inputs["tenants"],
        inputs["workspace_scans"],
        inputs["activity_events"],
        inputs["usage_records"],
        run_date,
    )


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve who can access each current artifact, and through which access path."""
    return access.effective_access(Inputs(spark, data_dir)["workspace_scans"])


def access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List permissions granted, revoked or changed between scans."""
    return access.access_changes(Inputs(spark, data_dir)["workspace_scans"])


def orphaned_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active workspaces without an enabled administrator."""
    inputs = Inputs(spark, data_dir)
    directory = read_directory(inputs["api_pages"])
    return access.orphaned_workspaces(inputs["workspace_scans"], directory)


def risky_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departed, disabled and guest accounts that still have permissions."""
    inputs = Inputs(spark, data_dir)
    directory = read_directory(inputs["api_pages"])
    return access.risky_accounts(
        inputs["workspace_scans"], directory, inputs["activity_events"]
    )


def views_without_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report views with no matching access grant."""
    inputs = Inputs(spark, data_dir)
    return access.views_without_grant(
        inputs["activity_events"], inputs["workspace_scans"]
    )


def restricted_report_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports and shares of reports that were labelled as restricted at event time."""
    inputs = Inputs(spark, data_dir)
    return access.restricted_report_outflow(
        inputs["activity_events"], inputs["workspace_scans"]
    )


def dormant_memberships(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find workspace memberships with no activity in the lookback window."""
    inputs = Inputs(spark, data_dir)
    return access.dormant_memberships(
        inputs["workspace_scans"], inputs["activity_events"], run_date
    )


def frequent_workspace_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of workspace memberships as candidates for access groups."""
    return access.frequent_workspace_sets(Inputs(spark, data_dir)["workspace_scans"])


def access_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with near-identical memberships, with no false negatives."""
    return access.access_peers(Inputs(spark, data_dir)["workspace_scans"])


def license_utilization(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarise the active, idle and disabled users assigned to each licence."""
    inputs = Inputs(spark, data_dir)
    directory = read_directory(inputs["api_pages"])
    return licenses.license_utilization(
        directory, inputs["license_lookups"], inputs["activity_events"], run_date
    )


def reclaimable_licenses(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find reclaimable licences and the workspaces that must be reassigned first."""
    inputs = Inputs(spark, data_dir)
    return licenses.reclaimable_licenses(
        read_directory(inputs["api_pages"]),
        inputs["license_lookups"],
        inputs["activity_events"],
        inputs["workspace_scans"],
        run_date,
    )


def department_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly views by department and channel."""
    inputs = Inputs(spark, data_dir)
    directory = read_directory(inputs["api_pages"])
    return usage.department_channel_views(inputs["activity_events"], directory)


def report_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers per report and day."""
    inputs = Inputs(spark, data_dir)
    return usage.report_usage_daily(
        inputs["activity_events"], inputs["workspace_scans"]
    )


def top_reports_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's ten most viewed reports per week."""
    return usage.top_reports_weekly(Inputs(spark, data_dir)["activity_events"])


def unused_reports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find current reports with no recent views as candidates for cleanup."""
    inputs = Inputs(spark, data_dir)
    return usage.unused_reports(
        inputs["workspace_scans"], inputs["activity_events"], run_date
    )


def active_viewers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers over rolling 1-, 7- and 28-day windows."""
    return usage.active_viewers_rolling(Inputs(spark, data_dir)["activity_events"])


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per tenant and day for capacity planning."""
    return usage.peak_concurrency(Inputs(spark, data_dir)["activity_events"])


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer retention by weekly cohort."""
    return usage.viewer_retention(Inputs(spark, data_dir)["activity_events"])


def reports_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's five most similar reports by viewer overlap."""
    return usage.reports_viewed_together(Inputs(spark, data_dir)["activity_events"])


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly spend by resource group, subscription, tenant and grand total."""
    return spend.rollup(Inputs(spark, data_dir)["usage_records"])


def spend_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest month-over-month cost changes per tenant and month."""
    return spend.top_movers(Inputs(spark, data_dir)["usage_records"])


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose cost exceeds three times the trailing median."""
    return spend.detect_spikes(Inputs(spark, data_dir)["usage_records"])


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between daily cost files and metered usage."""
    inputs = Inputs(spark, data_dir)
    return spend.reconcile_costs(inputs["cost_files"], inputs["usage_records"])


def capacity_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly capacity cost to workspaces in proportion to their views."""
    inputs = Inputs(spark, data_dir)
    return spend.capacity_chargeback(inputs["usage_records"], inputs["activity_events"])


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all downstream dependents of each data source and artifact."""
    return lineage.downstream_impact(Inputs(spark, data_dir)["workspace_scans"])


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artifact a topological refresh level, or flag it as blocked by a cycle."""
    return lineage.refresh_order(Inputs(spark, data_dir)["workspace_scans"])


def workspace_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workspaces whose dependencies require them to be migrated together."""
    return lineage.dependency_groups(Inputs(spark, data_dir)["workspace_scans"])


def lineage_usage_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up report views to upstream datasets, dataflows and data sources."""
    inputs = Inputs(spark, data_dir)
    return lineage.usage_rollup(
        inputs["workspace_scans"], inputs["activity_events"], run_date
    )


def dataset_refresh_value(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Identify datasets that are refreshed but not viewed, or viewed but not refreshed."""
    inputs = Inputs(spark, data_dir)
    return lineage.refresh_value(
        inputs["workspace_scans"], inputs["activity_events"], run_date
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily cost by month and meter category."""
    return sketches.cost_percentiles(Inputs(spark, data_dir)["usage_records"])


def approx_heavy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter reports by their estimated share of tenant views."""
    return sketches.heavy_hitter_reports(Inputs(spark, data_dir)["activity_events"])


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily viewer sketches in a scratch lake, and estimate monthly viewers from them."""
    lake = Lake.scratch(spark)
    sketches.store_viewer_sketches(lake, Inputs(spark, data_dir)["activity_events"])
    return sketches.monthly_viewers(sketches.viewer_sketch_table(lake).read())
