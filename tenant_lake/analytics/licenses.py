"""License reports: assignments, utilization and reclaimable licenses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tenant_lake.analytics.estate import ADMIN_ROLE
from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.keys import USER_KEY, WORKSPACE_KEY
from tenant_lake.operators import events, snapshots
from tenant_lake.operators.directory import Directory


def license_utilization(
    directory: Directory, lookups: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Count active, idle and disabled holders per tenant and license over the lookback window."""
    recent_events = events.filter_by_creation_date(
        events.deduplicate_events(deliveries), dates.first_day(run_date), run_date
    )
    active_users = (
        recent_events.select(*USER_KEY).distinct().withColumn("is_active", lit(True))
    )
    is_enabled = ~col("is_disabled")
    return (
        _get_assigned_licenses(lookups)
        .join(directory.users, USER_KEY)
        .join(active_users, USER_KEY, "left")
        .groupBy("client", "sku_id")
        .agg(
            F.min("sku_name").alias("sku_name"),
            count("*").alias("holders"),
            count_if(is_enabled & col("is_active")).alias("active_holders"),
            count_if(is_enabled & col("is_active").isNull()).alias("idle_holders"),
            count_if("is_disabled").alias("disabled_holders"),
        )
    )


def reclaimable_licenses(
    directory: Directory,
    lookups: DataFrame,
    deliveries: DataFrame,
    scans: DataFrame,
    run_date: date,
) -> DataFrame:
    """Find licenses assigned to users who are disabled or had no activity in the lookback window.

    ``sole_admin_of`` counts the current workspaces where the user is the only admin. These need
    another admin before the license is reclaimed.
    """
    members = snapshots.members(
        snapshots.get_current_nodes(scans, artifacts=False, entries=True)
    )
    sole_admins = (
        members.filter(col("access_right") == ADMIN_ROLE)
        .groupBy(*WORKSPACE_KEY)
        .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("last_admin"))
        .filter(col("user_id") == col("last_admin"))
        .groupBy(*USER_KEY)
        .agg(count("*").alias("sole_admin_of"))
    )
    last_activity = col("last_activity")
    reason = (
        when(col("is_disabled"), "disabled")
        .when(last_activity.isNull(), "never_active")
        .when(last_activity < dates.midnight(dates.first_day(run_date)), "idle")
    )
    return (
        _get_assigned_licenses(lookups)
        .join(directory.users, USER_KEY)
        .join(events.last_activity(deliveries, USER_KEY), USER_KEY, "left")
        .select(*USER_KEY, "sku_id", "sku_name", reason.alias("reason"), last_activity)
        .filter(col("reason").isNotNull())
        .join(sole_admins, USER_KEY, "left")
        .fillna(0)
    )


def _get_assigned_licenses(lookups: DataFrame) -> DataFrame:
    license_col = col("licence")
    return (
        lookups.filter(col("error_text").isNull())
        .select(
            *USER_KEY,
            explode(V.elements(V.parse(col("body")), "value")).alias("licence"),
        )
        .groupBy(*USER_KEY, V.string(license_col, "skuId").alias("sku_id"))
        .agg(F.min(V.string(license_col, "skuPartNumber")).alias("sku_name"))
        .filter(col("sku_id").isNotNull())
    )
