"""Approximate reports built on mergeable sketches, whose size is bounded for any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from tenant_lake.analytics.spend import daily_cost_series
from tenant_lake.functions import dates, money
from tenant_lake.operators import events
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import deduplicate_new_rows
from tenant_lake.session import materialize
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import UpsertTable

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
VIEWER_SKETCH_LG_K = 14

PERCENTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# With this many counters, a report's count error is at most 0.1% of its tenant's views.
MAX_TRACKED_REPORTS = 3000


def viewer_sketch_table(lake: Lake) -> UpsertTable:
    """Return the table of daily viewer sketches per workspace, upserted by whole tenant-day."""
    return lake.state("viewer_sketches", ["client", "view_date"])


def store_viewer_sketches(lake: Lake, activities: DataFrame) -> None:
    """Recompute sketches for each tenant-day in ``activities`` from all its ingested events."""
    ledger = lake.ledger("viewer_sketches")
    day_key = ["client", "view_date"]
    dated_events = activities.withColumn("view_date", to_date("creation_time"))
    new_events = deduplicate_new_rows(
        ledger, dated_events, events.EVENT_KEY, "landed_at"
    )
    entries = new_events.select(
        "event_id", *day_key, "activity", "user_id", "workspace_id"
    )
    ledger.append(
        entries.sortWithinPartitions("view_date"), rebalance=False, key=events.EVENT_KEY
    )
    affected_days = materialize(dated_events.select(*day_key).distinct())
    min_date = lit(affected_days.agg(F.min("view_date")).first()[0]).cast("date")
    # Hash the user ID because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), VIEWER_SKETCH_LG_K)
    viewer_sketch_table(lake).upsert(
        ledger.read()
        .filter(
            events.is_view()
            & col("user_id").isNotNull()
            & (col("view_date") >= min_date)
        )
        .groupBy(*day_key, "workspace_id")
        .agg(count("*").alias("view_count"), sketch.alias("viewers"))
        .join(affected_days, day_key, "left_semi")
    )


def monthly_viewers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly distinct viewers per workspace and per tenant."""
    month_key = ["client", "month_start"]
    rollup_level = when(grouping("workspace_id") == 0, "workspace").otherwise("client")
    return (
        daily_sketches.withColumn("month_start", dates.month_start("view_date"))
        .groupingSets(
            [[*month_key, "workspace_id"], month_key], *month_key, "workspace_id"
        )
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("view_count").alias("view_count"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("viewer_estimate"),
        )
        .select(
            *month_key, "rollup_level", "workspace_id", "view_count", "viewer_estimate"
        )
    )


def cost_percentiles(usage: DataFrame) -> DataFrame:
    """Estimate percentiles of daily subscription cost across all tenants, by month and category.

    The sketch operates on doubles, so a second pass recovers each estimate's exact decimal amount.
    """
    group_cols = ["month_start", "meter_category"]
    cost = col("day_cost")
    daily_costs = materialize(
        daily_cost_series(usage).select(
            dates.month_start("usage_date").alias("month_start"),
            "meter_category",
            cost.cast(money.MONEY_TYPE),
            cost.cast("double").alias("rough"),
        )
    )
    estimates = daily_costs.groupBy(*group_cols).agg(
        percentile_approx(
            "rough", list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("at")
    )
    return (
        join_on(daily_costs, estimates, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            F.min(cost).alias("min_cost"),
            F.max(cost).alias("max_cost"),
            *(
                F.min(when(col("rough") == col("at")[index], cost)).alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def heavy_hitter_reports(activities: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return reports whose estimated share of their tenant's views is at least ``min_share``."""
    k = lit(int(1 / min_share) * 2)
    top_k = call_function("approx_top_k", col("object_id"), k, lit(MAX_TRACKED_REPORTS))
    return (
        events.get_view_events(activities)
        .filter(col("object_id").isNotNull())
        .groupBy("client")
        .agg(count("*").alias("client_views"), top_k.alias("top"))
        .select("*", inline("top").alias("report_id", "view_estimate"))
        .filter(col("view_estimate") >= col("client_views") * min_share)
        .select("client", "report_id", "client_views", "view_estimate")
    )
