"""Spend analytics: rollups, monthly changes, spike detection, reconciliation and chargeback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    get,
    grouping,
    lit,
    shiftright,
    sort_array,
    to_date,
    unix_date,
    when,
)

from tenant_lake.functions import dates, money
from tenant_lake.operators import costs, events
from tenant_lake.operators.costs import SPEND_KEY, SUBSCRIPTION_KEY
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.ranking import top_n_per_group
from tenant_lake.session import materialize

CAPACITY_CATEGORY = "BI Capacity"

# Maps each monthly rollup level to the grouping column it adds to its parent level.
ROLLUP_LEVELS = {
    "client": "client",
    "subscription": "subscription_id",
    "resource_group": "resource_group",
}


def rollup(usage: DataFrame) -> DataFrame:
    """Roll up monthly spend by resource group, subscription, tenant and grand total.

    Charges are pre-aggregated at the finest grain, so the four grouping sets expand fewer rows.
    """
    columns = list(ROLLUP_LEVELS.values())
    amount = col("cost_amount")
    base_totals = usage.groupBy(
        dates.month_start("usage_ts").alias("month_start"), *columns
    ).agg(
        F.sum(amount).alias("cost"),
        F.sum(when(amount < 0, amount)).alias("refunded"),
        count("*").alias("records"),
    )
    rollup_level = lit("all")
    for name, column in ROLLUP_LEVELS.items():
        rollup_level = when(grouping(column) == 0, name).otherwise(rollup_level)
    grouping_sets = [
        ["month_start", *columns[:depth]] for depth in range(len(columns) + 1)
    ]
    return (
        base_totals.groupingSets(grouping_sets, "month_start", *columns)
        .agg(
            rollup_level.alias("rollup_level"),
            money.total("cost").alias("total_cost"),
            money.total("refunded").alias("refunds"),
            F.sum("records").alias("record_count"),
        )
        .select(
            "month_start",
            "rollup_level",
            *columns,
            "total_cost",
            "refunds",
            "record_count",
        )
    )


def top_movers(usage: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the largest absolute month-over-month cost changes per tenant and month."""
    item_key = ["subscription_id", "resource_group", "meter_category"]
    month = col("month_start")
    monthly = materialize(
        usage.groupBy(
            "client", dates.month_start("usage_ts").alias("month_start"), *item_key
        ).agg(F.sum("cost_amount").alias("cost"))
    )
    current = monthly.withColumns(
        {"current_cost": col("cost"), "cost_change": col("cost")}
    )
    previous = monthly.withColumns(
        {
            "month_start": add_months(month, 1),
            "previous_cost": col("cost"),
            "cost_change": -col("cost"),
        }
    )
    amount_cols = ["previous_cost", "current_cost", "cost_change"]
    changes = (
        union_by_name([current, previous])
        .groupBy("client", "month_start", *item_key)
        .agg(*(money.total(name).alias(name) for name in amount_cols))
        .filter(col("cost_change") != 0)
    )
    bounds = monthly.groupBy("client").agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    in_range = (month > col("first")) & (month <= col("last"))
    changes = join_on(changes, bounds, ["client"], "left_semi", in_range)
    order_by = [F.abs("cost_change").desc(), *item_key]
    ranked = top_n_per_group(
        changes, ["client", "month_start"], order_by, top_n, "mover_rank"
    )
    return ranked.select("client", "month_start", "mover_rank", *item_key, *amount_cols)


def daily_cost_series(usage: DataFrame) -> DataFrame:
    """Compute ``day_cost`` per subscription and meter category, omitting days without charges."""
    usage_date = to_date("usage_ts").alias("usage_date")
    day_cost = coalesce(F.sum("cost_amount"), lit(0)).alias("day_cost")
    return usage.groupBy(*SUBSCRIPTION_KEY, "meter_category", usage_date).agg(day_cost)


def detect_spikes(
    usage: DataFrame, factor: int = 3, window_days: int = 28, min_days: int = 14
) -> DataFrame:
    """Find days whose cost exceeds ``factor`` times the exact trailing median of their series."""
    series_key = [*SUBSCRIPTION_KEY, "meter_category"]
    series_window = Window.partitionBy(*series_key).orderBy(unix_date("usage_date"))
    baseline_window = series_window.rangeBetween(-window_days, -1)
    num_days = array_size("baseline")
    mid_values = [
        get("baseline", shiftright(index, 1)) for index in (num_days - 1, num_days)
    ]
    twice_median = mid_values[0] + mid_values[1]
    return (
        daily_cost_series(usage)
        .withColumn(
            "baseline", sort_array(collect_list("day_cost").over(baseline_window))
        )
        .filter((num_days >= min_days) & (twice_median > 0))
        .filter(col("day_cost") * 2 > twice_median * factor)
        .select(
            *series_key,
            "usage_date",
            col("day_cost").cast(money.MONEY_TYPE),
            (twice_median.cast("double") / 2).alias("baseline_median"),
            num_days.alias("baseline_days"),
        )
    )


def reconcile_costs(cost_files: DataFrame, usage: DataFrame) -> DataFrame:
    """Return discrepancies between daily cost files and metered charges for the days they cover."""
    cost_rows = materialize(
        costs.read_files(cost_files.filter(col("file_kind") == "daily"))
    )
    cost_day = date_sub("run_date", 1)
    covered = costs.readable_files(cost_rows).select(
        *SUBSCRIPTION_KEY, cost_day.alias("usage_date")
    )
    cost = col("total_cost")
    landed = (
        costs.valid_rows(cost_rows)
        .filter(col("usage_date") == cost_day)
        .select(*SPEND_KEY, cost.alias("landed_cost"), (-cost).alias("difference"))
    )
    metered = join_on(
        costs.daily_totals(usage), covered, covered.columns, "left_semi"
    ).select(*SPEND_KEY, cost.alias("metered_cost"), cost.alias("difference"))
    # A signed sum preserves scale 12; subtracting two precision-38 decimals would reduce it to 11.
    return (
        union_by_name([landed, metered])
        .groupBy(*SPEND_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("landed_cost", "metered_cost", "difference")
            )
        )
        .filter(col("difference") != 0)
    )


def capacity_chargeback(usage: DataFrame, activities: DataFrame) -> DataFrame:
    """Allocate each tenant's monthly capacity cost to workspaces in proportion to report views.

    A month with no views produces a single row with the full cost and a null ``workspace_id``.
    """
    pool_key = ["client", "month_start"]
    pools = (
        usage.filter(col("meter_category") == CAPACITY_CATEGORY)
        .groupBy("client", dates.month_start("usage_ts").alias("month_start"))
        .agg(money.total("cost_amount").alias("pool_cost"))
    )
    views = materialize(
        events.get_view_events(activities)
        .groupBy(
            "client",
            dates.month_start("creation_time").alias("month_start"),
            "workspace_id",
        )
        .agg(count("*").alias("view_count"))
    )
    view_totals = views.groupBy(*pool_key).agg(F.sum("view_count").alias("pool_views"))
    pools = materialize(pools.join(view_totals, pool_key, "left"))
    shares = union_by_name(
        [join_on(views, pools, pool_key), pools.filter("pool_views is null")]
    )
    view_share = coalesce(col("view_count") / col("pool_views"), lit(1.0))
    allocated = (col("pool_cost").cast("double") * view_share).alias("allocated_cost")
    return shares.select(
        *pool_key, "workspace_id", "view_count", "pool_cost", allocated
    ).fillna(0, ["view_count"])
