"""Forecast each subscription's daily cost as its recent level times a day-of-week factor.

Both are medians, which makes them robust to spikes. The level uses only the last week, so it adapts
quickly when a subscription's usage grows or shrinks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    floor,
    lit,
    map_from_entries,
    max_by,
    median,
    posexplode,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
)

from tenant_lake.functions import dates, money
from tenant_lake.operators.costs import SUBSCRIPTION_KEY

PROFILE_WEEKS = 12
BASELINE_DAYS = 28


def aggregate_daily_costs(
    usage: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the exact ``cost`` per subscription for each day with charges in the date range."""
    return (
        usage.filter(dates.in_date_range("usage_ts", start_date, end_date))
        .groupBy(*SUBSCRIPTION_KEY, to_date("usage_ts").alias("day"))
        .agg(money.total("cost_amount").alias("cost"))
    )


def forecast(usage: DataFrame, start_date: date, horizon_days: int = 14) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for subscriptions with recent charges.

    ``baseline_cost`` is the simple mean of the last four weeks, used to benchmark the forecast.
    Charges are aggregated by day first, so each subscription has at most 84 rows of history.
    """
    history_start = start_date - timedelta(weeks=PROFILE_WEEKS)
    history_end = start_date - timedelta(days=1)
    day, cost = col("day"), col("cost")
    recent_total = F.sum(when(day >= dates.first_day(history_end, BASELINE_DAYS), cost))
    histories = (
        aggregate_daily_costs(usage, history_start, history_end)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            map_from_entries(collect_list(struct(day, cost.cast("double")))).alias(
                "by_day"
            ),
            (recent_total.cast("double") / BASELINE_DAYS).alias("baseline_cost"),
        )
        .filter(col("baseline_cost").isNotNull())
    )
    date_spine = posexplode(sequence(lit(history_start), lit(history_end))).alias(
        "index", "day"
    )
    daily_costs = histories.select("*", date_spine).select(
        *SUBSCRIPTION_KEY,
        "baseline_cost",
        floor(col("index") / 7).alias("week"),
        (col("index") % 7).alias("weekday"),
        coalesce(try_element_at("by_day", day), lit(0.0)).alias("cost"),
    )
    week_window = (
        Window.partitionBy(*SUBSCRIPTION_KEY, "week")
        .orderBy("weekday")
        .rowsBetween(-6, 6)
    )
    seasonal_ratio = when(col("week_mean") > 0, cost / col("week_mean"))
    profiles = (
        daily_costs.withColumn("week_mean", avg(cost).over(week_window))
        .groupBy(*SUBSCRIPTION_KEY, "weekday")
        .agg(
            F.max("baseline_cost").alias("baseline_cost"),
            coalesce(median(seasonal_ratio), lit(1.0)).alias("factor"),
            max_by(cost, "week").alias("last_cost"),
        )
    )
    deseasonalized_cost = when(col("factor") > 0, col("last_cost") / col("factor"))
    level = coalesce(
        median(deseasonalized_cost).over(Window.partitionBy(*SUBSCRIPTION_KEY)),
        lit(0.0),
    )
    return (
        profiles.withColumn("forecast_cost", level * col("factor"))
        .filter(col("weekday") < horizon_days)
        .withColumn(
            "ahead", explode(sequence("weekday", lit(horizon_days - 1), lit(7)))
        )
        .withColumn("forecast_date", date_add(lit(start_date), "ahead"))
        .select(*SUBSCRIPTION_KEY, "forecast_date", "forecast_cost", "baseline_cost")
    )


def backtest(usage: DataFrame, start_date: date, horizon_days: int = 14) -> DataFrame:
    """Return the forecast from ``start_date`` joined with each day's ``actual_cost``."""
    join_keys = [*SUBSCRIPTION_KEY, "forecast_date"]
    actuals = aggregate_daily_costs(
        usage, start_date, start_date + timedelta(days=horizon_days - 1)
    ).toDF(*join_keys, "actual_cost")
    joined = forecast(usage, start_date, horizon_days).join(actuals, join_keys, "left")
    return joined.withColumn("actual_cost", money.zero_if_null("actual_cost"))
