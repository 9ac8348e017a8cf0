"""Report usage analytics.

Views are aggregated before joining to avoid skew: even a heavily viewed report contributes only
one row per day to the dimension join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    date_trunc,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    stack,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let
from tenant_lake.keys import REPORT_KEY, USER_KEY, WORKSPACE_KEY
from tenant_lake.operators import events, overlap, sessions, snapshots, trees
from tenant_lake.operators.directory import Directory
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.ranking import top_n_per_group
from tenant_lake.session import materialize

# Audit record ConsumptionMethod values that are pivoted into separate columns.
CHANNELS = ["Web", "Desktop", "Mobile", "Embedded"]
ROLLING_WINDOW_DAYS = (1, 7, 28)


def department_channel_views(activities: DataFrame, directory: Directory) -> DataFrame:
    """Count monthly views by the viewer's department, pivoted by consumption channel."""
    method = let(
        V.parse(col("extra_json")), lambda extra: V.string(extra, "ConsumptionMethod")
    )
    views = events.get_view_events(
        activities.withColumn("channel", when(events.is_view(), method))
    )
    channel = coalesce("channel", lit(""))
    filters = {f"{name.lower()}_views": channel == name for name in CHANNELS}
    filters["other_views"] = ~channel.isin(CHANNELS)
    return (
        views.groupBy(
            *USER_KEY, dates.month_start("creation_time").alias("month_start")
        )
        .agg(*(count_if(condition).alias(name) for name, condition in filters.items()))
        .join(directory.users, USER_KEY, "left")
        .groupBy("client", "month_start", "department")
        .agg(
            *(F.sum(name).alias(name) for name in filters),
            count("user_id").alias("viewer_count"),
        )
    )


def report_usage_daily(activities: DataFrame, scans: DataFrame) -> DataFrame:
    """Count daily views and viewers per report, with the current report and workspace names."""
    nodes = snapshots.get_current_nodes(scans, name=trees.text_field("name"))
    names = trees.workspaces(nodes).select(
        *WORKSPACE_KEY, col("name").alias("workspace_name")
    )
    reports = join_on(_get_report_names(nodes), names, WORKSPACE_KEY)
    dimension_cols = ["report_id", "report_name", "workspace_id", "workspace_name"]
    return (
        _get_report_views(activities)
        .groupBy(*REPORT_KEY, to_date("creation_time").alias("view_date"))
        .agg(
            count("*").alias("view_count"),
            count_distinct("user_id").alias("viewer_count"),
        )
        .join(reports, REPORT_KEY, "left")
        .select("client", "view_date", *dimension_cols, "view_count", "viewer_count")
    )


def top_reports_weekly(activities: DataFrame, places: int = 10) -> DataFrame:
    """Return each tenant's most viewed reports per week, with view share and previous-week rank.

    The previous rank is one plus the number of higher-ranked reports that week. Computing this
    count for only the top ``places`` reports avoids sorting all of the tenant's reports.
    """
    week_key = ["client", "week_start"]
    counts = materialize(
        _get_report_views(activities)
        .filter(col("report_id").isNotNull())
        .groupBy(*REPORT_KEY, dates.week_start("creation_time").alias("week_start"))
        .agg(count("*").alias("view_count"))
    )
    sort_key = struct((-col("view_count")).alias("fewer_views"), "report_id")
    previous_week = counts.select(
        *REPORT_KEY,
        date_add("week_start", 7).alias("week_start"),
        sort_key.alias("standing"),
    )
    top_reports = top_n_per_group(
        counts, week_key, [desc("view_count"), "report_id"], places, "report_rank"
    )
    top_reports = materialize(
        top_reports.join(previous_week, [*week_key, "report_id"], "left")
    )
    candidates = previous_week.select(*week_key, col("standing").alias("rival"))
    previous_ranks = (
        join_on(
            candidates, top_reports, week_key, "inner", col("rival") <= col("standing")
        )
        .groupBy(*week_key, "report_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    weekly_totals = counts.groupBy(*week_key).agg(F.sum("view_count").alias("total"))
    view_share = (col("view_count") / col("total")).alias("view_share")
    return (
        top_reports.join(weekly_totals, week_key)
        .join(previous_ranks, [*week_key, "report_id"], "left")
        .select(
            *week_key,
            "report_rank",
            "report_id",
            "view_count",
            view_share,
            "previous_rank",
        )
    )


def unused_reports(
    scans: DataFrame, activities: DataFrame, run_date: date
) -> DataFrame:
    """Find current reports with no views since the start of the lookback window."""
    reports = _get_report_names(
        snapshots.get_current_nodes(scans, name=trees.text_field("name"))
    )
    view_history = (
        _get_report_views(activities)
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("earlier_views"), F.max("creation_time").alias("last_view")
        )
    )
    last_view = col("last_view")
    return (
        reports.join(view_history, REPORT_KEY, "left")
        .filter(
            last_view.isNull() | (last_view < dates.midnight(dates.first_day(run_date)))
        )
        .fillna(0)
        .withColumn("idle_days", datediff(lit(run_date), last_view))
    )


def active_viewers_rolling(activities: DataFrame) -> DataFrame:
    """Compute exact distinct viewer counts per tenant over rolling 1-, 7- and 28-day windows.

    Each active user-day emits a +1 delta on that date and a -1 delta when the window expires or
    the user is next active, whichever comes first. A running sum of the deltas avoids a distinct
    count per window.
    """
    day = col("view_date")
    user_days = (
        _get_user_views(activities)
        .select(*USER_KEY, to_date("creation_time").alias("view_date"))
        .distinct()
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy(*USER_KEY).orderBy(day))
        )
    )

    def make_delta(date_col: Column, days: int, delta: int) -> Column:
        return struct(
            date_col.alias("view_date"), lit(days).alias("days"), lit(delta).alias("by")
        )

    deltas = [make_delta(day, days, 1) for days in ROLLING_WINDOW_DAYS]
    deltas += [
        make_delta(least(date_add(day, days), "next_day"), days, -1)
        for days in ROLLING_WINDOW_DAYS
    ]
    col_names = {days: f"viewers_{days}d" for days in ROLLING_WINDOW_DAYS}
    daily_deltas = (
        user_days.select("client", inline(array(*deltas)))
        .groupBy("client", "view_date")
        .agg(
            bool_or(col("by") > 0).alias("has_view"),
            *(
                F.sum(when(col("days") == days, col("by")).otherwise(0)).alias(name)
                for days, name in col_names.items()
            ),
        )
    )
    window = Window.partitionBy("client")
    last_view_date = F.max(when(col("has_view"), day)).over(window)
    valid_until = least(
        date_sub(lead(day).over(window.orderBy(day)), 1), last_view_date
    )
    running_counts = {
        name: F.sum(name).over(window.orderBy(day)) for name in col_names.values()
    }
    return (
        daily_deltas.withColumns({"until": valid_until, **running_counts})
        .filter(day <= col("until"))
        .select(
            "client",
            explode(sequence(day, "until")).alias("view_date"),
            *running_counts,
        )
        .withColumn("stickiness", try_divide("viewers_1d", "viewers_28d"))
    )


def peak_concurrency(activities: DataFrame) -> DataFrame:
    """Compute peak concurrent viewing sessions and the earliest peak minute per tenant and day.

    Each session emits a +1 and a -1 delta for every day it spans. Deltas are aggregated by minute,
    so each window partition has at most 1,441 rows regardless of the number of sessions.
    """
    minute = timedelta(minutes=1)
    day_key = ["client", "view_date"]
    start, end = (
        date_trunc("minute", name) for name in ("session_start", "session_end")
    )
    midnight = col("view_date").cast("timestamp")
    from_ts = greatest(start, midnight)
    to_ts = least(end + minute, midnight + timedelta(days=1))
    deltas = stack(lit(2), from_ts, lit(1), to_ts, lit(-1)).alias("minute", "step")
    concurrency = F.sum("change").over(Window.partitionBy(*day_key).orderBy("minute"))
    return (
        sessions.sessionize(_get_user_views(activities))
        .withColumn("view_date", explode(sequence(to_date(start), to_date(end))))
        .select(*day_key, deltas)
        .groupBy(*day_key, "minute")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("opened"))
        .withColumn("level", concurrency)
        .groupBy(*day_key)
        .agg(
            F.sum("opened").alias("session_count"),
            F.max("level").alias("peak_sessions"),
            min_by("minute", struct(-col("level"), "minute")).alias("peak_minute"),
        )
    )


def viewer_retention(activities: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first view."""
    cohort_key = ["client", "cohort_week"]
    first_week = F.min("week").over(Window.partitionBy(*USER_KEY))
    cohorts = (
        _get_user_views(activities)
        .select(*USER_KEY, dates.week_start("creation_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy(*cohort_key, "week")
        .count()
        .groupBy(*cohort_key)
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias("by_week"),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy("client")))
    )
    weeks = sequence("cohort_week", "last_week", expr("interval 7 days"))
    viewers_by_week = col("by_week")
    return (
        cohorts.select("*", posexplode(weeks).alias("week_offset", "week"))
        .select(
            *cohort_key,
            "week_offset",
            element_at(viewers_by_week, col("cohort_week")).alias("cohort_size"),
            coalesce(try_element_at(viewers_by_week, "week"), lit(0)).alias(
                "active_viewers"
            ),
        )
        .withColumn("retention", col("active_viewers") / col("cohort_size"))
    )


def reports_viewed_together(
    activities: DataFrame, top_n: int = 5, min_shared_viewers: int = 2
) -> DataFrame:
    """Return each report's ``top_n`` most similar reports within its tenant, by viewer overlap."""
    report_viewers = (
        _get_user_views(activities)
        .filter(col("object_id").isNotNull())
        .select(
            "client", col("object_id").alias("owner"), col("user_id").alias("token")
        )
        .distinct()
    )
    return overlap.top_k_similar_sets(
        report_viewers, ["client"], top_n, min_shared_viewers
    ).select(
        "client",
        col("owner_a").alias("report_id"),
        col("rank").alias("partner_rank"),
        col("owner_b").alias("other_report_id"),
        col("shared").alias("shared_viewers"),
        col("similarity").alias("overlap"),
    )


def _get_report_views(activities: DataFrame) -> DataFrame:
    return events.get_view_events(activities).withColumnRenamed(
        "object_id", "report_id"
    )


def _get_user_views(activities: DataFrame) -> DataFrame:
    return events.get_view_events(activities).filter(col("user_id").isNotNull())


def _get_report_names(nodes: DataFrame) -> DataFrame:
    return snapshots.reports(nodes).select(
        "client",
        col("object_id").alias("report_id"),
        "workspace_id",
        col("name").alias("report_name"),
    )
