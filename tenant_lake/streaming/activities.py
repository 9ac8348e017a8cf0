"""Streaming jobs for incoming audit records.

A day's data can arrive weeks late, and a duplicate event can differ from the original in any field,
including its timestamp. No watermark could safely evict an event id, so seen ids are persisted in a
ledger table instead of executor state. Each job then recomputes only the hours, sessions or pairs
affected by a batch, using the ledger's events for that time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    date_trunc,
    explode,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.keys import USER_KEY
from tenant_lake.operators import events, sessions
from tenant_lake.operators.events import EVENT_KEY
from tenant_lake.operators.joins import fan_out_join, join_on, prefilter_by_keys
from tenant_lake.operators.merge import deduplicate_new_rows, insert_new
from tenant_lake.plans import gold
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import AppendTable, UpsertTable
from tenant_lake.streaming.files import Inbox, drain, set_aside

MAX_DELAY = timedelta(days=30)
EXPORT_WINDOW = timedelta(minutes=30)

EXTRACTED_ACTIVITIES = "extracted_activities"
WORKSPACE_HOUR_KEY = ["client", "workspace_id", "hour_start"]


def load_activities(lake: Lake, inbox: Inbox) -> None:
    """Load each event into the activity fact table once, despite late or duplicate deliveries."""
    inbox.feed(lake, "activities_to_gold", "activity_events", add_events)


def load_extracted(lake: Lake) -> None:
    """Load new events from the bronze files written by the activity extract since the last call."""
    bronze = lake.on(None).bronze_activities()
    if bronze.has_slices():
        drain(
            lake,
            EXTRACTED_ACTIVITIES,
            events.from_bronze(bronze.read(stream=True)),
            add_extracted,
        )


def count_hourly_views(lake: Lake, inbox: Inbox) -> None:
    """Update view counts per workspace and hour; quarantine rows more than ``MAX_DELAY`` late."""
    inbox.feed(lake, "hourly_views", "activity_events", update_hours)


def track_sessions(lake: Lake, inbox: Inbox) -> None:
    """Update each user's viewing sessions. A late view may extend a session or merge two."""
    inbox.feed(lake, "viewing_sessions", "activity_events", update_sessions)


def pair_exports(lake: Lake, inbox: Inbox) -> None:
    """Join each export to the same user's views of that report in the preceding 30 minutes."""

    def drop_late_events(df: DataFrame) -> DataFrame:
        return df.filter(_is_within_max_delay())

    inbox.feed(
        lake, "exports_after_views", "activity_events", add_pairs, drop_late_events
    )


def hourly_views(lake: Lake) -> UpsertTable:
    return lake.state("hourly_views", WORKSPACE_HOUR_KEY)


def late_activities_table(lake: Lake) -> AppendTable:
    return lake.rejects("late_activities")


def viewing_sessions(lake: Lake) -> UpsertTable:
    return lake.state("viewing_sessions", [*USER_KEY, "session_start"])


def export_pairs_table(lake: Lake) -> AppendTable:
    return lake.gold("fact_exports_after_views")


def add_events(lake: Lake, batch: DataFrame, *places: str) -> None:
    """Insert the first delivery of each new event; ``places`` columns break ``landed_at`` ties."""
    fact_table = lake.gold(gold.ACTIVITIES.name)
    new_events = deduplicate_new_rows(
        fact_table, batch, EVENT_KEY, "landed_at", *places
    ).drop(*places)
    fact_rows = new_events.withColumn("dwh_date", to_date("landed_at"))
    fact_table.append(fact_rows, rebalance=False, key=EVENT_KEY, unique=True)


def add_extracted(lake: Lake, batch: DataFrame) -> None:
    is_malformed = col("pos").isNull() | col("extra_json").isNull()
    reason = when(is_malformed, "bad_line").when(
        concat_ws("", "event_id") == "", "no_key"
    )
    location = concat_ws("/", "run_date", "client", "activity_date", "pos")
    rejects = batch.select(location, reason, "doc").toDF("place", "reason", "raw_text")
    set_aside(EXTRACTED_ACTIVITIES, lake, rejects.dropna())
    add_events(
        lake,
        batch.filter(reason.isNull()).drop("run_date", "doc"),
        "activity_date",
        "pos",
    )


def update_hours(lake: Lake, batch: DataFrame) -> None:
    """Recompute each affected hour's view count. Unlike incrementing it, this is idempotent."""
    ledger = lake.ledger("hourly_views")
    hour = date_trunc("hour", "creation_time")

    def upsert_counts() -> None:
        on_time_events = batch.filter(_is_within_max_delay())
        event_time = col("creation_time")
        _append_unseen_events(ledger, on_time_events, "workspace_id")
        batch_views = on_time_events.filter(events.is_view())
        views = ledger.read().filter(
            events.is_view() & _time_range_filter(batch_views, timedelta(hours=1))
        )
        views = views.withColumn("hour_start", hour).select(
            *WORKSPACE_HOUR_KEY, event_time
        )
        # Mark affected hours with null-timestamp rows, so counting and filtering share one shuffle.
        markers = batch_views.withColumn("hour_start", hour).select(
            *WORKSPACE_HOUR_KEY, lit(None)
        )
        aggregates = count(event_time).alias("view_count"), F.max(event_time).alias(
            "last_view"
        )
        is_touched = bool_or(event_time.isNull()).alias("is_touched")
        counts = (
            views.union(markers)
            .groupBy(*WORKSPACE_HOUR_KEY)
            .agg(*aggregates, is_touched)
        )
        updates = counts.filter(col("is_touched") & (col("view_count") > 0))
        hourly_views(lake).upsert(updates.drop("is_touched"), rebalance=False)

    def quarantine_late_events() -> None:
        late_events = batch.filter(~_is_within_max_delay()).distinct()
        insert_new(late_activities_table(lake), late_events, [*EVENT_KEY, "landed_at"])

    run_concurrently(lake.spark, [upsert_counts, quarantine_late_events])


def update_sessions(lake: Lake, batch: DataFrame) -> None:
    """Re-sessionize each affected user's views from the first session a new view could change."""
    table = viewing_sessions(lake)
    ledger = lake.ledger("viewing_sessions")
    _append_unseen_events(ledger, batch, "user_id", "object_id")
    event_time = col("creation_time")
    is_user_view = events.is_view() & col("user_id").isNotNull()
    affected_users = (
        batch.filter(is_user_view)
        .groupBy(*USER_KEY)
        .agg(F.min(event_time).alias("since"))
    )
    stale_sessions = None
    if table.exists():
        is_affected = col("session_end") >= col("since") - sessions.SESSION_GAP
        existing = table.read(among=affected_users.select(*USER_KEY))
        stale_sessions = materialize(
            join_on(existing, affected_users, USER_KEY, "left_semi", is_affected)
        )
        affected_users = affected_users.union(
            stale_sessions.select(*USER_KEY, "session_start")
        )
        affected_users = affected_users.groupBy(*USER_KEY).agg(
            F.min("since").alias("since")
        )
    affected_users = materialize(affected_users)
    min_time, _ = _get_time_bounds(affected_users, "since")
    recent_views = ledger.read().filter(
        is_user_view & (col("day") >= to_date(min_time))
    )
    views = join_on(
        recent_views, affected_users, USER_KEY, "left_semi", event_time >= col("since")
    )
    table.upsert(sessions.sessionize(views), delete=stale_sessions)


def add_pairs(lake: Lake, batch: DataFrame) -> None:
    """Join exports to views by 30-minute bucket; a view can only match its own bucket or the next.

    Views with no nearby export are filtered out before the shuffle.
    """
    ledger = lake.ledger("exports_after_views")
    _append_unseen_events(ledger, batch, "user_id", "object_id")
    user_object_key = [*USER_KEY, "object_id"]
    is_export = col("activity") == events.EXPORT
    bucket = dates.time_bucket("creation_time", EXPORT_WINDOW)
    join_key = [*user_object_key, "slot"]
    batch_events = batch.filter(events.is_view() | is_export)
    candidates = (
        ledger.read()
        .filter(_time_range_filter(batch_events, EXPORT_WINDOW))
        .dropna(subset=user_object_key)
    )

    def select_join_side(prefix: str, condition: Column, buckets: Column) -> DataFrame:
        return candidates.filter(condition).select(
            *user_object_key,
            col("event_id").alias(f"{prefix}_id"),
            col("creation_time").alias(f"{prefix}_time"),
            explode(buckets).alias("slot"),
        )

    exports = materialize(
        select_join_side("export", is_export, array(bucket - 1, bucket))
    )
    views = materialize(
        prefilter_by_keys(
            select_join_side("view", events.is_view(), array(bucket)), exports, join_key
        )
    )
    export_time = col("export_time")
    pair_key = ["client", "export_id", "view_id"]
    pairs = (
        fan_out_join(exports, views, join_key)
        .filter(col("view_time").between(export_time - EXPORT_WINDOW, export_time))
        .select(
            *pair_key,
            "user_id",
            col("object_id").alias("report_id"),
            export_time,
            "view_time",
        )
    )
    insert_new(export_pairs_table(lake), materialize(pairs), pair_key)


def _is_within_max_delay() -> Column:
    return col("landed_at") <= col("creation_time") + MAX_DELAY


def _append_unseen_events(ledger: AppendTable, batch: DataFrame, *columns: str) -> None:
    """Append the batch's new events to a ledger, sorted by ``day`` for data skipping."""
    new_events = deduplicate_new_rows(ledger, batch, EVENT_KEY, "landed_at")
    entries = new_events.select(*EVENT_KEY, "creation_time", "activity", *columns)
    entries = entries.withColumn("day", to_date("creation_time")).sortWithinPartitions(
        "day"
    )
    ledger.append(entries, rebalance=False, key=EVENT_KEY, unique=True)


def _get_time_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max timestamps as literals, so that scans can prune files."""
    micros = unix_micros(column)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    return timestamp_micros(lit(min_micros or 0)), timestamp_micros(
        lit(max_micros or 0)
    )


def _time_range_filter(rows: DataFrame, margin: timedelta) -> Column:
    min_time, max_time = _get_time_bounds(rows, "creation_time")
    bounds = min_time - margin, max_time + margin
    return col("day").between(*map(to_date, bounds)) & col("creation_time").between(
        *bounds
    )
