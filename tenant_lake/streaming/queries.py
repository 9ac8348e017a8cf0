"""Replay an input table through a streaming job in a temporary lake and return the job's output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, datediff, to_date

from tenant_lake.plans import gold
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.services import RecordedService
from tenant_lake.streaming import activities, lookback, members, spend
from tenant_lake.streaming.files import Inbox
from tenant_lake.streaming.replay import STREAMS, replay


def stream_activities_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity fact table, deduplicated to the first delivery of each event."""
    lake = _replay_into_lake(spark, data_dir, "activities")
    activity_date = to_date("creation_time").alias("activity_date")
    detail_columns = [
        "creation_time",
        "landed_at",
        "activity",
        "user_id",
        "workspace_id",
        "object_id",
    ]
    return (
        lake.gold(gold.ACTIVITIES.name)
        .read()
        .select("client", "event_id", activity_date, *detail_columns)
    )


def incremental_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events added per client and load date, and how many of them were backfilled."""
    lake = _replay_into_lake(spark, data_dir, "activities")
    is_backfilled = datediff("dwh_date", "creation_time") > 1
    return (
        lake.gold(gold.ACTIVITIES.name)
        .read()
        .groupBy("client", "dwh_date")
        .agg(
            count("*").alias("events_added"),
            count_if(is_backfilled).alias("backfilled"),
        )
    )


def stream_lookback_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events accepted within the lookback window and the records that fell outside."""
    lake = _replay_into_lake(spark, data_dir, "lookback")
    rows = (
        lookback.accepted_events_table(lake)
        .read()
        .unionByName(lookback.outside_lookback_table(lake).read())
    )
    timing_columns = [
        "landed_at",
        "outcome",
        "activity_date",
        "days_late",
        "creation_time",
    ]
    detail_columns = ["activity", "user_id", "workspace_id", "object_id"]
    return rows.select("client", "event_id", *timing_columns, *detail_columns)


def stream_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts per workspace and hour, corrected for late-arriving data."""
    lake = _replay_into_lake(spark, data_dir, "hourly-views")
    return activities.hourly_views(lake).read()


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's viewing sessions."""
    lake = _replay_into_lake(spark, data_dir, "sessions")
    return activities.viewing_sessions(lake).read()


def stream_exports_after_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports paired with the preceding views of the same report."""
    lake = _replay_into_lake(spark, data_dir, "exports")
    return activities.export_pairs_table(lake).read()


def stream_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each workspace as of its latest scan."""
    lake = _replay_into_lake(spark, data_dir, "members")
    return members.current_members(lake)


def stream_month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and month-to-date spend per subscription, including late charges."""
    lake = _replay_into_lake(spark, data_dir, "spend")
    return spend.month_to_date_table(lake).read()


def _replay_into_lake(spark: SparkSession, data_dir: str, stream_name: str) -> Lake:
    lake = Lake.scratch(spark)
    replay(
        lake,
        Inbox((lake.root / "inbox").path),
        STREAMS[stream_name],
        Inputs(spark, data_dir),
    )
    return lake
