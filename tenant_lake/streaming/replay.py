"""Replay a stored table through a streaming job, unmodified and in arrival order.

This backfills the job's tables and shows what it would have produced from the historical data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tenant_lake.sources.inputs import Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.streaming import activities, lookback, members, spend
from tenant_lake.streaming.files import Inbox


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job, its input table and that table's arrival-time column."""

    run: Callable[[Lake, Inbox], None]
    table: str
    arrival: str


STREAMS = {
    "activities": StreamSpec(
        activities.load_activities, "activity_events", "landed_at"
    ),
    "lookback": StreamSpec(lookback.take_in, "activity_events", "landed_at"),
    "hourly-views": StreamSpec(
        activities.count_hourly_views, "activity_events", "landed_at"
    ),
    "sessions": StreamSpec(activities.track_sessions, "activity_events", "landed_at"),
    "exports": StreamSpec(activities.pair_exports, "activity_events", "landed_at"),
    "members": StreamSpec(members.track_members, "workspace_scans", "run_date"),
    "spend": StreamSpec(spend.track_spend, "usage_records", "posted_at"),
}


def replay(
    lake: Lake,
    landing_zone: Inbox,
    spec: StreamSpec,
    inputs: Inputs,
    num_batches: int = 3,
) -> None:
    """Replay the input table in equal arrival-time intervals, restarting the job for each."""
    rows = inputs[spec.table]
    arrival_time = col(spec.arrival).cast("timestamp")
    min_micros, max_micros = rows.agg(
        F.min(unix_micros(arrival_time)), F.max(unix_micros(arrival_time))
    ).first()
    min_micros, duration = (
        (0, 1) if min_micros is None else (min_micros, max_micros - min_micros + 1)
    )
    boundaries = [
        min_micros + duration * i // num_batches for i in range(num_batches + 1)
    ]
    for start, end in pairwise(
        timestamp_micros(lit(boundary)) for boundary in boundaries
    ):
        landing_zone.deliver(
            rows.filter((arrival_time >= start) & (arrival_time < end))
        )
        spec.run(lake, landing_zone)
