"""Ingest audit records indefinitely, with state bounded by the service's retention period.

A record is within the lookback window if it landed on its event date or in the following 28 days.
The first such delivery per event and date is accepted. All other records go to a side output.
Spark keeps the ids in its state store and evicts them by watermark, so neither state size nor batch
cost grows with history. In contrast, ``activities.load_activities`` retains every id.

Records are expected in landing order. A record so far out of order that its day's state has been
evicted cannot be distinguished from a duplicate. It also goes to the side output, as ``expired``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lag, lit, to_date, when

from tenant_lake.functions.dates import LOOKBACK_DAYS
from tenant_lake.operators.events import EVENT_KEY
from tenant_lake.operators.ranking import top_n_per_group
from tenant_lake.plans import run_log
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import AppendTable
from tenant_lake.streaming.files import BatchId, Inbox

JOB = "lookback_intake"
_LATEST_DAYS_PATH = f"{JOB}/newest_days"

# Outside the lookback window, records are duplicates only if their landing times also match.
_DEDUP_KEY = [*EVENT_KEY, "state_day", "landing"]


def take_in(lake: Lake, inbox: Inbox) -> None:
    """Ingest all available records. An interrupted run resumes without data loss or duplicates."""
    inbox.feed(
        lake, JOB, "activity_events", store_batch, _with_first_seen_rows, numbered=True
    )


def accepted_events_table(lake: Lake) -> AppendTable:
    return lake.gold("fact_lookback_activities")


def outside_lookback_table(lake: Lake) -> AppendTable:
    return lake.rejects("outside_lookback")


def store_batch(lake: Lake, batch: DataFrame, batch_id: BatchId) -> None:
    """Write the earliest record for each deduplication key first seen in this batch.

    This needs only one shuffle: a key's first-seen marker, if any, sorts just before that record.
    """
    if batch_id.number and batch.isEmpty():
        return
    is_marker = col("is_sighting")
    outcome = col("outcome")
    day = to_date("state_day")
    records = batch.filter(~is_marker)
    prior_max_day = _get_latest_prior_day(lake, batch_id)
    is_expired = (
        datediff(lit(prior_max_day), day) >= LOOKBACK_DAYS
        if prior_max_day
        else lit(False)
    )
    order_by = [is_marker.desc(), "landed_at"]
    is_new = col("is_new")
    follows_marker = lag(is_marker).over(
        Window.partitionBy(*_DEDUP_KEY).orderBy(*order_by)
    )
    top_rows = top_n_per_group(batch, _DEDUP_KEY, order_by, 2, "_rank").withColumn(
        "is_new", follows_marker
    )
    earliest_records = top_rows.filter(~is_marker & (is_new.isNull() | is_new)).drop(
        "_rank"
    )
    outcome_expr = (
        when(is_expired, "expired")
        .when(_is_within_lookback(), "accepted")
        .otherwise("outside")
    )
    classified = earliest_records.filter(is_new | is_expired).withColumn(
        "outcome", outcome_expr
    )
    rows = materialize(classified.drop("is_sighting", "is_new", "state_day", "landing"))
    outputs = {
        "accepted events": (
            accepted_events_table(lake),
            rows.filter(outcome == "accepted"),
            False,
        ),
        "outside records": (
            outside_lookback_table(lake),
            rows.filter(outcome != "accepted"),
            True,
        ),
    }
    writes = (
        partial(table.append_once, df, batch_id.name, rebalance)
        for table, df, rebalance in outputs.values()
    )
    row_counts = dict(zip(outputs, run_concurrently(lake.spark, writes)))
    run_log.save(
        lake, JOB, None, run_log.totals(lake.spark, "Take in activities", row_counts)
    )
    max_day = records.agg(
        greatest(F.max(day), lit(prior_max_day).cast("date"))
    ).first()[0]
    progress_dir = lake.progress(_LATEST_DAYS_PATH)
    file_name = f"{batch_id.number:012d}_{max_day}"
    if max_day != prior_max_day and not (progress_dir / file_name).exists():
        progress_dir.add_file(file_name, "")


def _with_first_seen_rows(deliveries: DataFrame) -> DataFrame:
    """Return all records plus a marker row for each key not already in the state store.

    ``dropDuplicates`` keeps an arbitrary record from a batch, not necessarily the earliest, so it
    is used only to detect new keys.
    """
    activity_date = to_date("creation_time")
    landed_at = col("landed_at")
    timing_columns = {
        "activity_date": activity_date,
        "days_late": datediff(landed_at, activity_date),
    }
    state_day = when(_is_within_lookback(), activity_date).otherwise(to_date(landed_at))
    key_columns = {
        "state_day": state_day.cast("timestamp"),
        "landing": when(~_is_within_lookback(), landed_at),
    }
    records = deliveries.withColumns(timing_columns).withColumns(key_columns)
    watermarked_keys = records.select(*_DEDUP_KEY).withWatermark(
        "state_day", f"{LOOKBACK_DAYS} days"
    )
    markers = watermarked_keys.dropDuplicates().withColumn("is_sighting", lit(True))
    return records.withColumn("is_sighting", lit(False)).unionByName(markers, True)


def _is_within_lookback() -> Column:
    return col("days_late").between(0, LOOKBACK_DAYS - 1)


def _get_latest_prior_day(lake: Lake, batch_id: BatchId) -> date | None:
    """Return the latest day seen in earlier batches, from which Spark derives the watermark."""
    entries = (name.split("_") for name in lake.progress(_LATEST_DAYS_PATH).names())
    days = [day for batch_number, day in entries if int(batch_number) < batch_id.number]
    return date.fromisoformat(days[-1]) if days else None
