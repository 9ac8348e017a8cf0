"""Parse and deduplicate audit events. If an event is delivered repeatedly, the first is kept."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_filter, to_json

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.operators.normalize import parse_records
from tenant_lake.operators.ranking import first_row_per_group

# The ID comes first because it decides nearly every sort comparison.
EVENT_KEY = ["event_id", "client"]
VIEW = "ViewReport"
EXPORT = "ExportReport"
SHARE = "ShareReport"
REFRESH = "RefreshDataset"

# Audit record fields that are promoted to top-level columns.
TIME_FIELD = "CreationTime"
TEXT_FIELDS = {
    "Id": "event_id",
    "Activity": "activity",
    "UserId": "user_id",
    "WorkspaceId": "workspace_id",
    "ObjectId": "object_id",
}


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Keep the row with the earliest ``landed_at`` for each event."""
    return first_row_per_group(raw_events, EVENT_KEY, ["landed_at"])


def is_view() -> Column:
    return col("activity") == VIEW


def get_view_events(raw_events: DataFrame) -> DataFrame:
    """Return the deduplicated report view events.

    Duplicates may differ in any field, so deduplication must happen before filtering.
    """
    return deduplicate_events(raw_events).filter(is_view())


def last_activity(raw_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event time for each group, across all activity types."""
    latest_time = F.max("creation_time").alias("last_activity")
    return deduplicate_events(raw_events).groupBy(*keys).agg(latest_time)


def filter_by_creation_date(
    df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows created from ``start_date`` through the very end of ``end_date``, in UTC."""
    return df.filter(dates.in_date_range("creation_time", start_date, end_date))


def from_records(records: DataFrame) -> DataFrame:
    """Add typed columns parsed from JSON audit records; remaining fields go to ``extra_json``."""
    fields = col("fields")
    extra_fields = map_filter(
        fields, lambda key, _: ~key.isin(TIME_FIELD, *TEXT_FIELDS)
    )
    return parse_records(records).select(
        *records.columns,
        *(V.string(fields[key]).alias(name) for key, name in TEXT_FIELDS.items()),
        dates.read_iso_time(V.string(fields[TIME_FIELD])).alias("creation_time"),
        to_json(extra_fields).alias("extra_json"),
    )


def from_bronze(records: DataFrame) -> DataFrame:
    """Apply :func:`from_records` and set ``landed_at`` to the start of ``run_date``."""
    return from_records(records).withColumn(
        "landed_at", col("run_date").cast("timestamp")
    )
