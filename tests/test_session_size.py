"""Test that sessionization pre-aggregates to one row per user and time bucket, regardless of report count."""

from __future__ import annotations

from tenant_lake.operators import sessions
from tests.builders import multiset, activity_event, table
from tests.plans import passed_to


def test_sessionize_aggregates_by_time_bucket_and_counts_distinct_reports(spark):
    views = [
        ("10:01", "r1"),
        ("10:02", "r2"),
        ("10:20", None),
        ("10:40", "r1"),
        ("15:00", None),
    ]
    rows = [
        activity_event(time, f"2024-03-01 {time}", object_id=report)
        for time, report in views
    ]
    with passed_to(sessions, "materialize") as materialized_dfs:
        result = sessions.sessionize(table(spark, "activity_events", rows))
    assert materialized_dfs[0].count() == 3
    assert multiset(result, "view_count", "report_count") == multiset([(4, 2), (1, 0)])
