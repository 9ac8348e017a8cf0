"""Tests for streaming jobs with late data, duplicates and interrupted batches."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tenant_lake.streaming import activities, members, spend
from tenant_lake.streaming.files import Inbox, rejected_lines_table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    multiset,
    activity_event,
    snapshot,
    stopping,
    table,
    user,
)


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Run a job on each batch. Interrupt it just after the last batch is written, then restart it."""

    def run_batches(job, handler, schema, *batches):
        landing_zone = Inbox(str(tmp_path / "inbox"))
        for rows in batches:
            landing_zone.deliver(table(spark, schema, rows))
            if rows is batches[-1]:
                with stopping(*handler, after=True):
                    job(lake, landing_zone)
            job(lake, landing_zone)

    return run_batches


def test_fact_table_deduplicates_events_keeping_first_arrival(lake, feed):
    first = activity_event(
        "e1", "2024-01-01 10:00:00.000001", "2024-01-02 07:00", user_id=None
    )
    changed = activity_event(
        "e1", "2024-03-01 10:00", "2024-03-02 07:00", user_id="changed"
    )
    very_late = activity_event("e2", "2023-01-01 10:00", "2024-03-02 07:00")
    other_tenant = activity_event(
        "e1", "2024-03-01 10:00", "2024-03-02 07:00", client="bolt"
    )
    batches = [first, first], [first], [changed, very_late, other_tenant]
    feed(
        activities.load_activities,
        (activities, "add_events"),
        "activity_events",
        *batches,
    )
    fact_df = lake.gold("fact_activities").read().drop("dwh_date")
    assert multiset(fact_df) == multiset([first, very_late, other_tenant])


def test_invalid_lines_are_quarantined_and_valid_lines_are_loaded(
    spark, lake, tmp_path
):
    landing_zone = Inbox(str(tmp_path / "inbox"))
    landing_zone.deliver(
        table(spark, "activity_events", [activity_event("e1", "2024-03-01 10:00")])
    )
    # Synthetic invalid lines: one without an event ID and one truncated.
    (tmp_path / "inbox/broken.json").write_text(
        '{"client":"acme"}\n\n{"event_id":"e2","cli'
    )
    for _ in range(2):
        activities.load_activities(lake, landing_zone)
    assert multiset(lake.gold("fact_activities").read(), "event_id") == multiset(["e1"])
    assert multiset(
        rejected_lines_table(lake, "activities_to_gold").read(), "place", "reason"
    ) == multiset([("broken.json", "no_key"), ("broken.json", "bad_line")])


def test_extracted_events_are_deduplicated_in_date_and_position_order(spark, lake):
    schema = "client string, activity_date date, pos int, doc string"
    bronze = lake.on(DAY_3).bronze_activities()
    first_batch = [
        (DAY_1, 1, "e1", "second"),
        (DAY_1, 0, "e1", "first"),
        (DAY_1, 2, "", "nobody"),
    ]
    second_batch = [
        (DAY_3, 0, "e2", "second"),
        (DAY_2, 5, "e2", "first"),
        (DAY_2, 0, "e1", "third"),
    ]
    activities.load_extracted(lake)
    for records in (first_batch, second_batch):
        rows = [
            ("007", day, pos, {"Id": event_id, "UserId": user_id})
            for day, pos, event_id, user_id in records
        ]
        bronze.replace(table(spark, schema, rows))
        # Simulate a truncated line.
        (min(Path(bronze.location.path).glob("*/*/*=*")) / "cut.txt").write_text(
            '{"pos":9,"rec'
        )
        with stopping(activities, "add_extracted", after=True):
            activities.load_extracted(lake)
        activities.load_extracted(lake)
    assert multiset(
        lake.gold("fact_activities").read(), "client", "event_id", "user_id"
    ) == multiset([("007", "e1", "first"), ("007", "e2", "first")])
    rejected_df = rejected_lines_table(lake, activities.EXTRACTED_ACTIVITIES).read()
    assert multiset(rejected_df, "reason") == multiset(["no_key", "bad_line"])


def test_views_up_to_thirty_days_late_update_hourly_counts(lake, feed):
    on_time = [
        activity_event("e1", "2024-01-01 10:05"),
        activity_event("e2", "2024-01-01 10:59:59", workspace_id=None),
        activity_event("edit", "2024-01-01 10:06", activity="EditReport"),
    ]
    late = [
        activity_event("e3", "2024-01-01 10:30", "2024-01-31 10:30"),
        activity_event("too late", "2024-01-01 10:40", "2024-01-31 10:40:01"),
        activity_event("edit", "2024-01-01 10:06", "2024-01-20 07:00"),
    ]
    job = activities.count_hourly_views
    handler = (activities, "update_hours")
    feed(job, handler, "activity_events", on_time, late)
    hourly_df = activities.hourly_views(lake).read()
    assert multiset(hourly_df, "workspace_id", "view_count", "last_view") == multiset(
        [("w1", 2, at("2024-01-01 10:30")), (None, 1, at("2024-01-01 10:59:59"))]
    )
    assert multiset(
        activities.late_activities_table(lake).read(), "event_id"
    ) == multiset(["too late"])


def test_late_view_merges_two_sessions(lake, feed):
    times = ["01-01 23:10", "01-01 23:30", "01-02 00:30", "01-02 01:00:00.000001"]
    on_time = [activity_event(time, f"2024-{time}") for time in times]
    on_time += [
        activity_event("other", "2024-01-01 23:40", user_id="bob", object_id=None)
    ]
    late = [
        activity_event("link", "2024-01-02 00:00", "2024-03-01 07:00", object_id="r2")
    ]
    job = activities.track_sessions
    handler = (activities, "update_sessions")
    feed(job, handler, "activity_events", on_time, late)
    assert multiset(
        activities.viewing_sessions(lake).read().drop("client")
    ) == multiset(
        [
            ("ann", at("2024-01-01 23:10"), at("2024-01-02 00:30"), 4, 2),
            ("ann", at(f"2024-{times[-1]}"), at(f"2024-{times[-1]}"), 1, 1),
            ("bob", at("2024-01-01 23:40"), at("2024-01-01 23:40"), 1, 0),
        ]
    )


def test_exports_are_joined_to_views_regardless_of_arrival_order(lake, feed):
    first_batch = [
        activity_event("edge", "2024-01-01 09:40"),
        activity_event("early", "2024-01-01 09:39:59"),
        activity_event("x1", "2024-01-01 10:10", activity="ExportReport"),
        activity_event(
            "nobody", "2024-01-01 10:10", activity="ExportReport", user_id=None
        ),
    ]
    second_batch = [
        activity_event("same time", "2024-01-01 10:10", "2024-01-05 07:00"),
        activity_event("no user", "2024-01-01 10:09", "2024-01-05 07:00", user_id=None),
        activity_event(
            "other report", "2024-01-01 10:09", "2024-01-05 07:00", object_id="r2"
        ),
        activity_event("x2", "2024-01-01 10:40", "2024-01-05 07:00", "ExportReport"),
        activity_event("too late", "2024-01-01 10:09", "2024-03-01 07:00"),
    ]
    feed(
        activities.pair_exports,
        (activities, "add_pairs"),
        "activity_events",
        first_batch,
        second_batch,
    )
    assert multiset(
        activities.export_pairs_table(lake).read(), "export_id", "view_id"
    ) == multiset([("x1", "edge"), ("x1", "same time"), ("x2", "same time")])


def test_current_members_come_from_latest_workspace_scan(lake, feed):
    def make_scan(workspace_id, *user_names):
        return {"id": workspace_id, "users": [user(name) for name in user_names]}

    batches = (
        snapshot(
            "acme",
            DAY_2,
            make_scan("w1", "ann", "bob"),
            make_scan("w2", "al"),
            make_scan("w3", "cy", "cy"),
        ),
        snapshot(
            "acme",
            DAY_3,
            make_scan("w1", "eve"),
            make_scan("w1", "bob"),
            make_scan("w2"),
        ),
        snapshot("acme", DAY_1, make_scan("w2", "stale"), make_scan("", "nobody")),
    )
    feed(
        members.track_members,
        (members, "apply_member_lists"),
        "workspace_scans",
        *batches,
    )
    assert multiset(
        members.current_members(lake), "workspace_id", "user_id", "run_date"
    ) == multiset([("w1", "bob", DAY_3), ("w3", "cy", DAY_2)])
    assert multiset(members.rejected_scans_table(lake).read(), "reason") == multiset(
        ["no_workspace_id"]
    )


def test_late_charge_updates_subsequent_month_to_date_totals(lake, feed):
    def make_charge(day, amount):
        return (
            0,
            "acme",
            "s1",
            at(day),
            at(day),
            None,
            None,
            None,
            amount and Decimal(amount),
        )

    on_time = [
        make_charge("2024-02-01", "1"),
        make_charge("2024-02-29", "2"),
        make_charge("2024-03-01", None),
    ]
    late = [
        make_charge("2024-02-10", "10"),
        make_charge("2024-02-10", "-4"),
        make_charge("2024-03-01", "5"),
    ]
    feed(spend.track_spend, (spend, "correct_days"), "usage_records", on_time, late)
    daily_df = spend.month_to_date_table(lake).read()
    assert multiset(
        daily_df, "usage_date", "day_cost", "month_to_date_cost"
    ) == multiset(
        [
            (date(2024, 2, 1), 1, 1),
            (date(2024, 2, 10), 6, 7),
            (date(2024, 2, 29), 2, 9),
            (date(2024, 3, 1), 5, 5),
        ]
    )
