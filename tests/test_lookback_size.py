"""Test that lookback ingestion shuffles each batch only once."""

from __future__ import annotations

from tenant_lake.streaming import lookback
from tenant_lake.streaming.files import Inbox
from tests.builders import multiset, activity_event, table
from tests.plans import passed_to, explain_plan


def test_deduplicates_events_without_a_join(spark, lake, tmp_path):
    landing_zone = Inbox(str(tmp_path / "inbox"))
    duplicates = [
        activity_event("e1", "2024-03-01 10:00", f"2024-03-0{n} 12:00", user_id=n)
        for n in "312"
    ]
    landing_zone.deliver(table(spark, "activity_events", duplicates))
    with passed_to(lookback, "materialize") as captured_dfs:
        lookback.take_in(lake, landing_zone)
    assert "Join" not in explain_plan(captured_dfs[0])
    assert multiset(lookback.accepted_events_table(lake).read(), "user_id") == multiset(
        ["1"]
    )
