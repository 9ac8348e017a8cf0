"""Test streaming ingestion with deduplication state limited to the lookback window."""

from __future__ import annotations

from tenant_lake.streaming import lookback
from tenant_lake.streaming.files import Inbox
from tests.builders import multiset, activity_event, logged_messages, stopping, table


def test_accepts_late_events_reports_out_of_window_events_and_evicts_state(
    spark, lake, tmp_path
):
    landing_zone = Inbox(str(tmp_path / "inbox"))

    def ingest(*rows: tuple) -> None:
        landing_zone.deliver(table(spark, "activity_events", rows).coalesce(1))
        lookback.take_in(lake, landing_zone)

    def read_state_event_ids() -> set[str]:
        state_df = spark.read.format("statestore").load(
            lake.progress(lookback.JOB).path
        )
        return set(multiset(state_df, "key.event_id"))

    early_event = activity_event("early", "2024-01-03 00:00", "2024-01-02 23:59")
    ingest(
        activity_event("e1", "2024-01-01 10:00", "2024-01-02 08:00", user_id="second"),
        activity_event("e1", "2024-01-01 11:00", "2024-01-02 07:00", user_id="first"),
        activity_event(
            "e1", "2024-01-01 10:00", "2024-01-02 09:00", user_id="other", client="bolt"
        ),
        early_event,
        activity_event("today", "2024-01-29 05:00", "2024-01-29 06:00"),
    )
    with stopping(lookback, "store_batch", after=True):
        ingest(
            early_event,
            activity_event(
                "e1", "2024-01-01 10:00", "2024-01-29 23:59", user_id="third"
            ),
            activity_event(
                "e1", "2024-01-02 10:00", "2024-01-29 07:00", user_id="next day"
            ),
            activity_event("28 days", "2024-01-01 00:00", "2024-01-29 23:59"),
            activity_event("29 days", "2023-12-31 23:59", "2024-01-29 07:00"),
            activity_event("early", "2024-01-03 00:00", "2024-01-29 07:00"),
        )
    ingest(activity_event("spring", "2024-04-01 10:00"))
    assert read_state_event_ids() == {"spring"}
    ingest(activity_event("out of turn", "2024-02-01 10:00"))

    accepted_df = lookback.accepted_events_table(lake).read()
    assert multiset(accepted_df, "event_id", "user_id", "days_late") == multiset(
        [
            ("e1", "first", 1),
            ("e1", "other", 1),
            ("e1", "next day", 27),
            ("today", "ann", 0),
            ("28 days", "ann", 28),
            ("early", "ann", 26),
            ("spring", "ann", 0),
        ]
    )
    assert set(multiset(accepted_df, "extra_json")) == {'{"Extra":1}'}
    assert multiset(
        lookback.outside_lookback_table(lake).read(), "event_id", "outcome", "days_late"
    ) == multiset(
        [
            ("early", "outside", -1),
            ("29 days", "outside", 29),
            ("out of turn", "expired", 0),
        ]
    )
    # Logged once for the first batch and twice for the second, which is retried.
    assert (
        logged_messages(lake, "INFO")[
            "system", "Wrote 3 rows in all to accepted events"
        ]
        == 3
    )
