"""Test insert-only star schema loads and the end-to-end daily run."""

from __future__ import annotations

import pytest
from tenant_lake.plans import gold, silver
from tenant_lake.plans.silver import BronzeInput
from tenant_lake.sources.loads import AppendTable
from tenant_lake.sources.services import RecordedService
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    multiset,
    activity_event,
    logged_messages,
    snapshot,
    table,
    user,
)

FIRST_SCAN = {
    "id": "w1",
    "users": [
        user("ann", displayName="Ann"),
        user("ann", displayName="ANN"),
        user("bob", None),
    ],
    "reports": [{"id": "r1", "name": "old"}, {"objectId": "no id"}],
}
SECOND_SCAN = {
    "id": "w1",
    "users": [user("ann", "Admin", displayName="Renamed"), user("bob", None)],
    "reports": [
        {"id": "r1", "name": "new"},
        {"objectId": "other"},
        {"id": "r2", "label": "x"},
    ],
}


@pytest.fixture
def two_days(spark, lake):
    scans = snapshot("acme", DAY_1, FIRST_SCAN) + snapshot("acme", DAY_2, SECOND_SCAN)
    scans += snapshot(
        "bolt", DAY_2, {"id": "w1", "users": [user("ann", displayName="Other")]}
    )
    silver.build_silver(
        lake, scans=BronzeInput.of(table(spark, "workspace_scans", scans))
    )
    return lake


def assert_both_days_are_loaded(lake):
    assert multiset(
        lake.gold("dim_users").read(), "client", "display_name", "dwh_date"
    ) == multiset(
        [
            ("acme", "Ann", DAY_1),
            ("acme", "ANN", DAY_1),
            ("acme", "", DAY_1),
            ("bolt", "Other", DAY_2),
        ]
    )
    assert multiset(
        lake.gold("dim_reports").read(), "object_id", "name", "label"
    ) == multiset([("r1", "old", None), ("no id", None, None), ("r2", None, "x")])
    grants_df = lake.gold("fact_user_access").read().filter("client = 'acme'")
    assert multiset(grants_df, "user_id", "access_right", "dwh_date") == multiset(
        [("ann", "Viewer", DAY_1), ("bob", None, DAY_1), ("ann", "Admin", DAY_2)]
    )


@pytest.mark.parametrize("run_dates", [[DAY_1, DAY_2], [None]])
def test_load_keeps_first_versions_and_is_idempotent(two_days, run_dates):
    for run_date in run_dates:
        gold.load_gold(two_days, run_date).raise_on_failure()
    assert set(multiset(gold.load_gold(two_days, DAY_2).counts, "rows_inserted")) == {0}
    assert_both_days_are_loaded(two_days)


def test_table_load_failure_is_isolated_and_preserves_existing_rows(two_days):
    gold.load_gold(two_days, DAY_1)
    original_append = AppendTable.append

    def fail_for_reports(target, rows, **options):
        if target.location.path.endswith("dim_reports"):
            raise OSError("disk full")
        return original_append(target, rows, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", fail_for_reports)
        result = gold.load_gold(two_days, DAY_2)
    with pytest.raises(RuntimeError, match="dim_reports"):
        result.raise_on_failure()
    assert logged_messages(two_days, "ERROR") == multiset(
        [("system", "Could not load dim_reports: disk full")]
    )
    assert two_days.gold("dim_reports").read().count() == 2
    assert two_days.gold("dim_users").read().count() == 4

    gold.load_gold(two_days, DAY_2)
    assert_both_days_are_loaded(two_days)


def test_late_redelivered_events_are_deduplicated(spark, two_days):
    deliveries = [("old", DAY_1), ("recent", DAY_2), ("old", DAY_3), ("recent", DAY_3)]
    events_df = table(
        spark,
        "activity_events",
        [activity_event(event_id, str(day)) for event_id, day in deliveries],
    )
    scans_df = table(spark, "workspace_scans", snapshot("acme", DAY_3, FIRST_SCAN))
    silver.build_silver(
        two_days,
        deliveries=BronzeInput.of_deliveries(events_df),
        scans=BronzeInput.of(scans_df),
    )
    for run_date in (DAY_1, DAY_2, DAY_3):
        gold.load_gold(two_days, run_date).raise_on_failure()
    assert multiset(two_days.gold("fact_activities").read(), "event_id") == {
        "old": 1,
        "recent": 1,
    }
    assert_both_days_are_loaded(two_days)
