"""Tests for reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tenant_lake.analytics import access, estate, lineage, operations, spend, usage
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    TODAY,
    at,
    multiset,
    cost_file,
    activity_event,
    make_scans,
    snapshot,
    table,
    user,
)


def make_charges(spark, *rows, category="Compute"):
    """Build usage records from (day, resource group, amount) tuples."""
    records = [
        (
            i,
            "acme",
            "s1",
            at(str(day)),
            at(str(day)),
            group,
            "vm",
            category,
            Decimal(amount),
        )
        for i, (day, group, amount) in enumerate(rows)
    ]
    return table(spark, "usage_records", records)


def test_effective_access_combines_workspace_and_direct_grants(spark):
    members = [user("ann", "Viewer"), user("ann", "Admin"), user("bob", None)]
    report = {"id": "r1", "users": [user("ann", "Owner"), user("cy", "Read")]}
    scans = make_scans(spark, {"id": "w1", "users": members, "reports": [report]})
    columns = "user_id", "access_path", "workspace_rights", "direct_rights"
    assert multiset(access.effective_access(scans), *columns) == multiset(
        [("ann", "both", "Admin,Viewer", "Owner"), ("bob", "workspace", "", "")]
        + [("cy", "direct", "", "Read")]
    )


def test_rights_are_compared_with_the_previous_snapshot(spark):
    before = {"id": "w1", "users": [user("same"), user("goes"), user("rises", None)]}
    after = {"id": "w1", "users": [user("same"), user("comes"), user("rises", "Admin")]}
    rows = snapshot("acme", DAY_1, before) + snapshot("acme", DAY_4, after)
    changes = access.access_changes(table(spark, "workspace_scans", rows))
    assert multiset(
        changes, "user_id", "change_kind", "old_rights", "new_rights"
    ) == multiset(
        [
            ("goes", "revoked", "Viewer", None),
            ("comes", "granted", None, "Viewer"),
            ("rises", "changed", "(none)", "Admin"),
        ]
    )


def test_grants_do_not_apply_retroactively_to_views(spark):
    before_grant = {"id": "w1", "reports": [{"id": "r1"}]}
    after_grant = {**before_grant, "users": [user("ann")]}
    scans = snapshot("acme", DAY_2, before_grant) + snapshot("acme", DAY_4, after_grant)
    views = [
        activity_event(f"e{day}", f"2024-03-0{day} 23:59:59") for day in range(1, 6)
    ]
    views.append(activity_event("stray", "2024-03-05 10:00", object_id="r9"))
    result = access.views_without_grant(
        table(spark, "activity_events", views), table(spark, "workspace_scans", scans)
    )
    assert multiset(result, "report_id", "reason", "view_count") == multiset(
        [("r1", "no_grant", 2), ("r9", "unknown_report", 1)]
    )


def test_frequent_workspace_sets_require_five_common_users(spark):
    members = {"a": range(7), "b": range(6), "c": range(1, 7), "d": range(3, 10)}
    docs = [
        {"id": name, "users": [user(f"u{n}") for n in user_ids]}
        for name, user_ids in members.items()
    ]
    assert multiset(
        access.frequent_workspace_sets(make_scans(spark, *docs)).drop("client")
    ) == multiset(
        [
            ("a", "b", None, 6, 0.6),
            ("a", "c", None, 6, 0.6),
            ("b", "c", None, 5, 0.5),
            ("a", "b", "c", 5, 0.5),
        ]
    )


def test_duplicate_datasets_require_at_least_80_percent_similarity(spark):
    def make_dataset(dataset_id, table_name, columns):
        column_defs = [{"name": column} for column in columns]
        return {
            "id": dataset_id,
            "tables": [{"name": table_name, "columns": column_defs}],
        }

    datasets = [
        make_dataset("x", "T", "abcde"),
        make_dataset("y", "t", "DCBAA"),
        make_dataset("z", "t", "abc"),
    ]
    pairs = estate.duplicate_datasets(
        make_scans(spark, {"id": "w1", "datasets": datasets})
    )
    assert multiset(pairs) == multiset([("acme", "x", "y", 4, 0.8)])


def test_refresh_value_classifies_datasets_by_downstream_views(spark):
    upstream = [{"targetDatasetId": "base"}]
    doc = {
        "id": "w1",
        "datasets": [
            {"id": "base"},
            {"id": "top", "upstreamDatasets": upstream},
            {"id": "lone"},
        ],
        "reports": [{"id": "r1", "datasetId": "top", "upstreamDatasets": upstream}],
    }
    events = [
        activity_event("view", "2024-03-01 10:00"),
        activity_event("long ago", "2024-01-01 10:00"),
    ]
    for name in ("base", "lone"):
        events.append(
            activity_event(
                name, "2024-03-01 05:00", activity="RefreshDataset", object_id=name
            )
        )
    result = lineage.refresh_value(
        make_scans(spark, doc), table(spark, "activity_events", events), TODAY
    )
    assert multiset(result, "dataset_id", "view_count", "verdict") == multiset(
        [("base", 1, "in_use"), ("top", 1, "stale"), ("lone", 0, "wasted")]
    )


def test_session_spanning_midnight_is_counted_on_both_days(spark):
    times_by_user = {
        "ann": ["01 23:50", "02 00:10:30"],
        "bob": ["02 00:10:50"],
        "cy": ["02 00:11"],
    }
    views = [
        activity_event(name + time, f"2024-03-{time}", user_id=name)
        for name, times in times_by_user.items()
        for time in times
    ]
    peaks = usage.peak_concurrency(table(spark, "activity_events", views))
    assert multiset(peaks.drop("client")) == multiset(
        [(DAY_1, 1, 1, at("2024-03-01 23:50")), (DAY_2, 3, 2, at("2024-03-02 00:10"))]
    )


def test_cost_gaps_are_days_not_covered_by_any_cost_file(spark):
    files = [
        cost_file("silver", DAY_1, (1, 20240101), (1, 20240201)),
        ("acme", "s1", "daily", DAY_2, None),
        cost_file("daily", DAY_3),
        cost_file("daily", date(2024, 3, 9), (1, 20240307)),
    ]
    gaps = operations.cost_gaps(table(spark, "cost_files", files), TODAY)
    assert multiset(gaps, "first_missing", "missing_days") == multiset(
        [(DAY_1, 1), (DAY_3, 4), (date(2024, 3, 9), 2)]
    )


def test_spike_requires_cost_above_three_times_median_and_minimum_baseline_days(spark):
    amounts = ["100", *["2"] * 12, "100", "6", "6.000001"]
    rows = [
        (DAY_1 + timedelta(days=n), "rg", amount) for n, amount in enumerate(amounts)
    ]
    spikes = spend.detect_spikes(make_charges(spark, *rows))
    assert multiset(spikes, "day_cost", "baseline_median", "baseline_days") == multiset(
        [(Decimal("6.000001"), 2.0, 15)]
    )


def test_top_movers_include_new_and_discontinued_items(spark):
    february = date(2024, 2, 1)
    rows = [
        (february, "ends", 5),
        (february, "same", 1),
        (DAY_1, "same", 1),
        (DAY_1, None, 5),
    ]
    movers = spend.top_movers(make_charges(spark, *rows))
    assert multiset(
        movers, "month_start", "mover_rank", "resource_group", "cost_change"
    ) == multiset([(DAY_1, 1, None, 5), (DAY_1, 2, "ends", -5)])


def test_capacity_chargeback_allocates_by_views_and_preserves_total_cost(spark):
    capacity_costs = make_charges(
        spark, (date(2024, 2, 1), "rg", 7), (DAY_1, "rg", 8), category="BI Capacity"
    )
    views = [
        activity_event(f"e{n}", "2024-03-05 10:00", workspace_id=workspace)
        for n, workspace in enumerate(["w1", "w1", "w1", None])
    ]
    allocations = spend.capacity_chargeback(
        capacity_costs, table(spark, "activity_events", views)
    )
    assert multiset(
        allocations, "workspace_id", "view_count", "allocated_cost"
    ) == multiset([(None, 0, 7.0), ("w1", 3, 6.0), (None, 1, 2.0)])
