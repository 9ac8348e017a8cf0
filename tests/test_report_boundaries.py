"""Edge case tests for reports: time window boundaries, ties, gaps and unmatched rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tenant_lake.analytics import access, licenses, operations, spend, usage
from tenant_lake.operators.directory import build_directory
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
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

# The first second of the lookback window ending today, and the last second before that window.
JUST_IN = "2024-02-12 00:00:00"
JUST_OUT = "2024-02-11 23:59:59"
DISABLED = {"accountEnabled": False}
GUEST = {"userType": "Guest"}


def make_directory(spark, **accounts):
    records = snapshot(
        "acme",
        DAY_1,
        *({"id": user_id, **fields} for user_id, fields in accounts.items()),
    )
    clients = table(spark, "client string", [("acme",)])
    return build_directory(clients, table(spark, "workspace_lists", records))


def make_activity_events(spark, *rows):
    return table(spark, "activity_events", rows)


def make_view_events(spark, **times_by_user):
    rows = (
        activity_event(name + ts, ts, user_id=name)
        for name, times in times_by_user.items()
        for ts in times
    )
    return make_activity_events(spark, *rows)


def make_license_lookups(spark, *holders, failed=()):
    body = {"value": [{"skuId": "pro", "skuPartNumber": "PRO"}] * 2}
    rows = [("acme", user_id, body) for user_id in holders]
    return table(
        spark,
        "license_lookups",
        rows + [("acme", user_id, body, "busy") for user_id in failed],
    )


def make_charges(spark, *rows):
    """Build usage records from (tenant, timestamp, resource group, amount) tuples."""
    records = [
        (
            i,
            client,
            "s1",
            at(time),
            at(time),
            group,
            "vm",
            "Compute",
            amount and Decimal(amount),
        )
        for i, (client, time, group, amount) in enumerate(rows)
    ]
    return table(spark, "usage_records", records)


def workspace(workspace_id, *admins, state="Active", **fields):
    members = [user(admin, "Admin") for admin in admins] + [user("ann", "Member")]
    return {"id": workspace_id, "state": state, "users": members, **fields}


def test_active_workspace_without_enabled_admin_is_orphaned(spark):
    docs = [
        workspace("kept", "ann", "off"),
        workspace("left", "off", "off", "gone", reports=[{"id": "r1"}]),
        workspace("bare"),
        workspace("deleted", state="Deleted"),
    ]
    rows = snapshot("acme", DAY_1, *docs) + snapshot(
        "unlisted", DAY_1, workspace("bare")
    )
    result = access.orphaned_workspaces(
        table(spark, "workspace_scans", rows),
        make_directory(spark, ann={}, off=DISABLED),
    )
    columns = (
        "client",
        "workspace_id",
        "disabled_admins",
        "unknown_admins",
        "artifact_count",
    )
    assert multiset(result, *columns) == multiset(
        [("acme", "left", 1, 1, 1), ("acme", "bare", 0, 0, 0)]
    )


def test_risky_accounts_reports_most_severe_reason_and_excludes_groups(spark):
    members = [
        user("ann"),
        user("off"),
        user("off"),
        user("team", principalType="Group"),
    ]
    report = {"id": "r1", "users": [user("off"), user("guest"), user("gone")]}
    result = access.risky_accounts(
        make_scans(spark, {"id": "w1", "users": members, "reports": [report]}),
        make_directory(spark, ann={}, off=DISABLED | GUEST, guest=GUEST),
        make_view_events(spark, guest=[JUST_OUT, JUST_IN]),
    )
    columns = "user_id", "reason", "workspace_count", "artifact_count", "last_activity"
    assert multiset(result, *columns) == multiset(
        [
            ("off", "disabled", 1, 1, None),
            ("guest", "guest", 0, 1, at(JUST_IN)),
            ("gone", "not_in_directory", 0, 1, None),
        ]
    )


def test_membership_is_dormant_only_if_it_predates_and_is_unused_in_lookback_window(
    spark,
):
    existing_members = [user("busy"), user("idle"), user("elsewhere")]
    day_before_window = at(JUST_OUT).date()
    rows = snapshot(
        "acme",
        day_before_window,
        {"id": "w1", "users": [*existing_members, user("removed")]},
    )
    rows += snapshot(
        "acme",
        at(JUST_IN).date(),
        {"id": "w1", "users": [*existing_members, user("new")]},
    )
    events = make_activity_events(
        spark,
        activity_event("1", JUST_IN, user_id="busy", activity="ExportReport"),
        activity_event("2", JUST_OUT, user_id="idle"),
        activity_event("3", JUST_IN, user_id="elsewhere", workspace_id="w2"),
    )
    result = access.dormant_memberships(
        table(spark, "workspace_scans", rows), events, TODAY
    )
    assert multiset(result, "user_id", "member_since", "last_activity") == multiset(
        [
            ("idle", day_before_window, at(JUST_OUT)),
            ("elsewhere", day_before_window, None),
        ]
    )


def test_exports_and_shares_are_counted_only_while_report_is_restricted(spark):
    def make_labelled_snapshot(day, label):
        return snapshot(
            "acme", day, {"id": "w1", "reports": [{"id": "r1", "sensitivity": label}]}
        )

    rows = (
        make_labelled_snapshot(DAY_1, "General")
        + make_labelled_snapshot(DAY_2, "Restricted")
        + make_labelled_snapshot(DAY_3, "General")
    )
    day_start = "2024-03-02 00:00:00"
    day_end = "2024-03-02 23:59:59"
    events = make_activity_events(
        spark,
        activity_event("early", "2024-03-01 23:59:59", activity="ExportReport"),
        activity_event("export", day_start, activity="ExportReport"),
        activity_event("export", day_start, day_end, activity="ExportReport"),
        activity_event("share", day_end, activity="ShareReport"),
        activity_event("view", day_end),
        activity_event("late", "2024-03-03", activity="ShareReport"),
    )
    result = access.restricted_report_outflow(
        events, table(spark, "workspace_scans", rows)
    )
    columns = (
        "user_id",
        "report_id",
        "export_count",
        "share_count",
        "first_time",
        "last_time",
    )
    assert multiset(result, *columns) == multiset(
        [("ann", "r1", 1, 1, at(day_start), at(day_end))]
    )


def test_license_holders_are_classified_as_active_idle_or_disabled(spark):
    result = licenses.license_utilization(
        make_directory(
            spark, first={}, last={}, idle={}, later={}, off=DISABLED, unread={}
        ),
        make_license_lookups(
            spark,
            "first",
            "last",
            "idle",
            "idle",
            "later",
            "off",
            "gone",
            failed=["unread"],
        ),
        make_view_events(
            spark,
            first=[JUST_IN],
            last=["2024-03-11 23:59:59"],
            idle=[JUST_OUT],
            later=["2024-03-12"],
            off=[JUST_IN],
        ),
        TODAY,
    )
    columns = (
        "sku_name",
        "holders",
        "active_holders",
        "idle_holders",
        "disabled_holders",
    )
    assert multiset(result, *columns) == multiset([("PRO", 5, 2, 2, 1)])


def test_reclaimable_licenses_counts_workspaces_where_holder_is_sole_admin(spark):
    result = licenses.reclaimable_licenses(
        make_directory(spark, busy={}, idle={}, never={}, off=DISABLED),
        make_license_lookups(spark, "busy", "idle", "never", "off"),
        make_view_events(spark, busy=[JUST_IN], idle=[JUST_OUT], off=[JUST_IN]),
        make_scans(
            spark, workspace("own", "idle", "idle"), workspace("shared", "idle", "off")
        ),
        TODAY,
    )
    assert multiset(result, "user_id", "reason", "sole_admin_of") == multiset(
        [("idle", "idle", 1), ("never", "never_active", 0), ("off", "disabled", 0)]
    )


def test_top_reports_include_previous_week_rank_even_outside_top_n(spark):
    reports_by_time = {
        "2024-03-03 23:59:59": "aabc",
        "2024-03-04 00:00:00": "ccde",
        "2024-03-18": "c",
    }
    rows = [
        activity_event(f"{time} {i}", time, object_id=report)
        for time, reports in reports_by_time.items()
        for i, report in enumerate([*reports, None])
    ]
    result = usage.top_reports_weekly(make_activity_events(spark, *rows), places=2)
    columns = "week_start", "report_rank", "report_id", "view_share", "previous_rank"
    assert multiset(result, *columns) == multiset(
        [
            (date(2024, 2, 26), 1, "a", 0.5, None),
            (date(2024, 2, 26), 2, "b", 0.25, None),
            (date(2024, 3, 4), 1, "c", 0.5, 3),
            (date(2024, 3, 4), 2, "d", 0.25, None),
            (date(2024, 3, 18), 1, "c", 1.0, None),
        ]
    )


def test_rolling_counts_drop_viewer_the_day_after_window_ends(spark):
    events = make_view_events(
        spark, ann=["2024-03-01", "2024-03-02"], bob=["2024-03-01", "2024-03-31"]
    )
    daily_metrics = [
        (2, 2, 2, 1.0),
        (1, 2, 2, 0.5),
        *[(0, 2, 2, 0.0)] * 5,
        (0, 1, 2, 0.0),
    ]
    daily_metrics += [
        *[(0, 0, 2, 0.0)] * 20,
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]
    columns = "view_date", "viewers_1d", "viewers_7d", "viewers_28d", "stickiness"
    assert multiset(usage.active_viewers_rolling(events), *columns) == multiset(
        (date(2024, 3, day), *metrics) for day, metrics in enumerate(daily_metrics, 1)
    )


def test_cohort_retention_includes_weeks_without_returning_viewers(spark):
    events = make_view_events(
        spark,
        ann=["2024-02-26", "2024-03-11"],
        bob=["2024-03-03 23:59:59"],
        cy=["2024-03-04"],
    )
    week_1 = date(2024, 2, 26)
    week_2 = date(2024, 3, 4)
    columns = "cohort_week", "week_offset", "cohort_size", "active_viewers", "retention"
    assert multiset(usage.viewer_retention(events), *columns) == multiset(
        [(week_1, 0, 2, 2, 1.0), (week_1, 1, 2, 0, 0.0), (week_1, 2, 2, 1, 0.5)]
        + [(week_2, 0, 1, 1, 1.0), (week_2, 1, 1, 0, 0.0)]
    )


def test_rollup_distinguishes_null_resource_group_from_subtotal(spark):
    records = make_charges(
        spark,
        ("acme", "2024-03-01", "rg", "10"),
        ("acme", "2024-03-31 23:59:59", "rg", "-3"),
        ("acme", "2024-03-02", None, "0.5"),
        ("zeta", "2024-03-02", "rg", None),
    )
    columns = (
        "rollup_level",
        "client",
        "resource_group",
        "total_cost",
        "refunds",
        "record_count",
    )
    assert multiset(spend.rollup(records), *columns) == multiset(
        [
            ("all", None, None, 7.5, -3, 4),
            *(
                (level, "acme", None, 7.5, -3, 3)
                for level in ("client", "subscription")
            ),
            *((level, "zeta", None, 0, 0, 1) for level in ("client", "subscription")),
            ("resource_group", "acme", "rg", 7, -3, 2),
            ("resource_group", "acme", None, 0.5, 0, 1),
            ("resource_group", "zeta", "rg", 0, 0, 1),
        ]
    )


def test_reconciles_only_the_day_covered_by_cost_file(spark):
    landed_costs = [(2, "equal"), (2, "equal"), (5, "differs"), (1, "surplus")]
    rows = [
        [amount, 20240301, group, "vm", "Compute"] for amount, group in landed_costs
    ]
    files = table(
        spark, "cost_files", [cost_file("daily", DAY_2, *rows, (9, 20240229))]
    )
    records = make_charges(
        spark,
        ("acme", "2024-03-01", "equal", "4"),
        ("acme", "2024-03-01 23:59:59", "differs", "7"),
        ("acme", "2024-03-01", None, "3"),
        ("acme", "2024-03-02", "equal", "8"),
    )
    columns = "resource_group", "landed_cost", "metered_cost", "difference"
    assert multiset(spend.reconcile_costs(files, records), *columns) == multiset(
        [("differs", 5, 7, 2), ("surplus", 1, None, -1), (None, None, 3, 3)]
    )


def test_a_day_without_a_run_does_not_end_a_failure_streak(spark):
    def log_entry(day, kind, operation="load", client="acme"):
        return "costs", date(2024, 3, day), client, None, None, operation, kind

    rows = [
        log_entry(1, "ERROR"),
        log_entry(1, "ERROR"),
        log_entry(1, "INFO"),
        log_entry(3, "load", "ERROR"),
    ]
    rows += [
        log_entry(4, "INFO"),
        log_entry(11, "ERROR"),
        log_entry(1, "ERROR", client="unknown"),
    ]
    tenants = table(spark, "tenants", [("acme",), ("acme",)])
    result = operations.failure_streaks(table(spark, "run_logs", rows), tenants)
    columns = (
        "first_failed",
        "last_failed",
        "failed_runs",
        "error_entries",
        "recovered_on",
    )
    assert multiset(result, *columns) == multiset(
        [(DAY_1, DAY_3, 2, 3, date(2024, 3, 4)), (TODAY, TODAY, 1, 1, None)]
    )


def test_scan_coverage_counts_distinct_workspaces_per_run_date(spark):
    listed = snapshot(
        "acme", DAY_1, {"id": "both"}, {"id": "both"}, {"id": "missed"}, {}
    )
    listed += snapshot("acme", DAY_2, {"id": "both"})
    scans = make_scans(spark, {"id": "both"}, {"id": "extra"}, {"id": "further"})
    result = operations.scan_coverage(table(spark, "workspace_lists", listed), scans)
    columns = "run_date", "listed", "scanned", "not_scanned", "not_listed"
    assert multiset(result, *columns) == multiset(
        [(DAY_1, 2, 3, 1, 2), (DAY_2, 1, 0, 1, 0)]
    )


def test_foreign_key_matching_only_another_tenant_is_an_orphan(spark):
    report = {"id": "r1", "users": [user("cy", "Read")]}
    scans = make_scans(spark, {"id": "w1", "users": [user("ann")], "reports": [report]})
    listed = snapshot("acme", DAY_1, {"id": "w1"}) + snapshot(
        "zeta", DAY_1, {"id": "w2"}
    )
    events = make_activity_events(
        spark,
        activity_event("1", JUST_IN, object_id=None),
        activity_event("2", JUST_IN, user_id="bob", workspace_id="w2"),
        activity_event("3", JUST_IN, user_id="bob"),
    )
    result = operations.star_integrity(
        table(spark, "workspace_lists", listed), scans, events
    )
    assert multiset(
        result, "check_name", "fact_rows", "null_keys", "orphan_rows", "orphan_keys"
    ) == multiset(
        [
            ("view_user", 3, 0, 2, 1),
            ("view_workspace", 3, 0, 1, 1),
            ("view_report", 3, 1, 0, 0),
            ("grant_user", 2, 0, 1, 1),
            ("content_workspace", 1, 0, 0, 0),
        ]
    )
