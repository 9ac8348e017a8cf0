"""Test the five extracts against synthetic recorded API responses."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from tenant_lake.operators import costs, paging
from tenant_lake.plans.extracts.queries import paged_fetch
from tenant_lake.sources.services import RecordedService
from tests.builders import TODAY, at, multiset, table, write_inputs

SERVICES = ["bi", "cost", "directory"]
TENANTS = [("acme", SERVICES), ("bolt", SERVICES), ("gone", [])]
TOMORROW = TODAY + timedelta(days=1)


def workspace_list_pages(client, records, page_size=500):
    return [
        (
            client,
            "workspaces",
            "all",
            page_no,
            page_size,
            {"value": records[offset : offset + page_size]},
        )
        for page_no, offset in enumerate(range(0, len(records) + 1, page_size))
    ]


def read_landed_records(bronze):
    """Return the parsed records for each tenant, ordered by position."""
    records = {}
    for client, _, doc in sorted(
        multiset(bronze.read(), "client", "pos", "doc").elements()
    ):
        records.setdefault(client, []).append(json.loads(doc))
    return records


@pytest.fixture(autouse=True)
def short_blocks(monkeypatch):
    """Reduce the block size so short page chains span multiple blocks, as long ones do."""
    monkeypatch.setattr(paging, "_PAGES_PER_BLOCK", 2)


def test_pagination_stops_at_first_terminal_missing_or_invalid_page(spark):
    page_with_next = {"value": [1, 2], "@odata.nextLink": None}
    last_page = {"value": [3]}
    chains = {
        "whole": [
            (0, page_with_next),
            (0, page_with_next),
            (1, last_page),
            (2, last_page),
            (7, last_page),
        ],
        "gap": [(0, page_with_next), (2, last_page)],
        "late start": [(1, last_page)],
        "cut": [(0, page_with_next), (1, '{"value": [')],
        "refused": [(0, last_page, "HTTP 429")],
    }
    rows = [
        ("acme", "users", key, page_no, None, *response)
        for key, pages in chains.items()
        for page_no, *response in pages
    ]
    audit_df = paging.audit_chains(table(spark, "api_pages", rows)).drop(
        "client", "endpoint"
    )
    assert multiset(audit_df) == multiset(
        [
            ("whole", "complete", 1, 3, 2),
            ("gap", "missing_page", 1, 2, 1),
            ("late start", "missing_page", 0, 0, 1),
            ("cut", "bad_body", 1, 2, 0),
            ("refused", "error", 0, 0, 0),
        ]
    )


@pytest.fixture
def three_days_due(make_inputs):
    """Build inputs with three pending days: March 9 has views, 10 is incomplete and 11 is empty."""

    def make_page(day, page_no, records, token=None):
        body = {"activityEventEntities": records, "continuationToken": token}
        return "acme", "activities", f"2024-03-{day:02}", page_no, None, body

    def make_record(timestamp, activity="ViewReport"):
        return {"Id": timestamp, "CreationTime": timestamp, "Activity": activity}

    records = [
        make_record("2024-03-09T23:59:59.999Z"),
        make_record("2024-03-10T00:00:00Z"),
        make_record("2024-03-09T10:00:00Z", "viewreport"),
        make_record("soon"),
    ]
    extracted_days = [TODAY - timedelta(days=days_ago) for days_ago in range(3, 29)]
    files = [
        (f"acme_activities_{day:%d%m%Y}", False, 0, at("2024-03-10"))
        for day in extracted_days
    ]
    return make_inputs(
        tenants=TENANTS[:1],
        lake_files=[*files, ("acme_activities_09032024", True, 0, at("2024-03-10"))],
        api_pages=[
            make_page(9, 0, [], "t"),
            make_page(9, 1, records),
            make_page(10, 0, [], "t"),
            make_page(11, 0, []),
        ],
    )


def test_paged_fetch_follows_continuation_tokens_and_reports_missing_pages(
    spark, tmp_path
):
    page_with_next = {
        "activityEventEntities": [{"Id": "e1"}],
        "continuationToken": "next",
    }
    pages = [
        ("acme", "activities", "2024-03-10", 0, None, page_with_next),
        (
            "acme",
            "activities",
            "2024-03-10",
            1,
            None,
            {"activityEventEntities": [{"Id": "e2"}]},
        ),
        ("acme", "activities", "2023-01-01", 0, None, page_with_next),
    ]
    write_inputs(tmp_path, {"tenants": TENANTS[:1], "api_pages": pages})
    audit_df = paged_fetch(spark, str(tmp_path)).filter("endpoint = 'activities'")
    outcomes = multiset(audit_df, "request_key", "status", "stop_page", "records_read")
    assert outcomes["2024-03-10", "complete", 1, 2] == 1
    assert outcomes["2023-01-01", "missing_page", 1, 1] == 1
    assert outcomes["2024-03-09", "missing_page", 0, 0] == 1
