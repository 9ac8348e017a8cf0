"""Test the daily run end to end against fake remote services called from the executors."""

from __future__ import annotations

import json

from pyspark import TaskContext
from pyspark.sql.functions import json_tuple

from tenant_lake import cli
from tenant_lake.operators import paging
from tenant_lake.plans import gold
from tenant_lake.sources.live_service import LiveService
from tests.builders import TODAY, multiset, logged_messages, table, user

WORKSPACE_COUNT = 501


def fetch(client, call, arguments):
    """Return a fake API response. Each listing spans two pages; one tenant fails authentication."""
    if client == "locked":
        raise PermissionError("sign-in refused")
    return json.dumps(ENDPOINT_HANDLERS[call](**arguments))


def list_workspaces(top, skip):
    return {
        "value": [{"id": f"w{n}"} for n in range(WORKSPACE_COUNT)[skip : skip + top]]
    }


def list_users(next_link):
    if next_link is None:
        return {"value": [{"id": "ann"}], "@odata.nextLink": "users?page=2"}
    return {"value": [{"id": "bob"}]}


def list_activities(start, end, activity, continuation_token):
    if continuation_token is None:
        return {"activityEventEntities": [], "continuationToken": "more"}
    return {
        "activityEventEntities": [
            {"Id": start, "CreationTime": end, "Activity": activity}
        ]
    }


def submit_scan(workspace_ids, detail_level):
    if detail_level == "full" and "w0" in workspace_ids:
        raise TimeoutError("too much detail")
    return {"id": ",".join(workspace_ids)}


def scan_result(scan_id):
    ids = scan_id.split(",")
    return {
        "workspaces": [
            {"id": w, "users": [user("ann")], "reports": [{"id": w}]} for w in ids
        ]
    }


def pull_costs(subscription_id, first_day, last_day, next_link):
    row = [
        1.5,
        f"{last_day if next_link else first_day:%Y%m%d}",
        subscription_id,
        "vm",
        "Compute",
    ]
    return {
        "properties": {"rows": [row], "nextLink": None if next_link else "costs?page=2"}
    }


ENDPOINT_HANDLERS = {
    "workspaces": list_workspaces,
    "users": list_users,
    "activities": list_activities,
    "submit_scan": submit_scan,
    "scan_result": scan_result,
    "licenses": lambda user_id: {
        "value": [{"skuId": "pro"}] if user_id == "bob" else []
    },
    "costs": pull_costs,
}


def test_daily_run_loads_gold_from_live_service(lake, make_inputs):
    inputs = make_inputs(
        tenants=[
            (client, ["bi", "cost", "directory"]) for client in ("acme", "locked")
        ],
        subscription_registry=[("acme-sub", "s1"), ("locked-sub", "s2")],
    )
    path_args = ["--lake", lake.root.path, "--inputs", inputs.folder]
    cli.main(
        ["daily", *path_args, "--run-date", str(TODAY), "--fetch", f"{__name__}:fetch"]
    )

    gold_tables = {spec.name: lake.gold(spec.name) for spec in gold.STAR_SCHEMA}
    assert {
        name: multiset(t.read(), "client")
        for name, t in gold_tables.items()
        if t.exists()
    } == {
        "dim_users": {"acme": 1},
        "dim_workspaces": {"acme": WORKSPACE_COUNT},
        "dim_reports": {"acme": WORKSPACE_COUNT},
        "fact_user_access": {"acme": WORKSPACE_COUNT},
        "fact_workspace_content": {"acme": WORKSPACE_COUNT},
        "fact_activities": {"acme": 29},
        "fact_spend": {"acme": 2},
    }
    assert lake.bronze("users").read().count() == 2
    assert lake.bronze("licensing").read().count() == 1
    errors = logged_messages(lake, "ERROR")
    assert errors["locked", "No usable answer for s2"] == 1
    assert [message for client, message in errors if client == "acme"] == [
        "Full scan of batch 0 failed; retried"
    ]


def test_all_scans_are_submitted_before_fetching_results(spark, tmp_path):
    def record_call(client, call, arguments):
        with (tmp_path / "calls").open("a") as call_log:
            call_log.write(f"{call}\n")
        return '{"id": "scan"}'

    schema = (
        "client string, batch_no int, detail_level string, workspace_ids array<string>"
    )
    batches_df = table(
        spark, schema, [("acme", batch_no, "full", ["w"]) for batch_no in range(5)]
    )
    LiveService(record_call, concurrency=2).scans(batches_df)
    assert (tmp_path / "calls").read_text().split() == ["submit_scan"] * 5 + [
        "scan_result"
    ] * 5


def test_offset_pagination_fetches_growing_batches_until_first_partial_page(spark):
    record_counts = {"large": 41, "exact": 6, "none": 0, "broken": 100}

    def fake_fetch(client, call, arguments):
        skip, task = arguments["skip"], TaskContext.get()
        if client == "broken" and skip == 8:
            raise TimeoutError("made-up failure")
        records = list(range(record_counts[client]))[skip : skip + arguments["top"]]
        return json.dumps(
            {"value": records, "wave": task.stageId(), "task": task.partitionId()}
        )

    chains_df = table(
        spark, "api_pages", [(client, "workspaces", "all") for client in record_counts]
    )
    pages_df = LiveService(fake_fetch, concurrency=4, page_size=2).pages(chains_df)
    assert multiset(pages_df, "client") == {
        "large": 31,
        "exact": 7,
        "none": 1,
        "broken": 7,
    }
    tasks_df = pages_df.filter("client = 'large'").select(
        json_tuple("body", "wave", "task")
    )
    assert len(multiset(tasks_df, "c0")) == 5 and len(multiset(tasks_df, "c1")) == 4

    responses = paging.assemble_responses(pages_df, chains_df)
    assert multiset(responses.complete, "client") == multiset(
        ["large", "exact", "none"]
    )
    assert multiset(responses.records, "client", "pos", "doc") == multiset(
        (client, pos, str(pos))
        for client in ("large", "exact")
        for pos in range(record_counts[client])
    )


def test_live_service_and_audit_agree_on_end_of_pagination(spark):
    def fake_fetch(client, call, arguments):
        return json.dumps(
            {paging.NEXT_LINK_KEY: None, paging.TOKEN_KEY: 7, "value": "none"}
        )

    expected_statuses = {
        "users": "error",
        "activities": "complete",
        "workspaces": "complete",
    }
    chains_df = table(
        spark,
        "api_pages",
        [("acme", endpoint, "all") for endpoint in expected_statuses],
    )
    audit_df = paging.audit_chains(
        LiveService(fake_fetch, concurrency=1).pages(chains_df)
    )
    assert multiset(audit_df, "endpoint", "status") == multiset(
        expected_statuses.items()
    )
