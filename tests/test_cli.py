"""Test that each job runs from the command line with a lake root and a run date."""

from __future__ import annotations

import json

import pytest

from tenant_lake import Inputs, cli
from tenant_lake.plans import run_log, spend, state
from tenant_lake.streaming.files import Inbox
from tests.builders import (
    DAY_1,
    TODAY,
    multiset,
    cost_file,
    activity_event,
    logged_messages,
    table,
    user,
)


def test_daily_pipeline_runs_as_individual_jobs(lake, data_root):
    def run_job(*args):
        cli.main([*args, "--lake", lake.root.path, "--run-date", str(TODAY)])

    for dataset in ("workspaces", "content", "costs"):
        run_job("extract", dataset, "--inputs", str(data_root / "sf0.001"))
    for job in ("transform", "load", "spend", "restate", "current", "track", "audit"):
        run_job(job)
    tables = [
        lake.gold("fact_user_access").read(),
        lake.silver_spend().read(),
        spend.restated_spend(lake),
        lake.silver_current("users").read(),
        state.workspace_state_table(lake).read(),
        state.artifact_history_table(lake).read(),
        run_log.read_audit_entries(lake),
    ]
    assert [df.isEmpty() for df in tables] == [False] * len(tables)


@pytest.mark.parametrize("job_by_job", [True, False])
def test_multiline_json_files_are_loaded_to_gold(lake, tmp_path, job_by_job):
    folder = tmp_path / "files"
    lake_args = ["--lake", lake.root.path]
    documents = {
        "workspace_content": [
            {"id": "w1", "users": [user("ann")], "reports": [{"id": "r1"}]}
        ],
        "activities": [{"Id": "e1", "UserId": "ann"}, 7],
    }
    folder.mkdir()
    for dataset, records in documents.items():
        (folder / f"acme_{dataset}_01032024").write_text(json.dumps(records, indent=1))
    # Simulate a truncated file.
    (folder / "bolt_activities_01032024").write_text('[{"Id": "e2"}')
    if job_by_job:
        for dataset in documents:
            cli.main(["convert", dataset, str(folder), *lake_args])
        for job in ("transform", "load"):
            cli.main([job, *lake_args, "--run-date", str(DAY_1)])
    else:
        cli.main(["ingest", str(folder), *lake_args])
        assert [client for client, _ in logged_messages(lake, "ERROR")] == ["bolt"]
    assert multiset(lake.gold("dim_reports").read(), "client", "source_id") == multiset(
        [("acme", "r1")]
    )
    assert multiset(
        lake.gold("fact_user_access").read(), "user_id", "object_id"
    ) == multiset([("ann", "w1")])
    assert multiset(
        lake.gold("fact_activities").read(), "event_id", "dwh_date"
    ) == multiset([("e1", DAY_1)])


def test_follow_and_seed_jobs_load_activities_and_historical_costs(lake, make_inputs):
    view_event = {
        "Id": "e1",
        "Activity": "ViewReport",
        "CreationTime": "2024-03-01T10:00:00Z",
    }
    inputs = make_inputs(
        tenants=[("acme", ["bi"])],
        api_pages=[
            (
                "acme",
                "activities",
                str(DAY_1),
                0,
                None,
                {"activityEventEntities": [view_event]},
            )
        ],
        cost_files=[cost_file("historical", DAY_1, (3, 20240201))],
    )
    path_args = ["--lake", lake.root.path, "--inputs", inputs.folder]
    cli.main(["follow", *path_args, "--run-date", str(TODAY)])
    cli.main(["seed", *path_args])
    assert multiset(
        lake.gold("fact_activities").read(), "event_id", "dwh_date"
    ) == multiset([("e1", TODAY)])
    assert multiset(
        lake.silver_spend().read(), "subscription_id", "total_cost"
    ) == multiset([("s1", 3)])


def test_stream_job_ingests_and_deduplicates_landing_zone_events(spark, lake, tmp_path):
    landing_zone = Inbox(str(tmp_path / "inbox"))
    for event_id in ("e1", "e2", "e1"):
        landing_zone.deliver(
            table(
                spark, "activity_events", [activity_event(event_id, "2024-03-01 10:00")]
            )
        )
    cli.main(["stream", "activities", landing_zone.folder, "--lake", lake.root.path])
    assert multiset(lake.gold("fact_activities").read(), "event_id") == multiset(
        ["e1", "e2"]
    )


def test_report_is_written_for_run_date(spark, data_root, tmp_path):
    input_path = str(data_root / "sf0.001")
    output_path = str(tmp_path / "report")
    path_args = ["--inputs", input_path, "--output", output_path]
    cli.main(["report", "tenant_scorecard", *path_args, "--run-date", "2030-01-01"])
    tenant_count = Inputs(spark, input_path)["tenants"].count()
    assert multiset(spark.read.parquet(output_path), "view_count") == {0: tenant_count}


def test_job_requires_lake_argument():
    with pytest.raises(SystemExit):
        cli.main(["load"])
