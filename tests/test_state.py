"""Tests for change-tracking tables: workspace state, artifact version history and logs."""

from __future__ import annotations

from functools import partial

import pytest

from tenant_lake.plans import run_log, state
from tenant_lake.session import run_concurrently
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, at, multiset, snapshot, table

LISTS = [
    snapshot(
        "acme", DAY_1, {"id": "stays", "name": "old"}, {"id": "goes"}, {"id": "returns"}
    )
    + snapshot("bolt", DAY_1, {"id": "skips"}),
    snapshot("acme", DAY_2, {"id": "stays", "name": "newer"})
    + snapshot("bolt", DAY_2, {"id": ""}),
    snapshot(
        "acme",
        DAY_3,
        {"id": "stays", "name": "lost"},
        {"id": "stays"},
        {"id": "returns"},
    ),
]


def tree(workspace_id, **report_names):
    return {
        "id": workspace_id,
        "reports": [{"id": id, "name": name} for id, name in report_names.items()],
    }


SCANS = [
    snapshot("acme", DAY_1, tree("w1", same="a", renamed="a", moved="a", returns="a")),
    snapshot("acme", DAY_2, tree("w1", same="a", renamed="b"), tree("w2", moved="a")),
    snapshot("bolt", DAY_3, tree("w1", same="z")),
    snapshot("acme", DAY_4, tree("w1", same="a", renamed="a", returns="a")),
]


@pytest.mark.parametrize("loads", [[[0], [1], [2], [2]], [[2], [0, 1]]])
def test_workspace_state_is_independent_of_load_order(spark, lake, loads):
    for load in loads:
        lists = table(
            spark, "workspace_lists", [row for index in load for row in LISTS[index]]
        )
        state.upsert_workspaces(lake, lists)
    assert multiset(
        state.workspace_state_table(lake).read().drop("client", "workspace_state")
    ) == multiset(
        [
            ("stays", None, DAY_1, DAY_3, False),
            ("goes", None, DAY_1, DAY_1, True),
            ("returns", None, DAY_1, DAY_3, False),
            ("skips", None, DAY_1, DAY_1, False),
        ]
    )


@pytest.mark.parametrize("loads", [[[0], [1], [1], [2, 3], [0]], [[0, 1, 2, 3]]])
def test_renames_moves_and_gaps_start_new_versions(spark, lake, loads):
    for load in loads:
        scans = table(
            spark, "workspace_scans", [row for index in load for row in SCANS[index]]
        )
        state.update_artifact_history(lake, scans)
    versions = (
        state.artifact_history_table(lake)
        .read()
        .drop("client", "object_type", "attributes")
    )
    assert multiset(versions) == multiset(
        [
            ("same", 1, "w1", "a", DAY_1, None),
            ("same", 1, "w1", "z", DAY_3, None),
            ("renamed", 1, "w1", "a", DAY_1, DAY_2),
            ("renamed", 2, "w1", "b", DAY_2, DAY_4),
            ("renamed", 3, "w1", "a", DAY_4, None),
            ("moved", 1, "w1", "a", DAY_1, DAY_2),
            ("moved", 2, "w2", "a", DAY_2, DAY_4),
            ("returns", 1, "w1", "a", DAY_1, DAY_2),
            ("returns", 2, "w1", "a", DAY_4, None),
        ]
    )


def test_audit_log_normalizes_entries_and_overwrites_per_process(spark, lake):
    entries = [
        (
            "load",
            DAY_1,
            "acme",
            "01-03-2024",
            "07:00:01",
            "ERROR",
            "Write file",
            "swapped",
        ),
        ("load", DAY_1, "acme", "01-03-2024", "24:00:00", "Merge", None, "bad time"),
        ("load", DAY_1, "acme", "01-03-2024", "07:00:02", "Merge", "DEBUG", "hidden"),
        ("scan", DAY_1, "acme", None, None, "Scan", "INFO", "first try"),
    ]
    run_log.write_audit_entries(lake, table(spark, "run_logs", entries))
    run_log.write_audit_entries(
        lake, table(spark, "run_logs", [(*entries[-1][:-1], "second try")])
    )
    assert multiset(
        run_log.read_audit_entries(lake), "logged_at", "kind", "log_text"
    ) == multiset(
        [
            (at("2024-03-01 07:00:01"), "ERROR", "swapped"),
            (None, None, "bad time"),
            (None, "INFO", "second try"),
        ]
    )
    assert lake.audit_log().read().count() == 4


def test_processes_can_save_logs_concurrently(spark, lake):
    processes = [f"process{number}" for number in range(16)]
    entries = run_log.info(table(spark, "client string", [("acme",)]), "Work", "Done")
    run_concurrently(
        spark, [partial(run_log.save, lake, name, DAY_1, entries) for name in processes]
    )
    assert multiset(run_log.read_log_entries(lake), "process_name") == multiset(
        processes
    )
