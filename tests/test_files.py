"""Test JSON folder handling and file name parsing. The malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import date
from random import Random

import pytest

from tenant_lake import cli
from tenant_lake.operators import manifest
from tenant_lake.session import stage
from tenant_lake.sources import json_pieces
from tenant_lake.sources.listing import list_files
from tenant_lake.sources.queries import json_sink
from tests.builders import DAY_1, multiset, snapshot, table, write_inputs


@pytest.fixture
def folder_of(tmp_path_factory):
    def write_files(files: dict[str, str]) -> str:
        folder = tmp_path_factory.mktemp("files")
        for name, text in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text(text, encoding="utf-8")
        return str(folder)

    return write_files


def test_file_catalogue_parses_metadata_from_file_names(spark, folder_of):
    expected = {
        "a_b_workspace_content_29022024": (
            "workspace_content",
            "a_b",
            date(2024, 2, 29),
        ),
        "s 1_historical_costs": ("historical_costs", "s 1", None),
        "logging/01032024/load.json": ("logging", "load", DAY_1),
        "acme_activities_30022024": ("unknown", None, None),
        "acme_Activities_01032024": ("unknown", None, None),
        "archive/acme_activities_01032024": ("unknown", None, None),
    }
    listing_df = list_files(spark, folder_of(dict.fromkeys(expected, "[]")))
    assert multiset(
        manifest.build_file_catalogue(listing_df).drop("modified_at")
    ) == multiset((path, *metadata, 2) for path, metadata in expected.items())


def test_listing_includes_empty_files_hidden_files_and_directories(spark, folder_of):
    files = {
        "a_activities_01032024": "",
        "_x_users_01032024": "[]",
        ".d/%41 é/_deep/f": "1",
    }
    listing_df = list_files(spark, folder_of(files))
    directories = [".d", ".d/%41 é", ".d/%41 é/_deep"]
    assert multiset(listing_df.filter("is_directory"), "file_path") == multiset(
        directories
    )
    assert multiset(
        manifest.build_file_catalogue(listing_df),
        "file_path",
        "file_owner",
        "size_bytes",
    ) == multiset(zip(files, ["a", "_x", None], [0, 2, 1]))
    assert list_files(spark, folder_of({})).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files(spark, folder_of({}) + "/absent")


def test_inspect_reports_status_and_record_count_per_file(
    spark, folder_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_pieces, "BLOCK_BYTES", 4)
    files = {
        "_a_workspaces_01032024": ("[1, 2, [3, 4], 5]", "sound", 4),
        "a_workspaces_01032024": ("[1, 2, [3, 4], 5", "unsound", None),
        "a_activities_01032024": ("[]", "sound", 0),
        "a_activities_02032024": ("", "empty", None),
        "old/a_activities_01032024": ("", "ignored", None),
    }
    folder = folder_of({name: text for name, (text, *_) in files.items()})
    cli.main(["inspect", folder, "--output", str(tmp_path / "audit")])
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert multiset(audit_df, "file_path", "status", "record_count") == multiset(
        (name, *expected) for name, (_, *expected) in files.items()
    )


def random_json_value(rng: Random, depth: int = 0):
    kind = rng.randrange(3 if depth == 3 else 5)
    if kind < 3:
        return [7, None, "".join(rng.choices('"\\\\,[]{} é', k=rng.randrange(12)))][
            kind
        ]
    members = [random_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return (
        members if kind == 3 else {f'",{n}': member for n, member in enumerate(members)}
    )


@pytest.mark.parametrize("broken", [[], ['{"id":\n', None, ""]])
def test_json_sink_returns_malformed_documents_as_quarantined(spark, tmp_path, broken):
    write_inputs(tmp_path, {"workspace_lists": snapshot("acme", DAY_1, "{}", *broken)})
    quarantined = [(pos, doc, "quarantined") for pos, doc in enumerate(broken, 1)]
    result_df = json_sink(spark, str(tmp_path))
    assert multiset(result_df, "pos", "doc", "status") == multiset(
        [(0, "{}", "stored"), *quarantined]
    )
