"""Test that removing folders reported as unused does not affect lake reads or loads."""

from __future__ import annotations

import shutil
from pathlib import Path

from tenant_lake import Lake, cli
from tenant_lake.operators import merge
from tenant_lake.plans.retention import find_unused_folders
from tenant_lake.sources import key_index
from tenant_lake.sources.loads import AppendTable
from tests.builders import multiset, file_mtimes, stopping, table

ROWS = "client string, n int"
KEY = ["client", "n"]


def unused_folder_reasons(lake: Lake) -> dict[str, str]:
    rows = find_unused_folders(lake).collect()
    assert all(row.n_bytes > 0 for row in rows)
    return {row.path.partition(f"/{row.table_path}/")[2]: row.reason for row in rows}


def copy_without_unused(lake: Lake, target: Path) -> Lake:
    unused_paths = {
        row.path.removeprefix("file:") for row in find_unused_folders(lake).collect()
    }

    def ignore_unused(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{folder}/{name}" in unused_paths]

    return Lake(
        lake.spark, str(shutil.copytree(lake.root.path, target, ignore=ignore_unused))
    )


def test_compaction_marks_earlier_loads_unused_but_not_a_load_in_progress(
    spark, lake, tmp_path
):
    fact_table = lake.gold("fact_t")
    rows = [("acme", 1), ("bolt", 1), ("acme", 2)]
    fact_table.append(table(spark, ROWS, rows[:2]), key=KEY)
    with stopping(AppendTable, "_finish"):
        fact_table.append(table(spark, ROWS, [("acme", 9)]))
    fact_table.replace_tenants(
        table(spark, "client string", [("acme",)]), table(spark, ROWS, rows[2:])
    )
    unfinished = {"load_no=2": "unfinished", "_index/2": "unfinished"}
    assert unused_folder_reasons(lake) == unfinished

    fact_table.compact()
    with stopping(AppendTable, "_finish"):
        fact_table.append(table(spark, ROWS, [("acme", 9)]))
    compacted = dict.fromkeys(["load_no=1", "load_no=3", "_replaced/3"], "compacted")
    old_index = dict.fromkeys(["_index/1", "_index/3"], "old index")
    assert unused_folder_reasons(lake) == unfinished | compacted | old_index

    vacuumed_lake = copy_without_unused(lake, tmp_path / "slim")
    assert unused_folder_reasons(vacuumed_lake) == {} and multiset(
        vacuumed_lake.gold("fact_t").read()
    ) == multiset(rows[1:])
    assert (
        merge.insert_new(vacuumed_lake.gold("fact_t"), table(spark, ROWS, rows), KEY)
        == 1
    )
    assert multiset(vacuumed_lake.gold("fact_t").read()) == multiset(rows)


def test_only_compacted_index_runs_are_unused(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "MAX_RUNS", 2)
    rows = [("acme", number) for number in range(4)]
    for row in rows:
        lake.ledger("seen").append(table(spark, ROWS, [row]), key=KEY)
    assert unused_folder_reasons(lake) == {
        "_index/1": "old index",
        "_index/2": "old index",
    }
    vacuumed_ledger = copy_without_unused(lake, tmp_path / "slim").ledger("seen")
    assert merge.filter_not_in_table(
        vacuumed_ledger, table(spark, ROWS, rows), KEY
    ).isEmpty()


def test_batch_replay_is_idempotent_after_compaction(spark, lake, tmp_path):
    fact_table = lake.gold("fact_t")
    batch = table(spark, ROWS, [("acme", 1)])
    fact_table.append_once(batch, "7")
    fact_table.compact()
    vacuumed_table = copy_without_unused(lake, tmp_path / "slim").gold("fact_t")
    vacuumed_table.append_once(batch, "7")
    assert multiset(vacuumed_table.read()) == multiset(batch)


def test_unused_command_includes_upsert_tables_and_does_not_modify_lake(
    spark, lake, tmp_path
):
    assert unused_folder_reasons(lake) == {}
    state_table = lake.state("latest", ["client"])
    output_path = str(tmp_path / "unused")
    state_table.upsert(table(spark, ROWS, [("acme", 1)]))
    state_table.compact()
    mtimes_before = file_mtimes(Path(lake.root.path))
    cli.main(["unused", "--lake", lake.root.path, "--output", output_path])
    result = spark.read.parquet(output_path)
    assert multiset(result, "table_path", "reason") == multiset(
        [("state/latest", "compacted")]
    )
    assert file_mtimes(Path(lake.root.path)) == mtimes_before
