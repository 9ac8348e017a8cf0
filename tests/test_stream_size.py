"""Tests for the write and shuffle volume of streaming jobs."""

from __future__ import annotations

import gzip

import pytest

from tenant_lake.operators import joins, merge
from tenant_lake.operators.events import EVENT_KEY
from tenant_lake.sources.loads import UpsertTable
from tenant_lake.streaming import activities, files
from tests.builders import multiset, activity_event, table
from tests.plans import passed_to, explain_plan


def test_landing_files_are_compressed_and_respect_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "LINES_PER_FILE", 2)
    files.Inbox(str(tmp_path)).deliver(spark.range(5, numPartitions=1))
    line_counts = [
        gzip.decompress(file.read_bytes()).count(b"\n")
        for file in tmp_path.glob("part-*")
    ]
    assert sorted(line_counts) == [1, 2, 2]


def test_deduplicated_rows_are_not_reshuffled_to_join_existing_keys(spark, lake):
    existing, first, duplicate = (
        activity_event(e, f"2024-03-0{day} 10:00") for e, day in zip("abb", "123")
    )
    fact = lake.gold("fact_t")
    fact.append(table(spark, "activity_events", [existing]), key=EVENT_KEY)
    batch_df = table(spark, "activity_events", [duplicate, existing, first, existing])
    new_df = merge.deduplicate_new_rows(fact, batch_df, EVENT_KEY, "landed_at")
    plan = explain_plan(new_df)
    assert "Join" not in plan[: plan.index("Window")]
    assert multiset(new_df) == multiset([first])


@pytest.mark.parametrize("is_sieve_full", [False, True])
def test_views_are_prefiltered_by_export_keys_before_shuffle(
    spark, lake, monkeypatch, is_sieve_full
):
    if is_sieve_full:
        monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    event_time = "2024-03-01 10:00"
    rows = [activity_event(f"v{n}", event_time, object_id=f"r{n}") for n in range(400)]
    rows += [
        activity_event(f"x{n}", event_time, None, "ExportReport", object_id=f"r{n}")
        for n in range(200)
    ]
    with passed_to(activities, "fan_out_join") as join_inputs:
        activities.add_pairs(lake, table(spark, "activity_events", rows))
    assert (join_inputs[1].count() > 200) == is_sieve_full
    pairs = activities.export_pairs_table(lake).read()
    assert multiset(pairs, "export_id", "view_id") == multiset(
        (f"x{n}", f"v{n}") for n in range(200)
    )


def test_hourly_upsert_writes_only_affected_hours_with_one_shuffle(spark, lake):
    first_batch = [
        activity_event("a", "2024-03-01 10:00"),
        activity_event("b", "2024-03-01 11:00"),
    ]
    duplicate_in_empty_hour = activity_event("a", "2024-03-01 12:00")
    second_batch = [activity_event("c", "2024-03-01 10:30"), duplicate_in_empty_hour]
    with passed_to(UpsertTable, "_write") as written_dfs:
        for rows in (first_batch, second_batch):
            activities.update_hours(lake, table(spark, "activity_events", rows))
    assert explain_plan(written_dfs[-1]).count("Exchange") == 1
    assert multiset(written_dfs[-1], "view_count") == multiset([2])
    assert multiset(activities.hourly_views(lake).read(), "view_count") == multiset(
        [2, 1]
    )
