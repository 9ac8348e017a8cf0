"""Test key index reads, compaction and bucket growth, so merge cost scales with batch size."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest

from tenant_lake.operators import merge
from tenant_lake.sources import key_index
from tenant_lake.sources.key_index import KeyIndex, Run
from tests.builders import multiset, stopping, table

ROW_SCHEMA = "client string, day date, n int"
KEY = ["client", "day", "n"]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


def test_merge_does_not_sort_or_shuffle_existing_keys_after_many_loads(
    spark, lake, capsys
):
    target = lake.gold("fact_t")
    n_loads = key_index.MAX_RUNS + 3
    for n in range(n_loads):
        target.append(
            table(spark, ROW_SCHEMA, [("acme", MARCH, n)]), rebalance=False, key=KEY
        )
    assert [run.n_rows for run in target.index_on(KEY).runs] == [
        key_index.MAX_RUNS + 1,
        1,
        1,
    ]

    source_df = table(
        spark, ROW_SCHEMA, [("acme", MARCH, n) for n in range(n_loads + 1)]
    )
    new_df = merge.filter_not_in_table(target, source_df, KEY)
    new_df.explain()
    plan = capsys.readouterr().out
    join_to_scan_plan = plan[plan.index("LeftSemi") : plan.index("Bucketed: true")]
    assert "Sort" not in plan and "Exchange" not in join_to_scan_plan
    assert multiset(new_df, "n") == multiset([n_loads])


def test_run_count_and_write_amplification_stay_bounded_over_a_year():
    runs, keys_written = [], 0
    for load_no in range(365):
        retained_runs = KeyIndex(None, KEY, None, 1, runs)._runs_to_keep(1)
        runs = [
            *retained_runs,
            Run(load_no, 1 + sum(run.n_rows for run in runs[len(retained_runs) :]), []),
        ]
        keys_written += runs[-1].n_rows
        assert len(runs) <= key_index.MAX_RUNS
    assert keys_written < 8 * 365


def test_index_scan_prunes_months_and_pushes_down_tenant_filter(spark, lake, capsys):
    target = lake.gold("fact_t")
    days = JANUARY, FEBRUARY, MARCH, None
    target.append(
        table(spark, ROW_SCHEMA, [(c, day, 1) for c in "ab" for day in days]), key=KEY
    )
    for day, month in ((FEBRUARY, "202402"), (None, "0")):
        new_df = merge.filter_not_in_table(
            target, table(spark, ROW_SCHEMA, [("b", day, 1), ("b", day, 2)]), KEY
        )
        assert {re.search(r"month=(\d+)", file)[1] for file in new_df.inputFiles()} == {
            month
        }
        assert multiset(new_df, "n") == multiset([2])
    new_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(client,b), LessThanOrEqual(client,b)"
        in capsys.readouterr().out
    )
    april_df = table(spark, ROW_SCHEMA, [("a", date(2024, 4, 1), 1)])
    assert merge.filter_not_in_table(target, april_df, KEY) is april_df


def test_bucket_count_doubles_as_keys_grow_despite_interrupted_load(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 2)
    target, bucket_counts = lake.gold("fact_t"), []
    target.append(table(spark, ROW_SCHEMA, []), key=KEY)
    for n_rows in (5, 8, 30):
        source_df = table(
            spark, ROW_SCHEMA, [("acme", MARCH, n) for n in range(n_rows)]
        )
        if n_rows == 30:
            with stopping(KeyIndex, "add", after=True):
                merge.insert_new(target, source_df, KEY)
        merge.insert_new(target, source_df, KEY)
        bucket_counts.append(target.index_on(KEY).buckets)
    assert bucket_counts == [4, 4, 16]
    assert merge.insert_new(target, source_df, KEY) == 0
    assert multiset(target.read(), "n") == multiset(range(30))


@pytest.mark.parametrize("indexed_key", [[], KEY])
def test_keys_can_be_reinserted_after_tenant_is_replaced(spark, lake, indexed_key):
    target = lake.gold("fact_t")
    rows = [(c, MARCH, n) for c in ("acme", "acme2") for n in (1, 2)]
    target.append(table(spark, ROW_SCHEMA, rows), key=indexed_key)
    target.replace_tenants(
        table(spark, "client string", [("acme",)]), table(spark, ROW_SCHEMA, rows[:1])
    )
    assert multiset(target.read()) == multiset(rows[:1] + rows[2:])
    assert merge.insert_new(target, table(spark, ROW_SCHEMA, rows), KEY) == 1
    assert target.compact(KEY) == 4 and target.index_on(KEY) is not None
    assert merge.insert_new(target, table(spark, ROW_SCHEMA, rows), KEY) == 0
    assert multiset(target.read()) == multiset(rows)


def test_bucket_growth_keeps_all_runs_searchable_without_rewriting_keys(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 2)
    target = lake.gold("fact_t")

    def make_df(values):
        return table(spark, ROW_SCHEMA, [("acme", MARCH, n) for n in values])

    for start in (0, 6, 12):
        target.append(make_df(range(start, start + 6)), key=KEY)
    runs = target.index_on(KEY).runs
    assert [run.n_rows for run in runs] == [6, 6, 6]
    assert [run.buckets for run in runs] == [4, 8, 16]
    for values in ([0, 6, 12, 18], range(0, 19, 2)):
        assert multiset(
            merge.filter_not_in_table(target, make_df(values), KEY), "n"
        ) == multiset([18])
        assert multiset(
            merge.deduplicate_new_rows(target, make_df(values), KEY), "n"
        ) == multiset([18])
    monkeypatch.setattr(key_index, "MAX_RUNS", 3)
    assert merge.insert_new(target, make_df(range(24)), KEY) == 6
    assert [run.n_rows for run in target.index_on(KEY).runs] == [24]
    assert multiset(
        merge.filter_not_in_table(target, make_df(range(25)), KEY), "n"
    ) == multiset([24])


def test_runs_without_bucket_count_default_to_index_bucket_count(lake):
    state = {"key": KEY, "date_column": "day", "buckets": 8, "runs": [[1, 5, [202403]]]}
    (lake.root / f"{key_index.FOLDER}/1").add_file(
        key_index.STATE_FILE, json.dumps(state)
    )
    assert KeyIndex.after(lake.root, 1).runs == [Run(1, 5, [202403], 8)]
