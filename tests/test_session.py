"""Tests for intermediate result storage and the physical plans of the core queries."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from tenant_lake import session
from tenant_lake.operators import merge, queries
from tests.builders import multiset, table


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    staged = session.stage(spark.range(3))
    assert all(
        checkpoint_dir in path
        for path in [session.get_shared_folder(spark), *staged.inputFiles()]
    )
    assert (
        multiset(staged)
        == multiset(session.materialize(spark.range(3)))
        == multiset(range(3))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)


def test_rejects_non_utf8_jvm_encoding():
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            "import tenant_lake; tenant_lake.get_session('local[1]')",
        ],
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "must use UTF-8" in result.stderr


@pytest.mark.parametrize(
    ("query", "shuffles"), [(queries.user_access, 1), (queries.workspace_content, 0)]
)
def test_scans_are_parsed_once_in_the_jvm(spark, data_root, capsys, query, shuffles):
    plan = explain_plan(query(spark, str(data_root / "sf0.001")), capsys)
    assert plan.count(") Exchange") == shuffles
    assert plan.count("from_json(ArrayType(VariantType") == 1
    assert "Python" not in plan


def test_timeframe_filter_is_pushed_down_to_scan(spark, data_root, capsys):
    plan = explain_plan(queries.daily_cost(spark, str(data_root / "sf0.001")), capsys)
    assert "GreaterThanOrEqual(usage_ts" in plan
    assert "posted_at" not in plan


def test_merge_reads_only_key_columns_from_target(spark, lake, capsys):
    df = table(spark, "k string, v string", [("a", "b")])
    fact_table = lake.gold("fact_t")
    fact_table.append(df)
    assert "ReadSchema: struct<k:string>" in explain_plan(
        merge.filter_not_in_table(fact_table, df, ["k"]), capsys
    )
