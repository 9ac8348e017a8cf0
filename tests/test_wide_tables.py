"""Tests for tables whose source keys exceed the per-write column limit. Records are synthetic."""

from __future__ import annotations

import pytest

from tenant_lake.operators import normalize, widen
from tenant_lake.plans import queries
from tenant_lake.sources.schemas import RARE_FIELDS_COLUMN, source_fields
from tenant_lake.sql_specs import sql_for
from tests.builders import DAY_1, DAY_2, multiset, snapshot, table
from tests.comparison import assert_matches_sql

VALUES = [True, 7, 2.5, "text", None, [1, {"a": None}], 2**63]


def make_wide_table(spark, rows):
    parsed = normalize.parse_records(table(spark, "workspace_lists", rows))
    return widen.widen_records(parsed.select("client", "run_date", "fields"))


def test_profiles_ten_thousand_keys_with_inferred_types_for_every_tenant(
    spark, make_inputs
):
    first_record = {f"k{n}": VALUES[n % 7] for n in range(10_000)}
    second_record = {f"k{n}": VALUES[n // 7 % 7] for n in range(10_000)}
    narrow_record = {"id": "w1", "isReadOnly": False, "size": 3}
    lists = snapshot("acme", DAY_1, first_record, second_record) + snapshot(
        "bolt", DAY_2, narrow_record
    )
    input_dir = make_inputs(workspace_lists=lists).folder
    profiles = queries.workspace_records_table(spark, input_dir)
    assert (
        assert_matches_sql(profiles, sql_for("workspace_records_table"), input_dir)
        == 2 * 10_003
    )


def test_tenant_with_many_keys_does_not_evict_other_tenant_columns(spark, monkeypatch):
    monkeypatch.setattr(widen, "MAX_COLUMNS", 6)
    wide_rows = snapshot("acme", DAY_1, *[{f"a{n}": n for n in range(50)}] * 3)
    df = make_wide_table(
        spark, wide_rows + snapshot("bolt", DAY_1, {"size": 3, "zoned": True})
    )
    assert RARE_FIELDS_COLUMN in df.columns and len(source_fields(df)) == 6
    assert multiset(df.filter("client = 'bolt'"), "size", "zoned") == multiset(
        [(3, True)]
    )


@pytest.mark.parametrize("max_columns", [1, 2, 100])
def test_types_and_values_are_independent_of_column_limit(
    spark, lake, monkeypatch, max_columns
):
    monkeypatch.setattr(widen, "MAX_COLUMNS", max_columns)
    target = lake.gold("dim_t")
    for record in (
        {"b": 1, "c": 2**60, "d": True, "e": 1},
        {"a": 1, "b": 0.5, "d": {"x": 1}},
    ):
        target.append(make_wide_table(spark, snapshot("acme", DAY_1, record)))
    target.compact()
    expected_types = {
        "a": "bigint",
        "b": "double",
        "c": "bigint",
        "d": "string",
        "e": "bigint",
    }
    assert multiset(widen.describe_source_columns(target.read())) == multiset(
        expected_types.items()
    )
    selected_df = widen.select_key_columns(
        target.read(), ["b", "c", "d", "never"]
    ).drop("client", "run_date")
    assert [dtype for _, dtype in selected_df.dtypes] == [
        "double",
        "bigint",
        "string",
        "string",
    ]
    assert multiset(selected_df) == multiset(
        [(1.0, 2**60, "true", None), (0.5, None, '{"x":1}', None)]
    )
