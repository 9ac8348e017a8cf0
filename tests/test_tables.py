"""Tests for lake table partition layout, overwrites, appends and upserts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5

from tenant_lake.operators import merge, normalize, widen
from tenant_lake.sources import partitioned
from tenant_lake.sources.key_index import KeyIndex
from tenant_lake.sources.loads import UpsertTable
from tests.builders import DAY_1, DAY_2, multiset, make_scans, stopping, table

ROW_SCHEMA = "client string, run_date date, n int"
PARTITION_SCHEMA = "client string, run_date date"
KEY_VALUE_SCHEMA = "k string, v int"


def partition_folders(target, pattern="*/*"):
    root = Path(target.location.path)
    return {
        str(path.relative_to(root)) for path in root.glob(pattern) if "=" in path.name
    }


def make_wide_table(spark, record):
    parsed = normalize.parse_records(make_scans(spark, record))
    return widen.widen_records(parsed.select("client", "run_date", "fields"))


def test_any_tenant_code_gets_its_own_partition_directory(spark, lake):
    rows = [("acme", DAY_1, 1), ("a/b", DAY_1, 2), ("", DAY_1, 3), ("007", DAY_2, 4)]
    target = lake.silver("t")
    target.replace(table(spark, ROW_SCHEMA, rows))
    assert multiset(target.read()) == multiset(rows)
    assert multiset(lake.on(DAY_2).silver("t").read()) == multiset(rows[3:])
    assert len(partition_folders(target)) == 4
    assert "run_date=2024-03-01/client=acme" in partition_folders(target)


@pytest.mark.parametrize("tenants", [3, 300])
def test_layout_is_independent_of_tenant_count_and_rerun_modifies_one_partition(
    spark, lake, tenants
):
    def get_file_mtimes():
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(lake.root.path).rglob("part-*")
        }

    target = lake.silver("t")
    scope = table(spark, PARTITION_SCHEMA, [("t1", DAY_1)])
    target.replace(
        table(spark, ROW_SCHEMA, [(f"t{n}", DAY_1, n) for n in range(tenants)])
    )
    assert partition_folders(target) == {
        f"run_date=2024-03-01/client=t{n}" for n in range(tenants)
    }
    for rows in ([("t1", DAY_1, -1)], []):
        mtimes_before = get_file_mtimes()
        target.replace(table(spark, ROW_SCHEMA, rows), scope)
        assert {path.parent.name for path, _ in mtimes_before ^ get_file_mtimes()} == {
            "client=t1"
        }
        assert multiset(target.read().filter("client = 't1'")) == multiset(rows)


@pytest.mark.parametrize("tenants", [3, 50])
def test_rerun_overwrites_only_scoped_partitions_even_with_empty_input(
    spark, lake, tenants
):
    rows = [(f"t{n}", day, n) for n in range(tenants) for day in (DAY_1, DAY_2)]
    target = lake.silver("t")
    scope = [("t0", DAY_1), ("t1", DAY_1)]
    target.replace(table(spark, ROW_SCHEMA, rows))
    out_of_scope_rows = [row for row in rows if row[:2] not in scope]

    target.replace(
        table(spark, ROW_SCHEMA, [("t0", DAY_1, -1)]),
        table(spark, PARTITION_SCHEMA, scope),
    )
    assert multiset(target.read()) == multiset([("t0", DAY_1, -1), *out_of_scope_rows])

    target.replace(table(spark, ROW_SCHEMA, rows))
    assert multiset(target.read()) == multiset(rows)

    full_day_scope = table(
        spark, PARTITION_SCHEMA, [row[:2] for row in rows if row[1] == DAY_1]
    )
    target.replace(table(spark, ROW_SCHEMA, []), full_day_scope)
    assert multiset(target.read()) == multiset(row for row in rows if row[1] == DAY_2)


def test_failed_overwrite_leaves_table_unchanged(spark, lake):
    target = lake.silver("t")
    target.replace(table(spark, ROW_SCHEMA, [("acme", DAY_1, 0)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.replace(target.read().withColumn("n", (1 / col("n")).cast("int")))
    assert multiset(target.read()) == multiset([("acme", DAY_1, 0)])


def test_corrupt_parquet_page_is_detected_without_checksum_file(spark, lake):
    target = lake.silver("t")
    target.replace(
        table(
            spark, f"{PARTITION_SCHEMA}, note string", [("acme", DAY_1, "sound value")]
        )
    )
    [file] = Path(target.location.path).rglob("*part-*")
    # Simulate data corruption.
    file.write_bytes(file.read_bytes().replace(b"sound value", b"wrong value"))
    with pytest.raises(Exception, match="checksum verification failed"):
        target.read().collect()


def test_json_lines_preserve_positions_across_files_and_list_empty_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(partitioned, "RECORDS_PER_FILE", 2)
    docs = [("a b/c", pos, f'{{"b":null,"a":"\\n,{pos}"}}') for pos in range(9)]
    bronze = lake.on(DAY_1).bronze("t")
    scope = table(spark, "client string", [("a b/c",), ("empty",)])
    bronze.replace(table(spark, "client string, pos long, doc string", docs), scope)
    assert multiset(bronze.read(), "client", "pos", "doc") == multiset(docs)
    assert multiset(bronze.slices(), "client") == multiset(scope)
    assert len(list(Path(bronze.location.path).glob("*/client=a*/part-*"))) > 1


def test_append_evolves_schema_and_preserves_values_on_type_change(spark, lake):
    target = lake.gold("dim_t")
    for record in ({"id": 1, "size": 1}, {"id": "b", "Id": "c", "size": 0.5}):
        target.append(make_wide_table(spark, record))
    df = target.read().drop("client", "run_date")
    assert multiset(df) == multiset([("1", 1.0, None), ("b", 0.5, "c")])


def test_read_ignores_uncommitted_load(spark, lake):
    target = lake.gold("fact_t")
    target.append(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    writer = table(spark, KEY_VALUE_SCHEMA, [("b", 2)]).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{target.location.path}/load_no=2")
    assert multiset(target.read()) == multiset([("a", 1)])
    merge.insert_new(target, table(spark, KEY_VALUE_SCHEMA, [("b", 2)]), ["k"])
    assert multiset(target.read()) == multiset([("a", 1), ("b", 2)])


@pytest.mark.parametrize("indexed_key", [[], ["k"]])
def test_insert_new_skips_existing_keys(spark, lake, indexed_key):
    target = lake.gold("fact_t")
    first_batch = [("a", 1), (None, 2)]
    second_batch = [("a", 9), (None, 9), ("b", 3), ("b", 4), ("", 5)]
    target.append(table(spark, KEY_VALUE_SCHEMA, []), key=indexed_key)
    for rows in (first_batch, second_batch, second_batch, []):
        merge.insert_new(target, table(spark, KEY_VALUE_SCHEMA, rows), ["k"])
    assert multiset(target.read()) == multiset(first_batch + second_batch[2:])


def test_keys_from_uncommitted_load_are_treated_as_new(spark, lake):
    target = lake.gold("fact_t")
    target.append(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), key=["k"])
    with stopping(KeyIndex, "add", after=True):
        merge.insert_new(target, table(spark, KEY_VALUE_SCHEMA, [("b", 1)]), ["k"])
    merge.insert_new(
        target, table(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]), ["k"]
    )
    assert multiset(target.read()) == multiset([("a", 1), ("b", 2)])


def test_merge_new_rows_aligns_columns_by_name(spark):
    existing_df = table(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    incoming_df = table(
        spark, "w int, v string, k string", [(7, "x", "a"), (8, "y", "b")]
    )
    merged_df = merge.merge_new_rows(existing_df, incoming_df, ["k"])
    assert multiset(merged_df, "k", "v", "w") == multiset(
        [("a", "1", None), ("b", "y", 8)]
    )
    assert merge.merge_new_rows(None, incoming_df, ["k"]) is incoming_df


@pytest.mark.parametrize("compact_every", [2, 20])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, lake, compact_every):
    target = UpsertTable(lake.root / "t", ["k"], compact_every)
    target.upsert(
        table(
            spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)]
        )
    )
    target.upsert(
        table(spark, KEY_VALUE_SCHEMA, [("a", 3), (None, 2)]),
        table(spark, KEY_VALUE_SCHEMA, [("b",), ("c",)]),
    )
    target.upsert(
        table(spark, KEY_VALUE_SCHEMA, [("c", 4)]),
        table(spark, KEY_VALUE_SCHEMA, [("c",)]),
    )
    assert multiset(target.read()) == multiset([("a", 3), (None, 2), ("c", 4)])
    assert multiset(
        target.read(among=table(spark, "k string", [(None,), ("b",)]))
    ) == multiset([(None, 2)])
    assert len(target.live_loads()) == (1 if compact_every == 2 else 3)


def test_large_table_is_compacted_only_when_deltas_are_large(spark, lake):
    target = UpsertTable(lake.root / "t", ["k"], compact_every=1)
    df = spark.range(5000).select(md5(col("id").cast("string")).alias("k"), lit(0))
    target.upsert(df.toDF("k", "v"))
    for value in (1, 2):
        target.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", value)]))
    assert target.live_loads() == [1, 2, 3]
    target.upsert(df.toDF("k", "v"))
    assert target.live_loads() == [5]
    assert multiset(target.read(), "v") == {0: 5000, 2: 1}


def test_failed_upsert_leaves_table_readable(spark, lake):
    target = lake.state("t", ["k"])
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 0)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.upsert(target.read().withColumn("v", (1 / col("v")).cast("int")))
    assert multiset(target.read()) == multiset([("a", 0)])
