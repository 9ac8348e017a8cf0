"""Tests for the bronze-to-silver transformation. Malformed records are synthetic."""

from __future__ import annotations

import pytest

from tenant_lake import Lake
from tenant_lake.operators import widen
from tenant_lake.plans import silver, silver_current
from tenant_lake.plans.silver import BronzeInput
from tenant_lake.sources.schemas import source_column
from tests.builders import (
    DAY_1,
    DAY_2,
    multiset,
    activity_event,
    logged_messages,
    make_scans,
    snapshot,
    table,
    user,
)

WORKSPACE_SCAN = {
    "id": "w1",
    "users": [user("ann", "Admin", team="blue"), "junk"],
    "reports": [
        {"id": "r1", "name": "Cash", "users": [user("bob")]},
        {"id": "r1", "name": "Cash"},
    ],
    "dataflows": [{"objectId": "f1"}],
}


def write_bronze(lake, dataset, rows, clients):
    scope = table(lake.spark, "client string", [(client,) for client in clients])
    lake.on(DAY_1).bronze(dataset).replace(
        table(lake.spark, "workspace_scans", rows), scope
    )


def counts(lake, client):
    counts_df = silver.count_stored_rows(lake).filter(f"client = '{client}'")
    return dict(multiset(counts_df, "table_name", "row_count").keys())


def test_build_silver_writes_tables_with_metadata_quarantine_and_log(spark, lake):
    deliveries = [activity_event("e1", "2024-02-20 10:00", "2024-03-01 07:00")] * 2
    silver.build_silver(
        lake,
        lists=BronzeInput.of(make_scans(spark, {"id": "w1", "unforeseen": 7}, "{")),
        scans=BronzeInput.of(make_scans(spark, WORKSPACE_SCAN)),
        deliveries=BronzeInput.of_deliveries(
            table(spark, "activity_events", deliveries)
        ),
    )
    assert counts(lake, "acme") == {
        "workspaces": 1,
        "activities": 2,
        "users": 1,
        "user_access": 2,
        "workspace_content": 3,
        "reports": 1,
        "dataflows": 1,
    }
    workspaces = lake.silver("workspaces").read()
    assert multiset(workspaces, "client", "dwh_date", "unforeseen") == multiset(
        [("acme", DAY_1, 7)]
    )
    assert multiset(lake.quarantine("workspaces").read(), "raw_text") == multiset(["{"])
    assert multiset(lake.quarantine("scans").read(), "raw_text") == multiset(['"junk"'])
    assert (
        logged_messages(lake, "INFO")[
            "acme", "Wrote 3 rows of 2024-03-01 to workspace_content"
        ]
        == 1
    )


def test_special_collection_and_attribute_names_do_not_collide(spark, lake):
    names = ["reports", "Reports", "user_access", "../users", "a b.c", "_hidden", ""]
    attributes = {
        "name": "lower",
        "Name": "upper",
        "client": "x",
        "run_date": "y",
        "a.b`c": "z",
    }
    collections = {name: [{"id": f"in {name}", **attributes}] for name in names}
    scan = {"id": "w1", "users": [user("ann")], **collections}
    silver.build_silver(lake, scans=BronzeInput.of(make_scans(spark, scan)))
    for name in names:
        dimension_df = lake.dimensions()[name].read()
        columns = (source_column(dimension_df, key) for key in attributes)
        assert multiset(dimension_df, "client", "object_id", *columns) == multiset(
            [("acme", f"in {name}", *attributes.values())]
        )
    assert multiset(lake.silver("user_access").read(), "user_id") == multiset(["ann"])


def test_exceeding_column_limit_preserves_all_values_for_every_tenant(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(widen, "MAX_COLUMNS", 20)
    wide_record = {"id": "r1", **{f"a{n}": str(n) for n in range(10_000)}}
    narrow_record = {"id": "r2", "z": "last"}
    records = snapshot("acme", DAY_1, wide_record) + snapshot(
        "bolt", DAY_1, narrow_record
    )
    scans = [
        (*metadata, {"id": "w1", "reports": [record]}) for *metadata, record in records
    ]
    lists, scans = (
        BronzeInput.of(table(spark, "workspace_scans", rows))
        for rows in (records, scans)
    )
    silver.build_silver(lake, lists=lists, scans=scans)
    for wide_df in (
        lake.silver("workspaces").read(),
        lake.dimensions()["reports"].read(),
    ):
        columns = (
            widen.filled_count(wide_df),
            source_column(wide_df, "a9999"),
            source_column(wide_df, "z"),
        )
        expected = [("r1", 10_001, "9999", None), ("r2", 2, None, "last")]
        assert multiset(wide_df, "id", *columns) == multiset(expected)


def test_collection_allowlist_limits_dimension_tables(spark, lake):
    silver.build_silver(
        lake,
        scans=BronzeInput.of(make_scans(spark, WORKSPACE_SCAN)),
        collections=["dataflows"],
    )
    assert [multiset(t.read(), "object_id") for t in lake.dimensions().stored()] == [
        multiset(["f1"])
    ]


def test_empty_rerun_clears_only_selected_tenant(lake):
    scan_rows = snapshot("acme", DAY_1, WORKSPACE_SCAN) + snapshot(
        "bolt", DAY_1, WORKSPACE_SCAN
    )
    write_bronze(lake, "workspace_content", scan_rows, ["acme", "bolt"])
    silver.transform_day(lake, DAY_1)
    counts_before = counts(lake, "bolt")
    assert counts(lake, "acme") == counts_before != {}

    write_bronze(lake, "workspace_content", [], ["acme", "bolt"])
    silver.transform_day(lake, DAY_1, clients=["acme"])
    assert (counts(lake, "acme"), counts(lake, "bolt")) == ({}, counts_before)
    assert multiset(lake.quarantine("scans").read(), "client") == multiset(["bolt"])


def test_full_member_records_have_one_column_per_field(spark, lake):
    silver.write_member_records(
        lake, BronzeInput.of(make_scans(spark, WORKSPACE_SCAN, WORKSPACE_SCAN))
    )
    members_df = lake.silver("users_full").read()
    assert multiset(members_df, "graphId", "groupUserAccessRight", "team") == multiset(
        [("ann", "Admin", "blue")]
    )


def test_current_tables_contain_only_latest_scan_per_tenant(spark, lake):
    scan_rows = snapshot("acme", DAY_1, WORKSPACE_SCAN) + snapshot(
        "bolt", DAY_1, WORKSPACE_SCAN
    )
    write_bronze(lake, "workspace_content", scan_rows, ["acme", "bolt"])
    silver_current.refresh_day(lake, DAY_1)
    reports = lake.current_dimensions()["reports"]
    assert multiset(reports.read(), "client") == {"acme": 2, "bolt": 2}
    assert not lake.current_dimensions()["dataflows"].exists()

    updated_rows = scan_rows[:1] + snapshot(
        "acme", DAY_2, {"id": "w2", "users": [user("cy")]}
    )
    silver_current.refresh_current(lake, table(spark, "workspace_scans", updated_rows))
    assert multiset(reports.read(), "client") == {"bolt": 2}
    assert multiset(
        lake.silver_current("users").read(), "client", "graphId"
    ) == multiset([("acme", "cy"), ("bolt", "ann")])
    assert (
        logged_messages(lake, "ERROR")["bolt", "Skipped 1 records: not_an_object"] == 1
    )

    silver_current.refresh_day(lake, DAY_1)
    assert multiset(reports.read(), "client") == {"bolt": 2}


def test_each_collection_adds_one_job_and_one_file_per_tenant(spark, tmp_path):
    def count_jobs(num_collections):
        lake = Lake(spark, str(tmp_path / str(num_collections)))
        job_group = f"{num_collections} collections"
        scan = {"id": "w1"} | {
            f"kind{n}": [{"id": "a"}, {"id": "b"}] for n in range(num_collections)
        }
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        silver.build_silver(lake, scans=BronzeInput.of(make_scans(spark, scan)))
        assert counts(lake, "acme")[f"kind{num_collections - 1}"] == 2
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(7) - count_jobs(2) == 5
    assert len(list((tmp_path / "7/silver/dated/dimensions").rglob("*.parquet"))) == 7


def test_count_stored_rows_groups_by_table_tenant_and_date(spark, lake):
    assert silver.count_stored_rows(lake).collect() == []
    partitions = [("a/b=c", DAY_1), ("", DAY_1), ("acme", DAY_2)]
    df = table(spark, "client string, run_date date", partitions)
    lake.silver("users").replace(df.selectExpr("*", "'x' AS name"))
    lake.silver("workspaces").replace(
        df.union(df).selectExpr("*", "7 AS collection_name")
    )
    lake.silver("users").replace(
        df.filter("client <> ''").selectExpr("*", "'y' AS name"), df
    )
    expected = [(*partition, "fixed", "workspaces", 2) for partition in partitions]
    expected += [
        (*partition, "fixed", "users", 1) for partition in partitions if partition[0]
    ]
    assert multiset(silver.count_stored_rows(lake)) == multiset(expected)
    assert multiset(silver.count_stored_rows(lake.on(DAY_2))) == multiset(
        r for r in expected if r[1] == DAY_2
    )
