"""Tests for flattening nested scans into rows. The malformed documents are synthetic test data."""

from __future__ import annotations

from pyspark.sql.functions import col, inline, to_json

from tenant_lake.operators import normalize, snapshots, trees, widen
from tenant_lake.operators.queries import records_to_table
from tenant_lake.sources.schemas import source_column, source_fields
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    multiset,
    make_scans,
    snapshot,
    table,
    user,
)


def test_every_array_except_users_is_an_artifact_collection(spark):
    doc = {
        "id": "w1",
        "reports": [
            {"id": "r1"},
            {"id": "r1"},
            {"id": "", "objectId": "r2"},
            {"id": 7},
            "r3",
        ],
        "dataAccess": [{"objectId": "a1"}],
        "REPORTS": [{"id": "r4"}],
        "looksLikeOne": '[{"id": "no"}]',
        "users": [{"id": "no"}],
    }
    content = normalize.workspace_content(normalize.flatten(make_scans(spark, doc)))
    assert multiset(content, "object_id", "object_type") == {
        ("r1", "report"): 2,
        ("r2", "report"): 1,
        ("a1", "dataAcce"): 1,
        ("r4", "REPORTS"): 1,
    }


def test_grants_are_deduplicated_and_not_inherited(spark):
    doc = {
        "id": "w1",
        "users": [
            user("ann", "Admin"),
            user("ann", "Admin"),
            user("bob", None),
            user("cy", 3),
        ],
        "reports": [
            {"id": "r1", "users": [{"graphId": "dee", "reportUserAccessRight": "Read"}]}
        ],
    }
    grants = normalize.user_access(normalize.flatten(make_scans(spark, doc, doc)))
    assert multiset(grants, *normalize.GRANT_KEY) == multiset(
        [
            ("ann", "w1", "Admin", "workspace"),
            ("bob", "w1", None, "workspace"),
            ("cy", "w1", None, "workspace"),
            ("dee", "r1", "Read", "report"),
        ]
    )


def test_first_access_right_in_document_order_takes_precedence(spark):
    multi_right_user = {
        "graphId": "ann",
        "zUserAccessRight": "first",
        "aUserAccessRight": "second",
    }
    workspace_level_doc = {"id": "w1", "users": ["junk", multi_right_user]}
    artifact_level_doc = {
        "id": "w2",
        "reports": [None, {"id": "r1", "users": [user("bob"), multi_right_user]}],
    }
    grants = normalize.user_access(
        normalize.flatten(make_scans(spark, workspace_level_doc, artifact_level_doc))
    )
    assert multiset(
        grants.filter("user_id = 'ann'"), "object_id", "access_right"
    ) == multiset([("w1", "first"), ("r1", "first")])


def test_profiles_distinguish_missing_from_null_and_exclude_artifact_users(spark):
    doc = {
        "id": "w1",
        "users": [
            user("ann"),
            user("ann", emailAddress=None, displayName="Ann"),
            {"graphId": "x"},
        ],
        "reports": [{"id": "r1", "users": [user("bob")]}],
    }
    doc_without_id = {"users": [user("cy")]}
    profiles = normalize.user_profiles(
        normalize.flatten(make_scans(spark, doc, doc_without_id))
    )
    assert multiset(profiles, "graph_id", "email_address", "display_name") == multiset(
        [("ann", "", ""), ("ann", None, "Ann")]
    )


def test_member_deduplication_compares_types_but_ignores_key_order_and_null_fields(
    spark,
):
    members = [
        user("ann", n=7),
        {"n": 7, "gone": None, **user("ann")},
        user("ann", n="7"),
    ]
    nodes = trees.flatten_scans(
        make_scans(spark, {"id": "w1", "users": members}), entries=True
    )
    records = normalize.distinct_member_records(nodes)
    assert multiset(records, to_json(col("fields")["n"])) == multiset(["7", '"7"'])
    assert "gone" in source_fields(widen.widen_records(records))


def test_artifact_attributes_include_only_string_values(spark):
    report = {
        "id": "r1",
        "size": "7",
        "empty": "",
        "count": 7,
        "on": True,
        "no": None,
        "tags": [],
    }
    nodes = normalize.flatten(make_scans(spark, {"id": "w1", "reports": [report]}))
    attributes = normalize.artifact_attributes(nodes).select(inline("attributes"))
    assert multiset(attributes) == multiset(
        [("id", "r1"), ("size", "7"), ("empty", "")]
    )


def test_rejected_items_include_position_reason_and_raw_text(spark):
    doc = {
        "id": "w1",
        "users": [
            user("ann"),
            5,
            {"graphId": ""},
            {"graphId": "bob", "useraccessright": "x"},
        ],
        "reports": [{"name": "n", "users": [1]}, [], {"id": "r1", "users": [None]}],
    }
    nodes = normalize.flatten(
        make_scans(spark, '{"id": "cu', {"id": 1, "users": [2]}, doc, None)
    )
    assert multiset(
        normalize.rejected_scan_items(nodes).drop("client", "run_date")
    ) == multiset(
        [
            (0, None, None, None, "bad_document", '{"id": "cu'),
            (1, None, None, None, "no_workspace_id", '{"id": 1, "users": [2]}'),
            (2, None, None, 1, "not_an_object", "5"),
            (2, None, None, 2, "no_graph_id", '{"graphId":""}'),
            (
                2,
                None,
                None,
                3,
                "no_access_right",
                '{"graphId":"bob","useraccessright":"x"}',
            ),
            (2, "reports", 0, None, "no_object_id", '{"name":"n","users":[1]}'),
            (2, "reports", 1, None, "not_an_object", "[]"),
            (2, "reports", 2, 0, "not_an_object", "null"),
            (3, None, None, None, "bad_document", None),
        ]
    )


def test_snapshot_deduplication_keeps_last_workspace_scan_and_last_artifact_occurrence(
    spark,
):
    scans = make_scans(
        spark,
        {"id": "w1", "reports": [{"id": "dropped"}]},
        {"id": "w2", "reports": [{"id": "moved", "name": "old"}]},
        {
            "id": "w1",
            "reports": [{"id": "moved", "name": "a"}],
            "report": [{"id": "moved"}],
        },
    )
    artifacts = trees.artifacts(snapshots.settled(scans, name=trees.text_field("name")))
    assert multiset(artifacts, "workspace_id", "object_id", "name") == multiset(
        [("w1", "moved", None)]
    )


def test_current_snapshot_skips_run_dates_without_a_valid_scan(spark):
    rows = snapshot("acme", DAY_1, {"id": "old"}) + snapshot(
        "acme", DAY_2, {"id": "new"}
    )
    rows += snapshot("acme", DAY_3, "{") + snapshot("bolt", DAY_3, {"id": "b"})
    current = snapshots.get_current_nodes(table(spark, "workspace_scans", rows))
    assert multiset(current, "client", "run_date", "workspace_id") == multiset(
        [("acme", DAY_2, "new"), ("bolt", DAY_3, "b")]
    )


def test_as_of_run_date_is_latest_snapshot_on_or_before_the_day(spark):
    nodes = table(
        spark, "client string, run_date date", [("acme", DAY_2), ("acme", DAY_4)]
    )
    days = [
        ("acme", DAY_1),
        ("acme", DAY_2),
        ("acme", DAY_3),
        ("acme", DAY_4),
        ("bolt", DAY_4),
    ]
    result = snapshots.with_as_of_run_date(
        table(spark, "client string, day date", days), nodes, "day"
    )
    expected_run_dates = [None, DAY_2, DAY_2, DAY_4, None]
    assert multiset(result) == multiset(
        (*day, run_date) for day, run_date in zip(days, expected_run_dates)
    )


def test_wide_records_preserve_source_keys_and_values(spark, make_inputs):
    first = {
        "id": "w1",
        "name": "a",
        "Name": "b",
        "n": 1,
        "x": 1,
        "mix": 1,
        "a.b c": True,
    }
    second = {
        "id": "w2",
        "x": 1.5,
        "mix": {"k": [1]},
        "client": "no",
        "tenant": "t",
        "": None,
    }
    inputs = make_inputs(
        workspace_lists=snapshot("acme", DAY_1, first, second, "[1]", None)
    )
    wide_df = records_to_table(spark, inputs.folder)
    actual = {
        key: (
            field.dataType.simpleString(),
            dict(multiset(wide_df, "id", source_column(wide_df, key)).keys()),
        )
        for key, field in source_fields(wide_df).items()
    }
    assert actual == {
        "id": ("string", {"w1": "w1", "w2": "w2"}),
        "name": ("string", {"w1": "a", "w2": None}),
        "Name": ("string", {"w1": "b", "w2": None}),
        "n": ("bigint", {"w1": 1, "w2": None}),
        "x": ("double", {"w1": 1.0, "w2": 1.5}),
        "mix": ("string", {"w1": "1", "w2": '{"k":[1]}'}),
        "a.b c": ("boolean", {"w1": True, "w2": None}),
        "tenant": ("string", {"w1": None, "w2": "t"}),
        "": ("string", {"w1": None, "w2": None}),
    }
    assert multiset(wide_df, "client", "dwh_date") == {("acme", DAY_1): 2}
