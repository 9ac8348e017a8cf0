"""Tests for cost file parsing and the two spend tables. The malformed files are synthetic."""

from __future__ import annotations

from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tenant_lake.operators import costs
from tenant_lake.plans import spend
from tenant_lake.sources.services import RecordedService
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    at,
    multiset,
    cost_file,
    stopping,
    table,
)

AMOUNT_CASES = {
    "1.5": "1.5",
    '"-2.25"': "-2.25",
    "0.0000000000005": "0.000000000001",
    "-5e-13": "-0.000000000001",
    "1.23456789012345678901e10": "12345678901.2345678901",
    "2E23": "200000000000000000000000",
    "123456789.1234567891234999999999999999999999": "123456789.123456789123",
    "1e26": None,
    '"NaN"': None,
    '" 1"': None,
    "true": None,
    "null": None,
}


def files(spark, *rows):
    return table(spark, "cost_files", rows)


def test_amounts_are_exact_to_twelve_decimal_places(spark):
    rows = ",".join(
        f'[{amount},20240301,"a \\" 1e5,",1e5,null]' for amount in AMOUNT_CASES
    )
    body = '{"properties":{"rows":[' + rows + "]}}"
    parsed_df = costs.read_files(files(spark, ("acme", "s1", "daily", DAY_2, body)))
    amounts = [amount and Decimal(amount) for amount in AMOUNT_CASES.values()]
    assert multiset(parsed_df, "row_index", "total_cost") == multiset(
        enumerate(amounts)
    )
    assert set(multiset(costs.valid_rows(parsed_df), *costs.LABEL_COLUMNS)) == {
        ('a " 1e5,', None, None)
    }


def test_malformed_rows_and_files_are_flagged(spark):
    extra_field_row = [1, 20240301, "a", "b", "c", "d"]
    parsed_df = costs.read_files(
        files(
            spark,
            cost_file(
                "daily",
                DAY_1,
                (1, "20240301"),
                (1, 20240230),
                [1, 20240301],
                extra_field_row,
                5,
            ),
            cost_file("silver", DAY_1, (1, 20240301), extra_field_row),
            cost_file("daily", DAY_2),
            ("acme", "s1", "daily", DAY_3, {"error": "busy"}),
            ("acme", "s1", "silver", DAY_3, {"properties": {"rows": []}}),
            ("acme", "s1", "daily", DAY_4, None),
        )
    )
    assert multiset(parsed_df, "run_date", "status") == {
        (DAY_1, "ok"): 2,
        (DAY_1, "bad_row"): 5,
        (DAY_2, "empty_file"): 1,
        (DAY_3, "bad_file"): 2,
        (DAY_4, "bad_file"): 1,
    }


def test_totals_round_trip_through_multiple_envelopes(spark, monkeypatch):
    monkeypatch.setattr(costs, "ROWS_PER_ENVELOPE", 4)
    schema = "client string, subscription_id string, total_cost decimal(38,12), usage_date date, "
    schema += ", ".join(f"{label} string" for label in costs.LABEL_COLUMNS)
    rows = [
        ("acme", "s1", Decimal(n) / 10**9, DAY_1, f'g"{n}', "", None)
        for n in range(-9, 9)
    ]
    totals = table(spark, schema, rows)
    subscriptions = table(
        spark, "client string, subscription_id string", [("acme", "s1"), ("acme", "s2")]
    )
    envelopes = costs.to_envelopes(totals, subscriptions)
    envelopes = envelopes.withColumns(
        {"file_kind": lit("daily"), "run_date": lit(DAY_2)}
    )
    valid_df = costs.valid_rows(costs.read_files(envelopes))
    assert multiset(valid_df, *totals.columns) == multiset(rows)
    assert multiset(envelopes, "subscription_id") == {"s1": 5, "s2": 1}


def test_history_is_seeded_from_silver_with_fallback_to_backfill(spark, lake):
    files_df = files(
        spark,
        cost_file("silver", DAY_1, (1, 20240201)),
        cost_file("historical", DAY_2, (2, 20240202)),
        ("acme", "s2", "silver", DAY_2, "[{"),
        cost_file("historical", DAY_1, (3, 20240201), (4, "bad"), subscription="s2"),
        cost_file("daily", DAY_2, (5, 20240301), subscription="s3"),
    )
    spend.append_history(lake, files_df)
    assert multiset(
        lake.silver_spend().read(), "subscription_id", "total_cost", "source_kind"
    ) == multiset([("s1", 1, "silver"), ("s2", 3, "historical"), ("s3", 5, "daily")])
    assert multiset(lake.rejects("cost_files").read(), "reason") == multiset(
        ["bad_file", "bad_row"]
    )


@pytest.mark.parametrize(
    ("keep_all", "amounts"), [(False, [1, 2, 2]), (True, [1, 9, 2, 2])]
)
def test_incremental_append_is_idempotent(spark, lake, keep_all, amounts):
    spend.append_history(
        lake, files(spark, cost_file("daily", DAY_2, (1, 20240301))), keep_all
    )
    restatement = files(
        spark, cost_file("daily", DAY_3, (9, 20240301), (2, 20240302), (2, 20240302))
    )
    for _ in range(2):
        spend.append_history(lake, restatement, keep_all)
        assert multiset(lake.silver_spend().read(), "total_cost") == multiset(amounts)


@pytest.mark.parametrize("keep_all", [False, True])
def test_backfill_after_daily_file_matches_single_batch_load(spark, lake, keep_all):
    daily = cost_file("daily", DAY_2, (1, 20240301))
    backfill = cost_file(
        "historical", DAY_3, (2, 20240228), (3, 20240229), (1, 20240301)
    )
    single_batch_lake = lake.scratch(spark)
    spend.append_history(single_batch_lake, files(spark, daily, backfill), keep_all)
    for file in (daily, backfill):
        spend.append_history(lake, files(spark, file), keep_all)
    for history in (single_batch_lake.silver_spend(), lake.silver_spend()):
        assert multiset(history.read(), "total_cost") == {1: 1 + keep_all, 2: 1, 3: 1}
    assert list(
        Path(lake.root.path).glob("silver/spend/*/client=acme/subscription_id=s1")
    )


@pytest.mark.parametrize("saved", [[(1, 20240201)], []])
def test_seeded_subscription_ignores_backfill_unless_fill_gaps_is_set(
    spark, lake, saved
):
    backfill = files(
        spark, cost_file("historical", DAY_2, (2, 20240201), (3, 20240202))
    )
    spend.append_history(lake, files(spark, cost_file("silver", DAY_1, *saved)))
    spend.append_history(lake, backfill)
    assert multiset(lake.silver_spend().read(), "total_cost") == multiset(
        [1] if saved else []
    )
    spend.append_history(lake, backfill, fill_gaps=True)
    assert multiset(lake.silver_spend().read(), "total_cost") == multiset(
        [1 if saved else 2, 3]
    )


OLDER_COST_FILE = cost_file(
    "daily", DAY_2, (1, 20240301), [5, 20240301, "gone", "", ""], (3, 20240229)
)
NEWER_COST_FILE = cost_file("daily", DAY_3, (2, 20240301), (2, 20240301))
EXPECTED_RESTATED = multiset([(4, DAY_3, 2), (3, DAY_2, 1)])


@pytest.mark.parametrize(
    "order", list(permutations([OLDER_COST_FILE, NEWER_COST_FILE]))
)
def test_latest_file_overwrites_entire_day_regardless_of_arrival_order(
    spark, lake, order
):
    for file in (*order, OLDER_COST_FILE):
        spend.apply_restatements(lake, files(spark, file))
    restated_df = spend.restated_spend(lake)
    assert (
        multiset(restated_df, "total_cost", "source_run_date", "file_count")
        == EXPECTED_RESTATED
    )


def test_interrupted_restatement_completes_on_retry(spark, lake):
    spend.apply_restatements(lake, files(spark, OLDER_COST_FILE))
    with stopping(spend, "insert_new"):
        spend.apply_restatements(lake, files(spark, NEWER_COST_FILE))
    spend.apply_restatements(lake, files(spark, NEWER_COST_FILE))
    restated_df = spend.restated_spend(lake)
    assert (
        multiset(restated_df, "total_cost", "source_run_date", "file_count")
        == EXPECTED_RESTATED
    )
