"""Test that new keys are not collected to the driver, since an initial load contains every key."""

from __future__ import annotations

from tenant_lake.operators.normalize import with_load_date
from tenant_lake.plans import gold
from tenant_lake.plans.silver import BronzeInput
from tenant_lake.sources.loads import AppendTable
from tests.builders import multiset, activity_event
from tests.plans import passed_to, explain_plan


def test_merge_does_not_broadcast_new_keys(lake, make_inputs):
    inputs = make_inputs(activity_events=[activity_event("e1", "2024-03-01 10:00")])
    source_df = with_load_date(
        BronzeInput.of_deliveries(inputs["activity_events"]).rows
    )
    with passed_to(AppendTable, "append") as appended_dfs:
        _, n_inserted = gold.merge_table(lake, gold.ACTIVITIES, source_df)
    assert n_inserted == 1 and "Broadcast" not in explain_plan(appended_dfs[0])


def test_merge_excludes_dates_without_new_keys_from_join(lake, make_inputs):
    rows = [activity_event(f"e{day}", f"2024-03-0{day} 10:00") for day in (1, 2, 3)]
    source_df = with_load_date(
        BronzeInput.of_deliveries(
            make_inputs(activity_events=rows)["activity_events"]
        ).rows
    )
    gold.merge_table(lake, gold.ACTIVITIES, source_df.filter("event_id = 'e2'"))
    with passed_to(gold, "join_on") as join_inputs:
        counts_df, n_inserted = gold.merge_table(lake, gold.ACTIVITIES, source_df)
    assert multiset(join_inputs[0], "event_id") == multiset(["e1", "e3"])
    assert n_inserted == 2 and sum(multiset(counts_df, "rows_offered").elements()) == 3
    assert gold.merge_table(lake, gold.ACTIVITIES, source_df)[1] == 0
