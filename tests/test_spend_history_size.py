"""Cost history has one key per row, so its keys must not be collected to the driver for a broadcast."""

from __future__ import annotations

import pytest

from tenant_lake.plans import spend
from tenant_lake.sources.loads import AppendTable
from tests.builders import DAY_1, multiset, cost_file
from tests.plans import passed_to, explain_plan


@pytest.mark.parametrize("kind", ["daily", "historical"])
def test_new_cost_row_keys_are_not_broadcast(lake, make_inputs, kind):
    inputs = make_inputs(
        cost_files=[cost_file(kind, DAY_1, (1, 20240228), (2, 20240229))]
    )
    with passed_to(AppendTable, "append") as appended_dfs:
        spend.append_history(lake, inputs["cost_files"])
    [plan] = [explain_plan(df) for df in appended_dfs if "total_cost" in df.columns]
    joins = [
        line for line in plan.splitlines() if "Join" in line and "usage_date" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert multiset(lake.silver_spend().read(), "total_cost") == multiset([1, 2])


@pytest.mark.parametrize("keep_all", [False, True])
def test_subscription_seed_files_are_not_broadcast(lake, make_inputs, keep_all):
    files = [cost_file(kind, DAY_1, (1, 20240228)) for kind in ("historical", "silver")]
    with passed_to(AppendTable, "append") as appended_dfs, passed_to(
        spend, "materialize"
    ) as materialized_dfs:
        spend.append_history(
            lake, make_inputs(cost_files=files)["cost_files"], keep_all
        )
    assert not any(
        "Broadcast" in explain_plan(df) for df in appended_dfs + materialized_dfs
    )
    assert multiset(
        lake.silver_spend().read(), "total_cost", "source_kind"
    ) == multiset([(1, "silver")])
