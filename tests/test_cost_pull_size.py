"""Daily totals scale with usage volume, so they must not be collected to the driver."""

from __future__ import annotations

from decimal import Decimal

from tenant_lake.sources import services
from tests.builders import DAY_1, DAY_2, at, table
from tests.plans import passed_to, explain_plan

PULL_SCHEMA = "client string, subscription_id string, first_day date, last_day date"


def test_cost_pull_does_not_broadcast_totals(spark, make_inputs):
    timestamp = at("2024-03-01 10:00")
    inputs = make_inputs(
        usage_records=[
            (1, "acme", "s1", timestamp, timestamp, "rg", "vm", "m", Decimal(2))
        ]
    )
    pulls = table(spark, PULL_SCHEMA, [("acme", "s1", DAY_1, DAY_2)])
    with passed_to(services, "materialize") as materialized_dfs:
        [response] = services.RecordedService(inputs).costs(pulls).collect()
    assert "Broadcast" not in explain_plan(materialized_dfs[0])
    assert '20240301,"rg","vm","m"]' in response.body
