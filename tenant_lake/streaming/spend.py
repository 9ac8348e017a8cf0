"""Maintain each subscription's daily and month-to-date spend as charges are posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date

from tenant_lake.functions import dates, money
from tenant_lake.operators.costs import SUBSCRIPTION_KEY
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import UpsertTable
from tenant_lake.streaming.files import Inbox

SUBSCRIPTION_DAY_KEY = [*SUBSCRIPTION_KEY, "usage_date"]


def track_spend(lake: Lake, inbox: Inbox) -> None:
    """Sum charges by usage date in a stateful aggregation and upsert the days each batch changes.

    There is no watermark because charges count no matter how late they arrive. State is one small
    row per subscription and day regardless of charge volume, and RocksDB keeps it off-heap.
    """

    def aggregate_by_day(charges: DataFrame) -> DataFrame:
        return charges.groupBy(
            *SUBSCRIPTION_KEY, to_date("usage_ts").alias("usage_date")
        ).agg(
            money.total("cost_amount").alias("day_cost"),
            F.max("posted_at").alias("last_posted_at"),
        )

    inbox.feed(
        lake,
        "month_to_date_spend",
        "usage_records",
        correct_days,
        aggregate_by_day,
        "update",
    )


def month_to_date_table(lake: Lake) -> UpsertTable:
    return lake.state("month_to_date_spend", SUBSCRIPTION_DAY_KEY)


def correct_days(lake: Lake, changed: DataFrame) -> None:
    """Upsert the changed daily totals and recompute running totals from those days to month end."""
    table = month_to_date_table(lake)
    daily_totals = changed.withColumn("is_changed", lit(True))
    if table.exists():
        start_date = changed.agg(F.min(dates.month_start("usage_date"))).first()[0]
        existing = table.read(
            among=changed.select(*SUBSCRIPTION_KEY).distinct(),
            where=col("usage_date") >= lit(start_date).cast("date"),
        )
        daily_totals = daily_totals.unionByName(
            existing.join(changed, SUBSCRIPTION_DAY_KEY, "left_anti"),
            allowMissingColumns=True,
        )
    month_window = Window.partitionBy(
        *SUBSCRIPTION_KEY, dates.month_start("usage_date")
    )
    running_window = month_window.orderBy("usage_date")
    table.upsert(
        daily_totals.withColumn(
            "month_to_date_cost", F.sum("day_cost").over(running_window)
        )
        .withColumn("is_affected", bool_or("is_changed").over(running_window))
        .filter("is_affected")
        .select(
            *SUBSCRIPTION_DAY_KEY, "day_cost", "month_to_date_cost", "last_posted_at"
        )
    )
