"""Two views of subscription costs: as first reported, and as last restated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, try_sum, unix_date

from tenant_lake.operators import costs
from tenant_lake.operators.costs import FILE_KEY, SPEND_KEY, SUBSCRIPTION_KEY
from tenant_lake.operators.joins import join_on, hint_shuffle_join
from tenant_lake.operators.merge import (
    deduplicate_new_rows,
    insert_new,
    filter_not_in_table,
)
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.plans.extracts.subscriptions import landed_cost_files
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import UpsertTable

SUBSCRIPTION_DAY_KEY = [*SUBSCRIPTION_KEY, "usage_date"]
FILE_DAY_KEY = [*FILE_KEY, "usage_date"]
SOURCE_FILE_KEY = [*SUBSCRIPTION_KEY, "source_kind", "source_run_date"]


def update_spend_day(
    lake: Lake, run_date: date, keep_all: bool = False, fill_gaps: bool = False
) -> None:
    """Append the cost files that landed on ``run_date`` to the spend history."""
    append_history(lake, landed_cost_files(lake.on(run_date)), keep_all, fill_gaps)


def restate_day(lake: Lake, run_date: date) -> None:
    """Restate the usage dates covered by the cost files that landed on ``run_date``."""
    apply_restatements(lake, landed_cost_files(lake.on(run_date)))


def append_history(
    lake: Lake, files: DataFrame, keep_all: bool = False, fill_gaps: bool = False
) -> None:
    """Append each subscription's seed file, if present in ``files``, and then its daily files.

    A row is skipped if an earlier file had the same usage date and labels, so a restated cost never
    replaces a stored one; ``keep_all`` appends every row instead. Each subscription is seeded once,
    but with ``fill_gaps`` a later seed backfills missing rows. Reruns are idempotent.
    """
    if keep_all and fill_gaps:
        raise ValueError(
            "A history that keeps every row cannot tell which rows would fill a gap."
        )
    history = lake.silver_spend()
    seed_ledger = lake.ledger("seeded_subscriptions")
    rows = materialize(costs.read_files(files))
    valid = costs.valid_rows(rows)
    seeds = select_seed_files(rows)
    initial_seeds = materialize(
        filter_not_in_table(seed_ledger, seeds, SUBSCRIPTION_KEY)
    )
    if not fill_gaps:
        seeds = initial_seeds
    daily_rows = valid.filter(col("file_kind") == "daily").withColumn(
        "turn", unix_date("run_date")
    )
    seed_rows = join_on(
        valid.filter(col("file_kind") != "daily"),
        hint_shuffle_join(seeds),
        FILE_KEY,
        "left_semi",
    )
    seed_rows = seed_rows.withColumn("turn", lit(-(2**31)))
    incoming = seed_rows.unionByName(daily_rows).select(
        *SPEND_KEY,
        "total_cost",
        col("file_kind").alias("source_kind"),
        col("run_date").alias("source_run_date"),
        "turn",
    )

    def write_history() -> None:
        if keep_all:
            insert_new(history, incoming.drop("turn"), SOURCE_FILE_KEY)
        else:
            candidates = materialize(incoming)
            keys = candidates.select(*SPEND_KEY, "turn")
            new_keys = deduplicate_new_rows(history, keys, SPEND_KEY, "turn")
            new_rows = join_on(
                candidates, hint_shuffle_join(new_keys), keys.columns, "left_semi"
            )
            history.append(new_rows.drop("turn"), key=SPEND_KEY)
        # Update the ledger last, so the seeds are retried if the run fails before this point.
        seed_ledger.append(initial_seeds.select(*FILE_KEY), rebalance=False)

    def write_rejects() -> None:
        insert_new(lake.rejects("cost_files"), costs.rejected_rows(rows), FILE_KEY)

    run_concurrently(lake.spark, [write_history, write_rejects])


def select_seed_files(rows: DataFrame) -> DataFrame:
    """Select each subscription's latest readable seed, preferring saved history to backfills."""
    candidates = costs.readable_files(rows).filter(
        col("file_kind").isin("silver", "historical")
    )
    return first_row_per_group(
        candidates, SUBSCRIPTION_KEY, [col("file_kind") != "silver", desc("run_date")]
    )


def apply_restatements(lake: Lake, files: DataFrame) -> None:
    """Replace all costs for each subscription and usage date from the latest file covering it.

    Files may arrive out of order or more than once. A ledger of each file's usage dates determines
    which is latest. The ledger is written last, so an interrupted run can safely be retried.
    """
    table = _restated_table(lake)
    ledger = lake.ledger("cost_file_days")
    totals = materialize(
        costs.valid_rows(costs.read_files(files))
        .groupBy(*FILE_DAY_KEY, *costs.LABEL_COLUMNS)
        .agg(try_sum("total_cost").alias("total_cost"))
    )
    file_days = totals.select(*FILE_DAY_KEY).distinct()
    candidates = file_days.withColumn("is_new", lit(True))
    if ledger.exists():
        days = file_days.select(*SUBSCRIPTION_DAY_KEY)
        stored = join_on(
            ledger.read(), hint_shuffle_join(days), SUBSCRIPTION_DAY_KEY, "left_semi"
        )
        candidates = candidates.unionByName(stored.withColumn("is_new", lit(False)))
    latest_first: list[Column | str] = [desc("run_date"), "file_kind", "is_new"]
    updates = first_row_per_group(
        candidates, SUBSCRIPTION_DAY_KEY, latest_first
    ).filter("is_new")
    table.upsert(
        join_on(totals, hint_shuffle_join(updates), FILE_DAY_KEY, "left_semi").select(
            *SPEND_KEY, "total_cost", col("run_date").alias("source_run_date")
        )
    )
    insert_new(ledger, file_days, FILE_DAY_KEY)


def restated_spend(lake: Lake) -> DataFrame:
    """Return the latest restated spend, with the number of files covering each usage date."""
    file_days = lake.ledger("cost_file_days").read()
    file_counts = file_days.groupBy(*SUBSCRIPTION_DAY_KEY).agg(
        count("*").alias("file_count")
    )
    return join_on(_restated_table(lake).read(), file_counts, SUBSCRIPTION_DAY_KEY)


def _restated_table(lake: Lake) -> UpsertTable:
    return lake.state("restated_spend", SUBSCRIPTION_DAY_KEY)
