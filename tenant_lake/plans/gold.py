"""Load silver into gold, a star schema shared by all tenants, using insert-only merges.

Gold keeps the first-seen rows for each key. It does not reflect renames, revoked permissions or
restated costs; use the ``plans.state`` tables and the latest silver snapshot for those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date

from tenant_lake.operators import costs, normalize
from tenant_lake.operators.joins import join_on, hint_shuffle_join
from tenant_lake.operators.merge import (
    deduplicate_new_rows,
    filter_not_in_table,
    union_by_name,
)
from tenant_lake.plans import run_log
from tenant_lake.plans.outcome import Outcome, each_table
from tenant_lake.session import materialize
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.partitioned import ParquetTable
from tenant_lake.sources.schemas import empty_dataframe

COUNTS_SCHEMA = "client string, table_name string, run_date date, rows_offered long, rows_inserted long"


@dataclass(frozen=True)
class GoldTable:
    """A gold table, its source silver table or collection, and its merge key within a tenant.

    A snapshot source repeats mostly the same rows every day. A journal source delivers each row
    roughly once.
    """

    name: str
    source: str
    key: tuple[str, ...]
    is_artifact: bool = False
    is_journal: bool = False

    @property
    def full_key(self) -> list[str]:
        return [*self.key, "client"]

    def silver(self, lake: Lake) -> ParquetTable:
        return (
            lake.dimensions()[self.source]
            if self.is_artifact
            else lake.silver(self.source)
        )


USERS = GoldTable("dim_users", "users", ("graph_id",))
WORKSPACES = GoldTable("dim_workspaces", "workspaces", ("workspace_id",))
REPORTS = GoldTable("dim_reports", "reports", ("source_id",), is_artifact=True)
DATASETS = GoldTable("dim_datasets", "datasets", ("source_id",), is_artifact=True)
USER_ACCESS = GoldTable("fact_user_access", "user_access", tuple(normalize.GRANT_KEY))
CONTENT = GoldTable(
    "fact_workspace_content", "workspace_content", tuple(normalize.CONTENT_KEY)
)
ACTIVITIES = GoldTable("fact_activities", "activities", ("event_id",), is_journal=True)
SPEND = GoldTable(
    "fact_spend",
    "spend",
    ("subscription_id", "usage_date", *costs.LABEL_COLUMNS),
    is_journal=True,
)

STAR_SCHEMA = [
    ACTIVITIES,
    SPEND,
    USER_ACCESS,
    CONTENT,
    USERS,
    WORKSPACES,
    REPORTS,
    DATASETS,
]
BI_TABLES = [table for table in STAR_SCHEMA if table != SPEND]
COLLECTIONS = [table.source for table in STAR_SCHEMA if table.is_artifact]


@dataclass(frozen=True)
class LoadResult(Outcome):
    """Load outcome. ``counts`` holds source and inserted row counts by tenant, table and run date."""

    counts: DataFrame


def load_gold(
    lake: Lake,
    run_date: date | None = None,
    before: date = date.max,
    tables: Sequence[GoldTable] = tuple(STAR_SCHEMA),
    since: date | None = None,
) -> LoadResult:
    """Merge silver into gold for one run date, or for all dates in ``[since, before)`` in order.

    If a table fails, the error is logged, its existing rows are kept and the other tables still load.
    """
    date_filter = col("run_date") < before
    if since is not None:
        date_filter &= col("run_date") >= since

    def load_table(table: GoldTable) -> tuple[DataFrame, int]:
        silver = table.silver(lake.on(run_date))
        if (
            silver.has_slices()
            or silver.exists()
            and not lake.gold(table.name).exists()
        ):
            return merge_table(
                lake, table, silver.gather(date_filter), run_date is not None
            )
        return empty_dataframe(lake.spark, COUNTS_SCHEMA), 0

    merge_results, failures = each_table(
        lake.spark, {table.name: partial(load_table, table) for table in tables}
    )
    partial_counts = union_by_name(
        [
            empty_dataframe(lake.spark, COUNTS_SCHEMA),
            *(df for df, _ in merge_results.values()),
        ]
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("rows_offered", "rows_inserted"))
    counts = materialize(
        partial_counts.groupBy("client", "table_name", "run_date").agg(*sum_exprs)
    )
    result = LoadResult(
        {name: total for name, (_, total) in merge_results.items()}, failures, counts
    )
    operation = "Merge gold"
    template = "Inserted %s rows of %s into %s"
    tenant_entries = run_log.info(
        counts, operation, template, "rows_inserted", "run_date", "table_name"
    )
    run_log.save(
        lake,
        "load",
        run_date,
        tenant_entries,
        result.entries(lake.spark, operation, "load"),
    )
    return result


def merge_table(
    lake: Lake, table: GoldTable, source_df: DataFrame, single_date: bool = False
) -> tuple[DataFrame, int]:
    """Insert the source rows whose key is neither in gold nor seen on an earlier ``dwh_date``.

    All rows that share a new key on its earliest date are inserted. New rows are identified from
    keys alone, which are pre-aggregated before the shuffle. Gold is appended to, never rewritten.
    Set ``single_date`` to skip a shuffle when all rows are known to have the same date. Returns
    partial counts (``COUNTS_SCHEMA``) for the caller to sum, and the row count reported by the write.
    """
    key_cols = table.full_key
    target = lake.gold(table.name)
    source_keys = materialize(source_df.groupBy(*key_cols, "dwh_date").count())
    if single_date:
        new_keys = materialize(filter_not_in_table(target, source_keys, key_cols))
    else:
        new_keys = materialize(
            deduplicate_new_rows(target, source_keys, key_cols, "dwh_date")
        )
        if target.exists():
            source_df = _filter_to_new_key_dates(new_keys, source_df)
    new_rows = join_on(
        source_df.drop("run_date"),
        hint_shuffle_join(new_keys),
        [*key_cols, "dwh_date"],
        "left_semi",
    )
    rows_written = target.append(new_rows, rebalance=not table.is_journal, key=key_cols)

    group_cols = ("client", lit(table.name), "dwh_date")
    zero = lit(0)
    partial_counts = source_keys.select(*group_cols, "count", zero).union(
        new_keys.select(*group_cols, zero, "count")
    )
    return (
        partial_counts.toDF(
            "client", "table_name", "run_date", "rows_offered", "rows_inserted"
        ),
        rows_written,
    )


def _filter_to_new_key_dates(new_keys: DataFrame, source_df: DataFrame) -> DataFrame:
    """Filter out dates with no new keys, to avoid shuffling rows from dates already loaded."""
    epoch_day = unix_date("dwh_date")
    new_key_days = new_keys.agg(collect_set(epoch_day)).first()[0]
    return source_df.filter(epoch_day.isin(new_key_days) | epoch_day.isNull())
