"""Run a batch job on a directory of input tables in a scratch lake, and return what it wrote.

Incremental jobs run as they would in production: first a backfill, then the latest run date, which
is merged into the backfilled table.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    inline,
    is_variant_null,
    lit,
    map_values,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from tenant_lake.functions import variants as V
from tenant_lake.operators import normalize, widen
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.normalize import with_load_date
from tenant_lake.operators.snapshots import SNAPSHOT_KEY, split_latest_run
from tenant_lake.plans import (
    directory_and_sources,
    gold,
    run_log,
    silver,
    silver_current,
    spend,
    state,
)
from tenant_lake.plans.silver import BronzeInput
from tenant_lake.session import materialize, run_concurrently, stage
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.schemas import empty_dataframe, source_column
from tenant_lake.sources.services import RecordedService

ATTRIBUTE_ROWS_SCHEMA = (
    "client string, run_date date, collection_name string, object_id string, "
    "attribute_name string, attribute_value string"
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for every tenant and run date, and count each table's stored rows."""
    lake = Lake.scratch(spark)
    silver.build_silver(lake, **silver.build_bi_inputs(Inputs(spark, data_dir)))
    return silver.count_stored_rows(lake)


def silver_write_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return each write's logged row count alongside the stored row count."""
    lake = Lake.scratch(spark)
    table_name = col("table_name")
    silver.build_silver(lake, **silver.build_bi_inputs(Inputs(spark, data_dir)))
    table_path = concat(
        when(col("table_kind") == "fixed", "").otherwise("dimensions/"), table_name
    )
    stored_counts = (
        silver.count_stored_rows(lake)
        .groupBy(table_path.alias("table_name"))
        .sum("row_count")
    )
    joined = run_log.read_write_totals(lake).join(
        stored_counts.toDF("table_name", "count"), "table_name", "full"
    )
    return joined.select(
        table_name, "rows_written", zeroifnull("count").alias("rows_stored")
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, load it into the star schema, and return source and inserted row counts."""
    lake = Lake.scratch(spark)
    return _load_backlog_then_latest(
        lake, _build_star_silver(lake, Inputs(spark, data_dir))
    )


def silver_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tenant's current-state tables from its latest scan, and count their rows by type."""
    lake = Lake.scratch(spark)
    silver_current.refresh_current(lake, Inputs(spark, data_dir)["workspace_scans"])

    def label_rows(rows: DataFrame, table_name: Column, label: Column) -> DataFrame:
        label_cols = table_name.alias("table_name"), label.alias("type_label")
        return rows.select("client", *label_cols, "run_date")

    labels = {
        "users": lit("workspace"),
        "user_access": col("type_label"),
        "workspace_content": col("type_label"),
    }
    collection = col("collection_name")
    stored_rows = union_by_name(
        [
            label_rows(lake.silver_current(name).read(), lit(name), label)
            for name, label in labels.items()
        ]
        + [
            label_rows(table.read(), collection, collection)
            for table in lake.current_dimensions().stored()
        ]
    )
    return stored_rows.groupBy(*stored_rows.columns).agg(count("*").alias("row_count"))


def workspace_users_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct member record with all its fields, and return the common fields."""
    scans = BronzeInput.of(Inputs(spark, data_dir)["workspace_scans"])
    records = silver.write_member_records(Lake.scratch(spark), scans)
    field_aliases = {
        "graphId": "graph_id",
        "emailAddress": "email_address",
        "displayName": "display_name",
        "principalType": "principal_type",
        "groupUserAccessRight": "group_right",
    }
    non_null_values = F.filter(
        map_values("fields"), lambda value: ~is_variant_null(value)
    )
    return records.select(
        *SNAPSHOT_KEY,
        *(
            V.string(col("fields")[key]).alias(name)
            for key, name in field_aliases.items()
        ),
        array_size(non_null_values).alias("field_count"),
    )


def artifact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide table per collection, then read and unpivot them to one row per attribute."""
    scans = BronzeInput.of(Inputs(spark, data_dir)["workspace_scans"])
    lake = Lake.scratch(spark)
    silver.write_dimensions(
        lake, normalize.flatten(scans.rows, entries=False), scans.scope
    )
    rows = empty_dataframe(spark, ATTRIBUTE_ROWS_SCHEMA)
    for wide_df in _read_dimension_tables(lake):
        pairs = inline(widen.source_values(wide_df))
        rows = rows.union(
            wide_df.select(*SNAPSHOT_KEY, "collection_name", "object_id", pairs)
        )
    return rows.filter(col("attribute_value").isNotNull())


def workspace_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write workspace records to one typed table, and profile its columns by tenant and date."""
    lake = Lake.scratch(spark)
    silver.write_workspaces(
        lake, BronzeInput.of(Inputs(spark, data_dir)["workspace_lists"])
    )
    return widen.column_profiles(
        lake.silver("workspaces").read(), normalize.LOAD_METADATA_COLUMNS
    )


def gold_users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, which keeps each user's first-seen profiles."""
    lake = Lake.scratch(spark)
    for scans in split_latest_run(Inputs(spark, data_dir)["workspace_scans"]):
        profiles = normalize.user_profiles(normalize.flatten(scans, artifacts=False))
        gold.merge_table(lake, gold.USERS, materialize(with_load_date(profiles)))
    return lake.gold(gold.USERS.name).read()


def gold_access_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the access fact table, which holds every grant with the run date it was first seen."""
    lake = Lake.scratch(spark)
    for scans in split_latest_run(Inputs(spark, data_dir)["workspace_scans"]):
        grants = normalize.user_access(normalize.flatten(scans))
        gold.merge_table(lake, gold.USER_ACCESS, materialize(with_load_date(grants)))
    return lake.gold(gold.USER_ACCESS.name).read()


def workspace_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of every workspace ever listed, flagging those no longer present."""
    lake = Lake.scratch(spark)
    for listings in split_latest_run(Inputs(spark, data_dir)["workspace_lists"]):
        state.upsert_workspaces(lake, listings)
    return state.workspace_state_table(lake).read()


def artifact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every artifact, tracking renames, moves and deletions."""
    lake = Lake.scratch(spark)
    for scans in split_latest_run(Inputs(spark, data_dir)["workspace_scans"]):
        state.update_artifact_history(lake, scans)
    return state.artifact_history_table(lake).read().drop("attributes")


def spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's costs as first reported, with each row's source file."""
    files = Inputs(spark, data_dir)["cost_files"]
    lake = Lake.scratch(spark)
    for batch in split_latest_run(files, only=col("file_kind") == "daily"):
        spend.append_history(lake, batch)
    return lake.silver_spend().read()


def spend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's initial spend history, before any daily files are loaded."""
    files = Inputs(spark, data_dir)["cost_files"]
    lake = Lake.scratch(spark)
    spend.append_history(lake, files.filter(col("file_kind") != "daily"))
    return lake.silver_spend().read()


def spend_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend history with all daily file rows appended, including restated days."""
    lake = Lake.scratch(spark)
    spend.append_history(lake, Inputs(spark, data_dir)["cost_files"], keep_all=True)
    return lake.silver_spend().read()


def spend_restated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's costs from the latest file that covers each day."""
    lake = Lake.scratch(spark)
    for files in split_latest_run(Inputs(spark, data_dir)["cost_files"]):
        spend.apply_restatements(lake, files)
    return spend.restated_spend(lake)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run logs to the audit table, and return its non-debug entries."""
    lake = Lake.scratch(spark)
    run_log.write_audit_entries(lake, Inputs(spark, data_dir)["run_logs"])
    return run_log.read_audit_entries(lake)


def _build_star_silver(lake: Lake, inputs: Inputs) -> DataFrame:
    bronze_inputs = silver.build_bi_inputs(inputs) | {
        "cost_files": BronzeInput.of(inputs["cost_files"])
    }
    return silver.build_silver(lake, **bronze_inputs, collections=gold.COLLECTIONS)


def _load_backlog_then_latest(lake: Lake, run_dates: DataFrame) -> DataFrame:
    """Load silver before the latest date in ``run_dates``, then that date, and return the counts."""
    latest_date = run_dates.agg(F.max("run_date")).first()[0] or date.max
    results = [
        gold.load_gold(lake, before=latest_date),
        gold.load_gold(lake, latest_date),
    ]
    for result in results:
        result.raise_on_failure()
    return union_by_name(result.counts for result in results)


def _append_failed_days(rows: DataFrame, failed_days: DataFrame) -> DataFrame:
    return union_by_name([rows, failed_days.withColumn("table_name", lit("failed"))])


def _read_dimension_tables(lake: Lake) -> list[DataFrame]:
    return run_concurrently(
        lake.spark, [table.gather for table in lake.dimensions().stored()]
    )


def _read_silver_rows(lake: Lake) -> DataFrame:
    """Read every silver row with its table name, serializing its identifying values as ``content``."""
    content_cols_by_table = {
        "workspaces": ["workspace_id", "workspace_name"],
        "activities": ["event_id"],
        "users": ["graph_id", "email_address", "display_name"],
        "user_access": normalize.GRANT_KEY,
        "workspace_content": normalize.CONTENT_KEY,
    }
    fixed_tables = run_concurrently(
        lake.spark, [lake.silver(name).gather for name in content_cols_by_table]
    )
    tables = [
        (rows, "fixed", lit(name), array(*columns))
        for rows, (name, columns) in zip(fixed_tables, content_cols_by_table.items())
    ]
    for wide_df in _read_dimension_tables(lake):
        non_null_pairs = F.filter(
            widen.source_values(wide_df), lambda pair: pair["value"].isNotNull()
        )
        tables.append(
            (wide_df, "dimension", col("collection_name"), sort_array(non_null_pairs))
        )
    output_cols = [*SNAPSHOT_KEY, "table_kind", "table_name", "content"]
    return union_by_name(
        rows.select(*SNAPSHOT_KEY, lit(kind), name, to_json(content)).toDF(*output_cols)
        for rows, kind, name, content in tables
    )
