"""Transform bronze data into flat silver Parquet tables partitioned by run date and tenant.

Scans produce ``users``, ``user_access``, ``workspace_content`` and one dimension per collection.
Workspace lists produce ``workspaces``, audit records ``activities``, and cost files ``spend``. Only
the partitions covered by a table's bronze input are overwritten. Total row counts are collected
during each write, and a single aggregation breaks them down by tenant and run date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StringType, StructField

from tenant_lake.operators import costs, events, normalize, trees, widen
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.normalize import with_load_date
from tenant_lake.operators.snapshots import SNAPSHOT_KEY
from tenant_lake.plans import run_log
from tenant_lake.plans.extracts.subscriptions import landed_cost_files
from tenant_lake.plans.validation import require_none
from tenant_lake.session import materialize, run_concurrently, stage
from tenant_lake.sources.inputs import Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.partitioned import JsonLinesTable, ParquetTable
from tenant_lake.sources.schemas import empty_dataframe

FIXED_TABLES = [
    "workspaces",
    "activities",
    "spend",
    "users",
    "user_access",
    "workspace_content",
]

_LABELS_SCHEMA = "client string, run_date date, table_kind string, table_name string"


@dataclass(frozen=True)
class BronzeInput:
    """Bronze rows and the (tenant, run date) partitions they cover, including empty ones."""

    rows: DataFrame
    scope: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> BronzeInput:
        return cls(rows, rows.select(*SNAPSHOT_KEY).distinct())

    @classmethod
    def of_deliveries(cls, deliveries: DataFrame) -> BronzeInput:
        """Build an input from audit records, using their landing date as the run date."""
        return cls.of(deliveries.withColumn("run_date", to_date("landed_at")))


@dataclass(frozen=True)
class WriteResult:
    """The tenant, run date and table of each written row, plus the row count per table."""

    labels: DataFrame
    totals: dict[str, int]

    @classmethod
    def together(cls, results: Sequence[WriteResult]) -> WriteResult:
        totals = {
            table: count for result in results for table, count in result.totals.items()
        }
        return cls(union_by_name(result.labels for result in results), totals)


def build_bi_inputs(inputs: Inputs) -> dict[str, BronzeInput]:
    """Return the workspace lists, scans and audit records as inputs for :func:`build_silver`."""
    return {
        "lists": BronzeInput.of(inputs["workspace_lists"]),
        "scans": BronzeInput.of(inputs["workspace_scans"]),
        "deliveries": BronzeInput.of_deliveries(inputs["activity_events"]),
    }


def transform_day(
    lake: Lake,
    run_date: date,
    clients: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build silver from one run date's bronze data, optionally limited to ``clients``."""
    client_filter = lit(True) if clients is None else col("client").isin(list(clients))
    return transform_slices(
        lake.on(run_date), lambda rows: rows.filter(client_filter), strict
    )


def transform_slices(
    lake: Lake, filter_fn: Callable[[DataFrame], DataFrame], strict: bool = False
) -> DataFrame:
    """Build silver from bronze data, filtered on ``client`` and ``run_date`` by ``filter_fn``."""

    def build_input(
        table: JsonLinesTable, rows: DataFrame | None = None
    ) -> BronzeInput:
        rows = table.read() if rows is None else rows
        return BronzeInput(
            filter_fn(rows), filter_fn(table.slices().select(*SNAPSHOT_KEY).distinct())
        )

    audit_table = lake.bronze_activities()
    deliveries = events.from_bronze(audit_table.read()).drop(
        "activity_date", "pos", "doc"
    )
    return build_silver(
        lake,
        lists=build_input(lake.bronze("workspaces")),
        scans=build_input(lake.bronze("workspace_content")),
        deliveries=build_input(audit_table, deliveries),
        cost_files=build_input(lake.bronze_costs(), landed_cost_files(lake)),
        strict=strict,
    )


def build_silver(
    lake: Lake,
    *,
    lists: BronzeInput | None = None,
    scans: BronzeInput | None = None,
    deliveries: BronzeInput | None = None,
    cost_files: BronzeInput | None = None,
    collections: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the silver tables for the given inputs and return row counts by tenant and run date.

    ``collections`` limits the dimensions. In ``strict`` mode a rejected scan item fails the job.
    """
    steps = [
        (write_activities, deliveries),
        (partial(write_scan_tables, collections=collections, strict=strict), scans),
        (write_workspaces, lists),
        (write_spend, cost_files),
    ]
    writes = [
        partial(step, lake, bronze_input)
        for step, bronze_input in steps
        if bronze_input
    ]
    operation = "Write silver"
    with run_log.failure_logged(lake, "transform", lake.run_date, operation):
        result = WriteResult.together(run_concurrently(lake.spark, writes))
        counts = materialize(_count_rows([result.labels]))
    log_entries = run_log.info(
        counts,
        operation,
        "Wrote %s rows of %s to %s",
        "row_count",
        "run_date",
        "table_name",
    )
    totals = run_log.totals(lake.spark, operation, result.totals)
    run_log.save(lake, "transform", lake.run_date, log_entries, totals)
    return counts


def count_stored_rows(lake: Lake) -> DataFrame:
    """Count the rows stored in each silver table, by tenant and run date."""
    labels = [empty_dataframe(lake.spark, _LABELS_SCHEMA)]
    if fixed := [
        table for table in map(lake.silver, FIXED_TABLES) if table.has_slices()
    ]:
        labels.append(
            _label_rows(ParquetTable.read_together(fixed), "fixed", col("table_folder"))
        )
    if dimensions := [
        table for table in lake.dimensions().stored() if table.has_slices()
    ]:
        rows = ParquetTable.read_together(
            dimensions, StructField("collection_name", StringType())
        )
        labels.append(_label_rows(rows, "dimension", col("collection_name")))
    return stage(_count_rows(labels))


def write_scan_tables(
    lake: Lake,
    scans: BronzeInput,
    collections: Sequence[str] | None = None,
    strict: bool = False,
) -> WriteResult:
    """Parse the scans once and write every table derived from them."""
    nodes = stage(normalize.flatten(scans.rows))
    rejects = normalize.rejected_scan_items(nodes)
    if strict:
        require_none(rejects.drop("raw_text"), "rejected scan items")

    def write_table(name: str, rows: DataFrame) -> WriteResult:
        return _write(lake, name, materialize(with_load_date(rows)), scans.scope)

    content = with_load_date(normalize.workspace_content(nodes))
    *results, _ = run_concurrently(
        lake.spark,
        [
            partial(write_dimensions, lake, nodes, scans.scope, collections),
            partial(write_table, "users", normalize.user_profiles(nodes)),
            partial(write_table, "user_access", normalize.user_access(nodes)),
            partial(_write, lake, "workspace_content", content, scans.scope),
            partial(lake.quarantine("scans").replace, rejects, scans.scope),
        ],
    )
    return WriteResult.together(results)


def write_dimensions(
    lake: Lake,
    nodes: DataFrame,
    scope: DataFrame,
    collections: Sequence[str] | None = None,
) -> WriteResult:
    """Write each collection's distinct attribute sets to its own wide dimension table.

    A single shuffle groups the rows of all tables by output partition. The staged data is sorted
    by collection, so each table's write reads only its own Parquet pages.
    """
    distinct_sets = with_load_date(
        normalize.artifact_attributes(nodes, collections).distinct()
    )
    partition_key = ["collection_name", *SNAPSHOT_KEY]
    staged = stage(
        distinct_sets.hint("rebalance", *partition_key).sortWithinPartitions(
            *partition_key
        )
    )
    counts = lake.dimensions().replace(
        widen.widen_collections(staged), scope, rebalance=False
    )
    totals = {f"dimensions/{collection}": count for collection, count in counts.items()}
    return WriteResult(_label_rows(staged, "dimension", col("collection_name")), totals)


def write_member_records(lake: Lake, scans: BronzeInput) -> DataFrame:
    """Write ``users_full``, with one column for every field found on any member.

    Returns the records that were written, with their ``fields`` as a map.
    """
    nodes = trees.flatten_scans(scans.rows, artifacts=False, entries=True)
    records = materialize(with_load_date(normalize.distinct_member_records(nodes)))
    lake.silver("users_full").replace(widen.widen_records(records), scans.scope)
    return records


def write_workspaces(lake: Lake, lists: BronzeInput) -> WriteResult:
    """Write workspace records with one typed column per key, and quarantine invalid records."""
    parsed = materialize(normalize.parse_records(lists.rows))
    wide_records = widen.widen_records(normalize.workspace_records(parsed))
    rejects = normalize.rejected_records(parsed)
    return _write_with_rejects(lake, "workspaces", wide_records, rejects, lists.scope)


def write_activities(lake: Lake, deliveries: BronzeInput) -> WriteResult:
    return _write(lake, "activities", with_load_date(deliveries.rows), deliveries.scope)


def write_spend(lake: Lake, files: BronzeInput) -> WriteResult:
    rows = materialize(costs.read_files(files.rows))
    valid = with_load_date(costs.valid_rows(rows))
    rejects = costs.rejected_rows(rows)
    return _write_with_rejects(lake, "spend", valid, rejects, files.scope)


def _write(lake: Lake, name: str, rows: DataFrame, scope: DataFrame) -> WriteResult:
    row_count = lake.silver(name).replace(rows, scope)
    return WriteResult(_label_rows(rows, "fixed", lit(name)), {name: row_count})


def _write_with_rejects(
    lake: Lake, name: str, rows: DataFrame, rejects: DataFrame, scope: DataFrame
) -> WriteResult:
    quarantine = partial(lake.quarantine(name).replace, rejects, scope)
    result, _ = run_concurrently(
        lake.spark, [partial(_write, lake, name, rows, scope), quarantine]
    )
    return result


def _label_rows(rows: DataFrame, kind: str, name: Column) -> DataFrame:
    return rows.select(
        *SNAPSHOT_KEY, lit(kind).alias("table_kind"), name.alias("table_name")
    )


def _count_rows(labels: Sequence[DataFrame]) -> DataFrame:
    rows = union_by_name(labels)
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("row_count"))
