"""Data lake health reports: failed runs, late data, schema drift and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    to_date,
    transform_values,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let, with_columns_no_pushdown
from tenant_lake.operators import costs, events, normalize, trees
from tenant_lake.operators.costs import SUBSCRIPTION_KEY
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.snapshots import SNAPSHOT_KEY
from tenant_lake.session import materialize


def failure_streaks(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed runs per tenant and process, with their recovery dates."""
    process_key = ["client", "process_name"]
    is_error = (col("kind") == "ERROR") | (col("operation") == "ERROR")
    runs = logs.groupBy(*process_key, "run_date").agg(
        count_if(is_error).alias("errors")
    )
    run_window = Window.partitionBy(*process_key).orderBy("run_date")
    streak_id = count_if(col("errors") == 0).over(run_window)
    return (
        join_on(runs, tenants, ["client"], "left_semi")
        .withColumns(
            {"streak": streak_id, "next_run": lead("run_date").over(run_window)}
        )
        .filter(col("errors") > 0)
        .groupBy(*process_key, "streak")
        .agg(
            F.min("run_date").alias("first_failed"),
            F.max("run_date").alias("last_failed"),
            count("*").alias("failed_runs"),
            F.sum("errors").alias("error_entries"),
            max_by("next_run", "run_date").alias("recovered_on"),
        )
        .drop("streak")
    )


def delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Summarize delivery lag and duplicates per tenant and day, including gaps with no events."""
    first_delivery_lag = datediff(
        F.min("landed_at"), min_by("creation_time", "landed_at")
    )
    day, lag = col("activity_date"), col("lag")
    count_exprs = {
        "event_count": count("*"),
        "extra_copies": F.sum(col("copies") - 1),
        "late_events": count_if(lag > 1),
        "beyond_lookback": count_if(lag >= dates.LOOKBACK_DAYS),
    }
    daily_stats = (
        deliveries.groupBy(*events.EVENT_KEY)
        .agg(
            to_date(min_by("creation_time", "landed_at")).alias("activity_date"),
            first_delivery_lag.alias("lag"),
            count("*").alias("copies"),
        )
        .groupBy("client", "activity_date")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(lag).alias("max_lag"),
        )
    )
    next_day = lead(day).over(Window.partitionBy("client").orderBy(day))
    has_events = col("gap") == 0
    return (
        daily_stats.withColumn("until", coalesce(date_sub(next_day, 1), day))
        .select("*", posexplode(sequence(day, "until")).alias("gap", "day"))
        .select(
            "client",
            col("day").alias("activity_date"),
            *(
                when(has_events, col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ),
            when(has_events, col("max_lag")).alias("max_lag_days"),
        )
    )


def scan_coverage(lists: DataFrame, scans: DataFrame) -> DataFrame:
    """Reconcile scanned workspaces against listed workspaces per tenant and run date.

    If a scan omits a workspace, downstream jobs treat its content as deleted.
    """
    workspace_id = let(V.parse(col("doc")), lambda record: V.identifier(record, "id"))
    docs = union_by_name(
        [
            lists.withColumn("is_scan", lit(False)),
            scans.withColumn("is_scan", lit(True)),
        ]
    )
    is_listed = col("is_listed")
    is_scanned = col("is_scanned")
    return (
        with_columns_no_pushdown(docs, workspace_id=workspace_id)
        .groupBy("workspace_id", *SNAPSHOT_KEY)
        .agg(
            bool_or(~col("is_scan")).alias("is_listed"),
            F.max("is_scan").alias("is_scanned"),
        )
        .filter(col("workspace_id").isNotNull())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_if(is_listed).alias("listed"),
            count_if(is_scanned).alias("scanned"),
            count_if(~is_scanned).alias("not_scanned"),
            count_if(~is_listed).alias("not_listed"),
        )
    )


def cost_gaps(files: DataFrame, run_date: date) -> DataFrame:
    """Find the date ranges before ``run_date`` for which a subscription has no usable cost file.

    A daily extract requests only the previous day, so missed days need a manual backfill. A day
    is covered if it is in a readable file's requested range, or any file has a valid row for it.
    Days before the subscription's earliest requested date are ignored.
    """
    cost_rows = materialize(costs.read_files(files))
    day = col("day")
    file_kind = col("file_kind")
    requested_dates = when(file_kind == "daily", array(date_sub("run_date", 1))).when(
        file_kind == "historical",
        sequence(date_sub("run_date", costs.HISTORY_DAYS - 1), "run_date"),
    )
    lower_bounds = files.groupBy(*SUBSCRIPTION_KEY).agg(
        date_sub(F.min(get(requested_dates, 0)), 1).alias("eve")
    )
    coverage_dates = union_by_name(
        [
            lower_bounds.withColumn("day", explode(array("eve", lit(run_date)))),
            costs.readable_files(cost_rows).select(
                *SUBSCRIPTION_KEY, explode(requested_dates).alias("day")
            ),
            costs.valid_rows(cost_rows).select(
                *SUBSCRIPTION_KEY, col("usage_date").alias("day")
            ),
        ]
    )
    date_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy(day)
    return (
        coverage_dates.filter(day <= run_date)
        .groupBy(*SUBSCRIPTION_KEY, day)
        .agg(F.max("eve").alias("eve"))
        .withColumns(
            {
                "next_day": lead(day).over(date_window),
                "eve": F.max("eve").over(date_window),
            }
        )
        .filter(day >= col("eve"))
        .select(
            *SUBSCRIPTION_KEY,
            date_add(day, 1).alias("first_missing"),
            date_sub("next_day", 1).alias("last_missing"),
            (datediff("next_day", day) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def schema_drift(scans: DataFrame) -> DataFrame:
    """Profile the artifact fields and JSON types observed on each run date, across all tenants."""
    field_key = ["collection_name", "field_name"]
    json_type = col("json_type")
    field_types = transform_values(
        V.fields(col("body")), lambda _, value: V.json_type(value)
    )
    first_seen = F.min("run_date").over(Window.partitionBy(*field_key, "json_type"))
    non_null_type_count = count_if(json_type != "null").over(
        Window.partitionBy(*field_key, "run_date")
    )
    return (
        trees.artifacts(trees.flatten_scans(scans))
        .select(
            *SNAPSHOT_KEY,
            "collection_name",
            explode(field_types).alias("field_name", "json_type"),
        )
        .groupBy("run_date", *field_key, "json_type")
        .agg(
            count("*").alias("artifact_count"),
            count_distinct("client").alias("client_count"),
        )
        .withColumns({"first_seen": first_seen, "is_mixed": non_null_type_count > 1})
    )


def star_integrity(
    lists: DataFrame, scans: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count the fact rows whose user, workspace or report is missing from its dimension."""
    nodes = materialize(
        trees.valid_nodes(trees.flatten_scans(scans, entries=True)).select(
            "client",
            "collection_name",
            *normalize.CONTENT_KEY,
            trees.text_field("id").alias("source_id"),
            trees.slim_entries().alias("entries"),
        )
    )
    entries = nodes.select("*", inline("entries"))

    def build_dimension(name: str, df: DataFrame, key: Column) -> DataFrame:
        return df.select("client", lit(name).alias("dimension"), key.alias("id"))

    def build_check(name: str, foreign_key: str) -> Column:
        """Build a foreign key check. ``name`` must have the form ``<fact>_<dimension>``."""
        return struct(
            lit(name).alias("check_name"),
            lit(name.split("_")[1]).alias("dimension"),
            col(foreign_key).alias("id"),
        )

    def explode_checks(df: DataFrame, *checks: Column) -> DataFrame:
        return df.select("client", inline(array(*checks)))

    listed_id = let(V.parse(col("doc")), lambda record: V.string(record, "id"))
    dimension_keys = union_by_name(
        [
            build_dimension(
                "user", entries.filter(trees.is_workspace()), col("user_id")
            ),
            build_dimension("workspace", lists, listed_id),
            build_dimension(
                "report", nodes.filter("collection_name = 'reports'"), col("source_id")
            ),
        ]
    ).distinct()
    grants = entries.select("client", *normalize.GRANT_KEY).distinct()
    content = trees.artifacts(nodes).select("client", *normalize.CONTENT_KEY).distinct()
    facts = union_by_name(
        [
            explode_checks(
                events.get_view_events(deliveries),
                build_check("view_user", "user_id"),
                build_check("view_workspace", "workspace_id"),
                build_check("view_report", "object_id"),
            ),
            explode_checks(grants, build_check("grant_user", "user_id")),
            explode_checks(content, build_check("content_workspace", "workspace_id")),
        ]
    )
    is_null = col("id").isNull()
    is_orphan = ~is_null & col("is_known").isNull()
    return (
        facts.groupBy(*facts.columns)
        .count()
        .join(
            dimension_keys.withColumn("is_known", lit(True)),
            dimension_keys.columns,
            "left",
        )
        .groupBy("client", "check_name")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_keys"),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
