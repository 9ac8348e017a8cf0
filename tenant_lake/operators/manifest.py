"""Build a manifest of the lake from its file names and determine what still needs fetching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    regexp_extract,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.operators.joins import containment_join

# Datasets whose files are named OWNER_DATASET_ddMMyyyy.
DATED_DATASETS = [
    "workspaces",
    "workspace_content",
    "datasources",
    "activities",
    "users",
    "licensing",
    "costs",
]

# Substrings that identify a subscription in a registry entry name and a cost history file in a
# path, respectively.
SUBSCRIPTION_WORD = "sub"
HISTORY_WORD = "historical"

_DATED_FILE_PATTERN = rf"\A([^/]+)_({'|'.join(DATED_DATASETS)})_([0-9]{{8}})\z"
_HISTORY_FILE_PATTERN = r"\A([^/]+)_historical_costs\z"
_LOG_PATH_PATTERN = r"\Alogging/([0-9]{8})/([^/]+)\.json\z"


def tenants_with_service(tenants: DataFrame, service: str) -> DataFrame:
    """Return the codes of tenants that have extracts enabled for ``service``."""
    return tenants.filter(array_contains("services", service)).select("client")


def parse_path(path: Column) -> Column:
    """Parse a path into a struct of ``dataset``, ``file_owner`` and ``file_date``."""

    def build_entry(dataset: Column, owner: Column, file_date: Column) -> Column:
        return struct(
            dataset.alias("dataset"),
            owner.cast("string").alias("file_owner"),
            file_date.cast("date").alias("file_date"),
        )

    def extract(pattern: str, group: int) -> Column:
        return regexp_extract(path, pattern, group)

    dataset_date = dates.parse_date(
        extract(_DATED_FILE_PATTERN, 3), dates.FILE_DATE_PATTERN
    )
    log_date = dates.parse_date(extract(_LOG_PATH_PATTERN, 1), dates.FILE_DATE_PATTERN)
    null = lit(None)
    return (
        when(
            dataset_date.isNotNull(),
            build_entry(
                extract(_DATED_FILE_PATTERN, 2),
                extract(_DATED_FILE_PATTERN, 1),
                dataset_date,
            ),
        )
        .when(
            log_date.isNotNull(),
            build_entry(lit("logging"), extract(_LOG_PATH_PATTERN, 2), log_date),
        )
        .when(
            path.rlike(_HISTORY_FILE_PATTERN),
            build_entry(
                lit("historical_costs"), extract(_HISTORY_FILE_PATTERN, 1), null
            ),
        )
        .otherwise(build_entry(lit("unknown"), null, null))
    )


def build_file_catalogue(listing: DataFrame) -> DataFrame:
    """Return the files in a listing with the dataset, owner and date parsed from each path."""
    return listing.filter(~col("is_directory")).select(
        "file_path",
        inline(array(parse_path(col("file_path")))),
        "size_bytes",
        "modified_at",
    )


def listed_activity_days(listing: DataFrame) -> DataFrame:
    """Return the tenant and date of each activity file, including files with no events."""
    pattern = r"(?s)\A(.*)_activities_([0-9]{8})\z"
    activity_date = dates.parse_date(
        regexp_extract("file_path", pattern, 2), dates.FILE_DATE_PATTERN
    )
    files = listing.filter(
        ~col("is_directory") & col("file_path").contains("_activities_")
    )
    return files.select(
        regexp_extract("file_path", pattern, 1).alias("client"),
        activity_date.alias("activity_date"),
        "modified_at",
    )


def lookback_days(tenants: DataFrame, run_date: date) -> DataFrame:
    """Return one row per BI tenant and day in the audit service's retention window."""
    days = sequence(lit(dates.first_day(run_date)), lit(run_date))
    return tenants_with_service(tenants, "bi").withColumn(
        "activity_date", explode(days)
    )


def missing_days(
    tenants: DataFrame, landed_days: DataFrame, run_date: date
) -> DataFrame:
    """Return each tenant's days in the lookback window that are missing from ``landed_days``."""
    return lookback_days(tenants, run_date).join(
        landed_days, ["client", "activity_date"], "left_anti"
    )


def is_complete_day() -> Column:
    """Check whether a day's file was written after that day ended."""
    return to_date("modified_at") > col("activity_date")


def refetch_plan(tenants: DataFrame, listing: DataFrame, run_date: date) -> DataFrame:
    """Return each tenant's missing or partially landed days, ranked newest first."""
    reason = when(col("modified_at").isNull(), "missing").when(
        ~is_complete_day(), "partial"
    )
    newest_first = Window.partitionBy("client").orderBy(desc("activity_date"))
    return (
        lookback_days(tenants, run_date)
        .join(listed_activity_days(listing), ["client", "activity_date"], "left")
        .select("client", "activity_date", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .withColumn("fetch_order", row_number().over(newest_first))
    )


def match_subscriptions(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Match registry subscription entries to the cost tenants whose code is in the entry name.

    One code can be a substring of another, so entries that match multiple tenants are flagged
    ``is_ambiguous``.
    """
    entries = registry.filter(col("entry_name").contains(SUBSCRIPTION_WORD))
    matches = containment_join(
        entries, "entry_name", tenants_with_service(tenants, "cost"), "client"
    )
    return matches.select(
        "client",
        "entry_name",
        col("entry_value").alias("subscription_id"),
        (count("*").over(Window.partitionBy("entry_name")) > 1).alias("is_ambiguous"),
    )


def with_pull_mode(subscriptions: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``pull_mode``: ``daily`` if a history file path contains the ID, else ``historical``.

    The mode is null for subscriptions without an ID. ``subscriptions`` is read three times.
    """
    has_id = col("subscription_id") != ""
    ids = subscriptions.filter(has_id).select("subscription_id").distinct()
    history_files = listing.filter(
        ~col("is_directory") & col("file_path").contains(HISTORY_WORD)
    )
    backfilled = (
        containment_join(
            history_files.select("file_path"), "file_path", ids, "subscription_id"
        )
        .select("subscription_id", lit("daily").alias("pull_mode"))
        .distinct()
    )
    mode = when(has_id, coalesce("pull_mode", lit("historical")))
    joined = subscriptions.join(backfilled, "subscription_id", "left")
    return joined.select(*subscriptions.columns, mode.alias("pull_mode"))
