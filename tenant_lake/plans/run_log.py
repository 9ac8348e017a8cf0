"""Run logging. Jobs build log entries as DataFrames, since the results they report are tabular."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_format,
    explode,
    format_string,
    lit,
    regexp_extract,
    when,
)

from tenant_lake.functions import dates
from tenant_lake.operators.merge import union_by_name
from tenant_lake.sources.inputs import SCHEMAS
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.schemas import empty_dataframe

LOG_LEVELS = ["DEBUG", "INFO", "ERROR"]

# Client value for entries that are not tenant-specific.
SYSTEM_CLIENT = "system"


def info(
    rows: DataFrame, operation: str, template: str, *values: Column | str
) -> DataFrame:
    """Build one INFO entry per row for its ``client``; ``values`` fill the ``%s`` in ``template``."""
    return _entries(rows, "INFO", operation, template, values)


def error(
    rows: DataFrame, operation: str, template: str, *values: Column | str
) -> DataFrame:
    return _entries(rows, "ERROR", operation, template, values)


def debug(
    rows: DataFrame, operation: str, template: str, *values: Column | str
) -> DataFrame:
    return _entries(rows, "DEBUG", operation, template, values)


def system_entries(
    spark: SparkSession, level: str, operation: str, messages: Iterable[str]
) -> DataFrame:
    """Build log entries that are not tenant-specific."""
    message_col = explode(lit(list(messages)).cast("array<string>")).alias("text")
    rows = spark.range(1, numPartitions=1).select(
        lit(SYSTEM_CLIENT).alias("client"), message_col
    )
    return _entries(rows, level, operation, "%s", ("text",))


def totals(
    spark: SparkSession, operation: str, rows_written: Mapping[str, int]
) -> DataFrame:
    """Build one log entry per table with the row count reported by its write."""
    messages = (
        f"Wrote {count} rows in all to {table}" for table, count in rows_written.items()
    )
    return system_entries(spark, "INFO", operation, messages)


def save(lake: Lake, process: str, run_date: date | None, *entries: DataFrame) -> None:
    """Append entries to a process's log, using today's date if the run has no single ``run_date``.

    Writers to the same path share a staging directory, which the first to finish deletes. Processes
    run concurrently, so each one writes directly to its own partition.
    """
    now = current_timestamp()
    rows = union_by_name(entries).select(
        "client",
        date_format(now, "dd-MM-yyyy").alias("log_date"),
        date_format(now, "HH:mm:ss").alias("log_time"),
        "operation",
        "kind",
        "log_text",
    )
    partition_dir = (
        lake.run_logs() / f"run_date={run_date or dates.today()}/process_name={process}"
    )
    rows.hint("rebalance").write.parquet(partition_dir.path, "append")


@contextmanager
def failure_logged(
    lake: Lake, process: str, run_date: date | None, operation: str
) -> Iterator[None]:
    """Log any exception raised in the block, then re-raise it."""
    try:
        yield
    except Exception as exc:
        save(
            lake,
            process,
            run_date,
            system_entries(lake.spark, "ERROR", operation, [f"Failed: {exc}"]),
        )
        raise


def read_log_entries(lake: Lake) -> DataFrame:
    """Read the jobs' log entries using the schema of the ``run_logs`` input table."""
    entries = empty_dataframe(lake.spark, SCHEMAS["run_logs"])
    if lake.run_logs().has_content():
        stored_entries = lake.spark.read.schema(entries.schema).parquet(
            lake.run_logs().path
        )
        entries = entries.unionByName(stored_entries)
    return (
        entries.filter(col("run_date") == lake.run_date) if lake.run_date else entries
    )


def read_write_totals(lake: Lake) -> DataFrame:
    """Parse the ``table_name`` and ``rows_written`` that each process logged for each write."""
    pattern = r"(?s)\AWrote ([0-9]+) rows in all to (.*)\z"
    row_count, table_name = (
        regexp_extract("log_text", pattern, group) for group in (1, 2)
    )
    is_total = (col("client") == SYSTEM_CLIENT) & col("log_text").rlike(pattern)
    parsed_cols = table_name.alias("table_name"), row_count.try_cast("bigint").alias(
        "rows_written"
    )
    return (
        read_log_entries(lake)
        .filter(is_total)
        .select("run_date", "process_name", *parsed_cols)
    )


def load_daily_audit(lake: Lake, run_date: date) -> None:
    """Load all log entries for a run date into the audit table."""
    write_audit_entries(lake.on(run_date), read_log_entries(lake.on(run_date)))


def write_audit_entries(lake: Lake, entries: DataFrame) -> None:
    """Write log entries with a parsed timestamp, overwriting those for the same process and date.

    Some writers swap ``operation`` and ``kind``; those entries are corrected.
    """
    operation = col("operation")
    level = col("kind")
    is_swapped = operation.isin(LOG_LEVELS) & (level.isNull() | ~level.isin(LOG_LEVELS))
    lake.audit_log().replace(
        entries.select(
            "process_name",
            "run_date",
            "client",
            dates.parse_log_timestamp(col("log_date"), col("log_time")).alias(
                "logged_at"
            ),
            when(is_swapped, level).otherwise(operation).alias("operation"),
            when(is_swapped, operation).otherwise(level).alias("kind"),
            "log_text",
        )
    )


def read_audit_entries(lake: Lake) -> DataFrame:
    """Read the audit table, excluding debug entries."""
    return lake.audit_log().read().filter(~col("kind").eqNullSafe("DEBUG"))


def _entries(
    rows: DataFrame,
    level: str,
    operation: str,
    template: str,
    values: tuple[Column | str, ...],
) -> DataFrame:
    format_args = (
        (col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    )
    return rows.select(
        "client",
        lit(operation).alias("operation"),
        lit(level).alias("kind"),
        format_string(template, *format_args).alias("log_text"),
    )
