"""The raw input tables and their declared schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenant_lake.session import configure

# Default run date for the built-in queries.
DEFAULT_RUN_DATE = date(2024, 3, 11)

SCHEMAS = {
    "tenants": "client string, services array<string>",
    "subscription_registry": "entry_name string, entry_value string",
    "lake_files": (
        "file_path string, is_directory boolean, size_bytes bigint, modified_at timestamp"
    ),
    "api_pages": (
        "client string, endpoint string, request_key string, page_no int, page_size int, "
        "body string, error_text string"
    ),
    "scan_calls": (
        "client string, batch_no int, detail_level string, submit_body string, "
        "result_body string, error_text string"
    ),
    "license_lookups": "client string, user_id string, body string, error_text string",
    "workspace_lists": "client string, run_date date, pos int, doc string",
    "workspace_scans": "client string, run_date date, pos int, doc string",
    "activity_events": (
        "event_id string, client string, landed_at timestamp, creation_time timestamp, "
        "activity string, user_id string, workspace_id string, object_id string, "
        "extra_json string"
    ),
    "usage_records": (
        "usage_id bigint, client string, subscription_id string, usage_ts timestamp, "
        "posted_at timestamp, resource_group string, resource_type string, "
        "meter_category string, cost_amount decimal(18,6)"
    ),
    "cost_files": (
        "client string, subscription_id string, file_kind string, run_date date, body string"
    ),
    "bronze_files": "file_path string, redelivered boolean, body string",
    "run_logs": (
        "process_name string, run_date date, client string, log_date string, log_time string, "
        "operation string, kind string, log_text string"
    ),
}


class Inputs:
    """Reads input tables from a folder; ``inputs[name]`` loads ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
