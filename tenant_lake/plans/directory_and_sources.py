"""Load directory users, user licenses and data sources from bronze through silver to gold."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, to_json

from tenant_lake.functions import variants as V
from tenant_lake.operators import normalize, widen
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.operators.snapshots import SNAPSHOT_KEY
from tenant_lake.plans import run_log
from tenant_lake.plans.gold import GoldTable, LoadResult, load_gold
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.lake import Lake

DIRECTORY_USERS = GoldTable("dim_directory_users", "directory_users", ("user_id",))
USER_LICENSES = GoldTable("fact_user_licenses", "user_licenses", ("user_id", "sku_id"))
DATASOURCES = GoldTable("dim_datasources", "datasources", ("datasource_id",))


def load_directory_and_sources(lake: Lake, run_date: date) -> LoadResult:
    """Write the run date's three silver tables, one column per field, and merge them into gold."""
    daily_lake = lake.on(run_date)

    def write_silver(table: GoldTable, dataset: str, flatten: Callable) -> DataFrame:
        bronze = daily_lake.bronze(dataset)
        rows = materialize(
            normalize.with_load_date(flatten(normalize.parse_records(bronze.read())))
        )
        daily_lake.silver(table.source).replace(
            widen.widen_records(rows), bronze.slices()
        )
        counts = rows.groupBy("client").count()
        return run_log.info(
            counts, "Write silver", f"Wrote %s rows to {table.source}", "count"
        )

    steps = [
        (DIRECTORY_USERS, "users", directory_users),
        (USER_LICENSES, "licensing", user_licenses),
        (DATASOURCES, "datasources", datasources),
    ]
    with run_log.failure_logged(
        lake, "directory_and_sources", run_date, "Write silver"
    ):
        log_entries = run_concurrently(
            lake.spark, [partial(write_silver, *step) for step in steps]
        )
    run_log.save(lake, "directory_and_sources", run_date, *log_entries)
    return load_gold(lake, run_date, tables=[table for table, _, _ in steps])


def directory_users(records: DataFrame) -> DataFrame:
    """Deduplicate directory users, keeping the last record per user in each snapshot."""
    users = _with_string_fields(
        records, user_id="id", display_name="displayName", org_unit="department"
    )
    deduplicated = first_row_per_group(
        users.dropna(subset="user_id"), [*SNAPSHOT_KEY, "user_id"], [desc("pos")]
    )
    return deduplicated.drop("pos")


def user_licenses(records: DataFrame) -> DataFrame:
    """Return each user's distinct licenses, keeping the lowest part number among duplicates."""
    license_col = explode(V.elements(_field("licenses"), "value")).alias("license")
    assignments = records.select(
        *SNAPSHOT_KEY, V.string(_field("userId")).alias("user_id"), license_col
    )
    assignments = assignments.withColumn("fields", V.fields(col("license")))
    licenses = _with_string_fields(
        assignments, sku_id="skuId", sku_part_number="skuPartNumber"
    )
    order_by = [asc_nulls_last("sku_part_number"), to_json("license")]
    key_cols = [*SNAPSHOT_KEY, "user_id", "sku_id"]
    return first_row_per_group(
        licenses.dropna(subset=key_cols), key_cols, order_by
    ).drop("license")


def datasources(records: DataFrame) -> DataFrame:
    """Deduplicate data sources, keeping the first occurrence in each tenant's scan."""
    sources = _with_string_fields(
        records, datasource_id="datasourceId", datasource_type="datasourceType"
    )
    sources = sources.withColumn(
        "server", V.string(_field("connectionDetails"), "server")
    )
    valid_sources = sources.filter(col("datasource_id") != "")
    return first_row_per_group(
        valid_sources, [*SNAPSHOT_KEY, "datasource_id"], ["pos"]
    ).drop("pos")


def _field(key: str) -> Column:
    return col("fields")[key]


def _with_string_fields(records: DataFrame, **field_keys: str) -> DataFrame:
    """Extract the fields' JSON string values as columns, regardless of their inferred column types."""
    return records.drop("doc").withColumns(
        {name: V.string(_field(key)) for name, key in field_keys.items()}
    )
