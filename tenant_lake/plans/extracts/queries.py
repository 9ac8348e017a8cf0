"""Run an extract, or one of its steps, against recorded responses. Extracts use a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, map_keys

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let, with_columns_no_pushdown
from tenant_lake.operators import costs, events, manifest, paging
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.merge import union_by_name
from tenant_lake.plans.extracts.listings import fetch_listing, listing_chains
from tenant_lake.session import materialize
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.services import RecordedService


def paged_fetch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Fetch each tenant's workspaces, directory and activities, and return the pagination outcomes.

    Activities are requested for every day that has recorded responses or is missing for a tenant.
    """
    inputs = Inputs(spark, data_dir)
    recorded_chains = (
        inputs["api_pages"]
        .filter(col("endpoint") == "activities")
        .select(*paging.CHAIN_KEY)
    )
    backfill_chains = missing_activity_dates(spark, data_dir, run_date).select(
        "client", lit("activities"), col("activity_date").cast("string")
    )
    activity_chains = materialize(recorded_chains.union(backfill_chains).distinct())
    responses = [
        _fetch_recorded_listing(inputs, "bi", "workspaces"),
        _fetch_recorded_listing(inputs, "directory", "users"),
        paging.assemble_responses(
            RecordedService(inputs).pages(activity_chains), activity_chains
        ),
    ]
    return union_by_name(response.outcomes for response in responses).drop(
        "stray_pages"
    )


def workspace_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each complete workspace listing, with their field counts."""
    return _described(
        _fetch_recorded_listing(Inputs(spark, data_dir), "bi", "workspaces").records
    )


def workspace_pages_in_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`workspace_pages`, but fetch in batches up to each listing's first partial page."""
    inputs = Inputs(spark, data_dir)
    chains = listing_chains(
        manifest.tenants_with_service(inputs["tenants"], "bi"), "workspaces"
    )
    pages = paging.fetch_in_batches(chains, RecordedService(inputs).single_pages)
    return _described(paging.assemble_responses(pages, chains).records)


def activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit records of all activity types for each recorded day with a complete set of pages."""
    pages = Inputs(spark, data_dir)["api_pages"].filter(col("endpoint") == "activities")
    records = paging.assemble_responses(
        pages, pages.select(*paging.CHAIN_KEY).distinct()
    ).records
    return events.from_records(records).drop("endpoint", "doc", "extra_json")


def missing_activity_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dates in the lookback window for which a tenant has no activity file."""
    inputs = Inputs(spark, data_dir)
    ingested_days = manifest.listed_activity_days(inputs["lake_files"])
    return manifest.missing_days(inputs["tenants"], ingested_days, run_date)


def _fetch_recorded_listing(
    inputs: Inputs, service: str, endpoint: str
) -> paging.Responses:
    clients = manifest.tenants_with_service(inputs["tenants"], service)
    return fetch_listing(RecordedService(inputs), clients, endpoint)


def _described(records: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(records, record=V.parse(col("doc"))).select(
        "client",
        "pos",
        V.string(col("record"), "id").alias("workspace_id"),
        array_size(map_keys(V.fields(col("record")))).alias("field_count"),
    )
