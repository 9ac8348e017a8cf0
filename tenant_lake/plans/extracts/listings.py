"""Fetch paginated listings from a service, once per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenant_lake.operators import paging
from tenant_lake.operators.manifest import tenants_with_service
from tenant_lake.plans import run_log
from tenant_lake.sources.services import Service


def listing_chains(clients: DataFrame, endpoint: str) -> DataFrame:
    return clients.withColumns({"endpoint": lit(endpoint), "request_key": lit("all")})


def fetch_listing(
    service: Service, clients: DataFrame, endpoint: str
) -> paging.Responses:
    """Fetch all pages of an endpoint for each tenant."""
    chains = listing_chains(clients, endpoint)
    return paging.assemble_responses(service.pages(chains), chains)


def list_workspaces(service: Service, tenants: DataFrame) -> paging.Responses:
    return fetch_listing(service, tenants_with_service(tenants, "bi"), "workspaces")


def broken_chain_log_entries(responses: paging.Responses, operation: str) -> DataFrame:
    """Build an error log entry for each incomplete pagination chain."""
    incomplete_chains = responses.outcomes.filter(col("status") != "complete")
    template = "Request %s stopped at page %s: %s"
    return run_log.error(
        incomplete_chains, operation, template, "request_key", "stop_page", "status"
    )
