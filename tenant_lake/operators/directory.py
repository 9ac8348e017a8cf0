"""Read each tenant's directory accounts from response pages or landed records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.operators import paging
from tenant_lake.operators.ranking import first_row_per_group


@dataclass(frozen=True)
class Directory:
    """User accounts by tenant. ``clients`` lists the tenants whose directory was read in full. An
    account missing from ``users`` is known not to exist only for those tenants.
    """

    clients: DataFrame
    users: DataFrame


def read_directory(pages: DataFrame) -> Directory:
    """Read the directories of tenants whose recorded pages are complete."""
    pages = pages.filter((col("endpoint") == "users") & (col("request_key") == "all"))
    responses = paging.assemble_responses(
        pages, pages.select(*paging.CHAIN_KEY).distinct()
    )
    return build_directory(responses.complete, responses.records)


def build_directory(clients: DataFrame, records: DataFrame) -> Directory:
    """Build the directory for ``clients``, keeping the last record per tenant and user ID."""
    user = col("user")
    accounts = with_columns_no_pushdown(records, user=V.parse(col("doc"))).select(
        "client",
        "pos",
        V.string(user, "id").alias("user_id"),
        V.string(user, "department").alias("department"),
        V.string(user, "userType").alias("user_type"),
        V.is_false(user, "accountEnabled").alias("is_disabled"),
    )
    accounts_with_id = accounts.filter(col("user_id").isNotNull())
    users = first_row_per_group(
        accounts_with_id, ["user_id", "client"], [desc("pos")]
    ).drop("pos")
    return Directory(clients.select("client"), users)
