"""Assemble paginated API responses and check them for completeness.

A *chain* is the sequence of pages for one tenant, endpoint and request, starting at page 0. It is
complete at the first valid page with no next page, and incomplete if an earlier page is missing
or invalid.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.ranking import with_prefix_sums
from tenant_lake.session import materialize, stage

CHAIN_KEY = ["client", "endpoint", "request_key"]
PAGE_KEY = [*CHAIN_KEY, "page_no"]

# API response field names and the default page size of the workspaces endpoint.
RECORDS_KEY = "value"
ACTIVITY_RECORDS_KEY = "activityEventEntities"
NEXT_LINK_KEY = "@odata.nextLink"
TOKEN_KEY = "continuationToken"
DEFAULT_PAGE_SIZE = 500

MAX_BATCH_PAGES = 1024

_PAGES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Responses:
    """Assembled responses. ``outcomes`` has one row per chain, as in :func:`audit_chains`.
    ``records`` has each record of the complete chains as JSON (``doc``) with its position (``pos``).
    """

    outcomes: DataFrame
    records: DataFrame

    @property
    def complete(self) -> DataFrame:
        return self.outcomes.filter(col("status") == "complete")


def assemble_responses(pages: DataFrame, chains: DataFrame) -> Responses:
    """Assemble the responses for the requested ``chains``, reading ``pages`` only once.

    Work is partitioned by page rather than by chain, so long chains do not cause task skew.
    """
    parsed = materialize(
        _parse_pages(pages.filter(col("page_no") >= 0).dropDuplicates(PAGE_KEY))
    )
    page_offsets = materialize(_with_page_offsets(parsed.drop("records")))
    outcomes = materialize(_compute_chain_outcomes(page_offsets, chains))
    in_complete_chain = (col("status") == "complete") & (
        col("page_no") <= col("stop_page")
    )
    valid_pages = join_on(
        page_offsets, outcomes, CHAIN_KEY, "left_semi", in_complete_chain
    )
    records = (
        parsed.join(valid_pages.select(*PAGE_KEY, "records_before"), PAGE_KEY)
        .select(
            *CHAIN_KEY, "records_before", posexplode("records").alias("index", "doc")
        )
        .select(*CHAIN_KEY, (col("records_before") + col("index")).alias("pos"), "doc")
    )
    return Responses(outcomes, records)


def fetch_in_batches(
    chains: DataFrame,
    fetch_pages: Callable[[DataFrame], DataFrame],
    max_batch_size: int = MAX_BATCH_PAGES,
) -> DataFrame:
    """Fetch offset-paginated chains in batches of pages.

    ``fetch_pages`` maps requests (``PAGE_KEY``) to stored pages. A chain stays active only if every
    page in the current batch has a next page. The batch size doubles up to ``max_batch_size``, so
    long chains need few batches and over-fetched pages never outnumber the required ones.
    """
    active_chains = chains.select(*CHAIN_KEY).distinct()
    batches = []
    start_page = 0
    batch_size = 1
    while not batches or not active_chains.isEmpty():
        page_numbers = explode(
            sequence(lit(start_page), lit(start_page + batch_size - 1))
        )
        batches.append(fetch_pages(active_chains.withColumn("page_no", page_numbers)))
        pages_with_next = (
            _parse_pages(batches[-1])
            .filter(col("ending").isNull())
            .select(*PAGE_KEY)
            .distinct()
        )
        page_counts = pages_with_next.groupBy(*CHAIN_KEY).count()
        active_chains = stage(
            page_counts.filter(col("count") == batch_size).select(*CHAIN_KEY)
        )
        start_page = start_page + batch_size
        batch_size = min(2 * batch_size, max_batch_size)
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def audit_chains(pages: DataFrame) -> DataFrame:
    """Return each stored chain's status, stop page, record count and number of trailing pages."""
    page_metadata = materialize(
        _parse_pages(pages.filter(col("page_no") >= 0)).drop("records").distinct()
    )
    return _compute_chain_outcomes(
        _with_page_offsets(page_metadata), pages.select(*CHAIN_KEY)
    )


def has_next_page(endpoint: str, page: Mapping, page_size: int) -> bool:
    """Return whether a decoded page has a next page, for clients that must know before storing it.

    :func:`_parse_pages` applies the same rule to stored pages.
    """
    records = page.get(RECORDS_KEY)
    token = page.get(TOKEN_KEY)
    return {
        "activities": isinstance(token, str) and token != "",
        "users": NEXT_LINK_KEY in page,
        "workspaces": isinstance(records, list) and len(records) == page_size,
    }.get(endpoint, False)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse page bodies. ``ending`` is the chain's terminal status, or null if a page follows."""
    body = col("body")
    page = col("page")
    endpoint = col("endpoint")
    is_activities = endpoint == "activities"

    def read_records_field(extract: Callable[[str], Column]) -> Column:
        return when(is_activities, extract(ACTIVITY_RECORDS_KEY)).otherwise(
            extract(RECORDS_KEY)
        )

    count = read_records_field(lambda key: V.length(page, key))
    records = read_records_field(
        lambda key: V.elements_as_json(body, V.elements(page, key), key)
    )
    has_next = (
        when(is_activities, V.identifier(page, TOKEN_KEY).isNotNull())
        .when(endpoint == "users", V.get(page, NEXT_LINK_KEY).isNotNull())
        .when(
            endpoint == "workspaces",
            count == coalesce("page_size", lit(DEFAULT_PAGE_SIZE)),
        )
        .otherwise(False)
    )
    terminal_status = (
        when(col("error_text").isNotNull(), "error")
        .when(~V.is_object(page), "bad_body")
        .when(~has_next, "complete")
    )
    return with_columns_no_pushdown(pages, page=V.parse(body)).select(
        *PAGE_KEY,
        terminal_status.alias("ending"),
        count.alias("record_count"),
        records.alias("records"),
    )


def _with_page_offsets(pages: DataFrame) -> DataFrame:
    """Add the number of pages and records that precede each page in its chain."""
    block = floor(col("page_no") / _PAGES_PER_BLOCK)
    increments = {"pages_before": lit(1), "records_before": col("record_count")}
    return with_prefix_sums(pages, CHAIN_KEY, block, ["page_no"], **increments)


def _compute_chain_outcomes(steps: DataFrame, chains: DataFrame) -> DataFrame:
    """Summarize each chain up to its first terminal or missing page, whichever comes first."""
    page_no = col("page_no")
    status = col("ending")
    count = col("record_count")
    is_contiguous = col("pages_before") == page_no
    records_read = col("records_before") + when(status == "complete", count).otherwise(
        0
    )
    terminal_page = when(
        is_contiguous & status.isNotNull(),
        struct(page_no, status, records_read.alias("read")),
    )
    pages_read = coalesce(col("end.page_no") + 1, "pages_to_gap")
    return (
        steps.unionByName(chains.select(*CHAIN_KEY), allowMissingColumns=True)
        .groupBy(*CHAIN_KEY)
        .agg(
            F.min(terminal_page).alias("end"),
            count_if(is_contiguous).alias("pages_to_gap"),
            F.sum(when(is_contiguous, count).otherwise(0)).alias("records_to_gap"),
            F.count(page_no).alias("pages"),
        )
        .select(
            *CHAIN_KEY,
            coalesce("end.ending", lit("missing_page")).alias("status"),
            coalesce("end.page_no", "pages_to_gap").cast("int").alias("stop_page"),
            coalesce("end.read", "records_to_gap").alias("records_read"),
            (col("pages") - pages_read).alias("stray_pages"),
        )
    )
