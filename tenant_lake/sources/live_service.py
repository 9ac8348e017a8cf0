"""Call remote APIs from the executors through a caller-supplied fetch function.

``fetch(client, call, arguments)`` returns the response body as text and raises if the call fails.
It handles URLs, authentication, rate limiting and waiting for scans to complete. The calls are:

=============== ==========================================================
``workspaces``  ``top``, ``skip``
``users``       ``next_link``: the link from the previous page, or None
``activities``  ``start``, ``end``, ``activity``, ``continuation_token``
``submit_scan`` ``workspace_ids``, ``detail_level`` (``full`` or ``reduced``)
``scan_result`` ``scan_id``
``licenses``    ``user_id``
``costs``       ``subscription_id``, ``first_day``, ``last_day``, ``next_link``
=============== ==========================================================

Spark retries lost tasks, so a call may be made twice. Responses are materialized before they are
shuffled or used, so all pages of a cursor-paginated request come from one task attempt and all
downstream steps see the same data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenant_lake.operators import paging
from tenant_lake.operators.events import VIEW
from tenant_lake.session import materialize
from tenant_lake.sources.inputs import SCHEMAS
from tenant_lake.sources.schemas import empty_dataframe
from tenant_lake.sources.tasks import Record, flat_map_rows

FetchFn = Callable[[str, str, Record], str]

COST_RESPONSE_SCHEMA = (
    "client string, subscription_id string, page_no int, body string, error_text string"
)


@dataclass(frozen=True)
class LiveService:
    """Distributed API client. ``concurrency`` sets the task count, which caps in-flight requests."""

    fetch: FetchFn
    concurrency: int = 32
    page_size: int = paging.DEFAULT_PAGE_SIZE

    def pages(self, requests_df: DataFrame) -> DataFrame:
        """Fetch pages in parallel for offset pagination and sequentially for cursor pagination."""
        requests_df = materialize(requests_df.select(*paging.CHAIN_KEY))
        schema = SCHEMAS["api_pages"]
        uses_offset = col("endpoint") == "workspaces"
        pages_df = empty_dataframe(requests_df.sparkSession, schema)
        if not (offset_requests_df := requests_df.filter(uses_offset)).isEmpty():
            fetch_pages = partial(self._answer, call=self._at_offset, schema=schema)
            pages_df = pages_df.union(
                paging.fetch_in_batches(offset_requests_df, fetch_pages)
            )
        if not (cursor_requests_df := requests_df.filter(~uses_offset)).isEmpty():
            pages_df = pages_df.union(
                self._answer(cursor_requests_df, self._follow, schema)
            )
        return pages_df

    def scans(self, batches_df: DataFrame) -> DataFrame:
        """Submit all scans before fetching any results, so the scans run concurrently."""
        submitted_df = self._answer(batches_df, self._submit, SCHEMAS["scan_calls"])
        return self._answer(submitted_df, self._collect, SCHEMAS["scan_calls"])

    def licenses(self, users_df: DataFrame) -> DataFrame:
        return self._answer(users_df, self._look_up, SCHEMAS["license_lookups"])

    def costs(self, requests_df: DataFrame) -> DataFrame:
        return self._answer(requests_df, self._pull, COST_RESPONSE_SCHEMA)

    def _answer(
        self,
        requests_df: DataFrame,
        call: Callable[[Record], Iterator[Record]],
        schema: str,
    ) -> DataFrame:
        """Run ``call`` for each request on the executors and materialize the responses.

        Responses are streamed to Spark one at a time, so a long page sequence is never fully
        buffered in memory.
        """
        repartitioned_df = requests_df.repartition(self.concurrency)
        return materialize(flat_map_rows(repartitioned_df, call, schema, batch_rows=1))

    def _try(self, request: Record, call: str, **arguments: Any) -> Record:
        try:
            return {
                "body": self.fetch(request["client"], call, arguments),
                "error_text": None,
            }
        except Exception as error:
            return {"body": None, "error_text": f"{type(error).__name__}: {error}"}

    def _at_offset(self, request: Record) -> Iterator[Record]:
        page_size = self.page_size
        response = self._try(
            request, "workspaces", top=page_size, skip=request["page_no"] * page_size
        )
        yield response | {"page_size": page_size}

    def _follow(self, request: Record) -> Iterator[Record]:
        page: Record = {}
        for page_no in count():
            response = self._page_after(page, request, page_no)
            yield response | {"page_no": page_no, "page_size": self.page_size}
            page = _parse_json_object(response["body"])
            if not paging.has_next_page(request["endpoint"], page, self.page_size):
                return

    def _page_after(
        self, previous_page: Record, request: Record, page_no: int
    ) -> Record:
        if request["endpoint"] == "users":
            next_link = previous_page.get(paging.NEXT_LINK_KEY)
            if page_no and not _is_non_empty_string(next_link):
                return {
                    "body": None,
                    "error_text": f"The link to this page is {next_link!r}.",
                }
            return self._try(request, "users", next_link=next_link)
        return self._try(
            request,
            "activities",
            start=f"{request['request_key']}T00:00:00.000Z",
            end=f"{request['request_key']}T23:59:59.999Z",
            activity=VIEW,
            continuation_token=previous_page.get(paging.TOKEN_KEY),
        )

    def _submit(self, batch: Record) -> Iterator[Record]:
        workspace_ids = batch["workspace_ids"]
        detail_level = batch["detail_level"]
        response = self._try(
            batch, "submit_scan", workspace_ids=workspace_ids, detail_level=detail_level
        )
        yield {"submit_body": response["body"], "error_text": response["error_text"]}

    def _collect(self, call: Record) -> Iterator[Record]:
        scan_id = _parse_json_object(call["submit_body"]).get("id")
        response = self._try(call, "scan_result", scan_id=scan_id) if scan_id else {}
        yield response | {"result_body": response.get("body")}

    def _look_up(self, user: Record) -> Iterator[Record]:
        yield self._try(user, "licenses", user_id=user["user_id"])

    def _pull(self, request: Record) -> Iterator[Record]:
        query_params = {
            name: request[name] for name in ("subscription_id", "first_day", "last_day")
        }
        next_link = None
        for page_no in count():
            response = self._try(request, "costs", **query_params, next_link=next_link)
            yield response | {"page_no": page_no}
            properties = _parse_json_object(response["body"]).get("properties")
            next_link = (
                properties.get("nextLink") if isinstance(properties, dict) else None
            )
            if not _is_non_empty_string(next_link):
                return


def _is_non_empty_string(value: Any) -> bool:
    return isinstance(value, str) and value != ""


def _parse_json_object(body: str | None) -> Record:
    """Parse a response body. Return ``{}`` if it is not a JSON object, which ends pagination."""
    try:
        value = json.loads(body or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}
