"""Remote services used by the extracts. Each maps a request DataFrame to a response DataFrame.

:class:`RecordedService` joins requests to recorded tables. ``live_service.LiveService`` calls the
APIs from the executors. Extracts behave the same with either, or with any other implementation.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tenant_lake.functions import dates
from tenant_lake.keys import USER_KEY
from tenant_lake.operators import costs
from tenant_lake.operators.joins import join_on, hint_shuffle_join
from tenant_lake.operators.paging import CHAIN_KEY, PAGE_KEY
from tenant_lake.session import materialize
from tenant_lake.sources.inputs import Inputs

SCAN_CALL_KEY = ["client", "batch_no", "detail_level"]


class Service(Protocol):
    """Service interface. Failed calls set ``error_text``; responses may be duplicated or missing."""

    def pages(self, requests: DataFrame) -> DataFrame:
        """Return page_no, page_size, body and error_text per (client, endpoint, request_key)."""

    def scans(self, batches: DataFrame) -> DataFrame:
        """Return submit_body, result_body and error_text per (client, batch_no, detail_level,
        workspace_ids)."""

    def licenses(self, users: DataFrame) -> DataFrame:
        """Return body and error_text per (client, user_id)."""

    def costs(self, requests: DataFrame) -> DataFrame:
        """Return page_no, body and error_text per (client, subscription_id, first_day, last_day)."""


class RecordedService:
    """Replays ``api_pages``, ``scan_calls`` and ``license_lookups``, and sums ``usage_records``."""

    def __init__(self, inputs: Inputs) -> None:
        self.inputs = inputs

    def pages(self, requests: DataFrame) -> DataFrame:
        return self.inputs["api_pages"].join(requests, CHAIN_KEY, "left_semi")

    def single_pages(self, requests: DataFrame) -> DataFrame:
        """Return only the requested page numbers, as a batch of offset-paginated requests would."""
        return materialize(
            self.inputs["api_pages"].join(requests, PAGE_KEY, "left_semi")
        )

    def scans(self, batches: DataFrame) -> DataFrame:
        return self.inputs["scan_calls"].join(batches, SCAN_CALL_KEY, "left_semi")

    def licenses(self, users: DataFrame) -> DataFrame:
        return self.inputs["license_lookups"].join(users, USER_KEY, "left_semi")

    def costs(self, requests: DataFrame) -> DataFrame:
        """Build cost responses, joining on subscription ID only as the service is not tenant-aware.

        Usage is filtered to the requested date range and aggregated before the join.
        """
        start, end = requests.agg(F.min("first_day"), F.max("last_day")).first()
        in_range = dates.in_date_range("usage_ts", start, end) if start else lit(False)
        usage = self.inputs["usage_records"].filter(in_range)
        daily_totals = hint_shuffle_join(costs.daily_totals(usage, ["subscription_id"]))
        in_timeframe = col("usage_date").between(col("first_day"), col("last_day"))
        totals = materialize(
            join_on(daily_totals, requests, ["subscription_id"], "inner", in_timeframe)
        )
        envelopes = costs.to_envelopes(totals, requests)
        return envelopes.withColumn("error_text", lit(None).cast("string"))
