"""Stream JSON files from a landing zone and process them with a micro-batch handler.

Each batch contains all available data. Smaller batches could process a later duplicate of an event
before the original, making the result depend on the batch size.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, greatest, trim, when

from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.functions.variants import READER_OPTIONS
from tenant_lake.operators.merge import insert_new
from tenant_lake.session import materialize, run_concurrently
from tenant_lake.sources.inputs import SCHEMAS
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.loads import AppendTable
from tenant_lake.sources.schemas import empty_dataframe

# Columns that must be non-null in each streamed table.
REQUIRED_COLUMNS = {
    "activity_events": ["client", "event_id", "landed_at", "creation_time"],
    "workspace_scans": ["client", "run_date", "pos"],
    "usage_records": ["client", "subscription_id", "usage_ts"],
}

LINES_PER_FILE = 100_000

# Called with the lake and a batch, plus the ``BatchId`` when ``numbered`` is set.
BatchHandler = Callable[..., None]


@dataclass(frozen=True)
class BatchId:
    """A micro-batch id that is stable across retries but changes if the stream is reset."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number}"


@dataclass(frozen=True)
class Inbox:
    """A directory that receives JSON Lines files for one input table."""

    folder: str

    def deliver(self, rows: DataFrame) -> None:
        """Write rows to the landing zone with microsecond-precision timestamps.

        Gzip shrinks the files about tenfold but is not splittable, so rows per file are capped.
        """
        writer = rows.write.options(
            compression="gzip", maxRecordsPerFile=LINES_PER_FILE
        )
        writer.json(
            self.folder, "append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )

    def feed(
        self,
        lake: Lake,
        job: str,
        table_name: str,
        handle: BatchHandler,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        output_mode: str = "append",
        numbered: bool = False,
    ) -> None:
        """Apply ``transform`` to the available rows and pass each batch to ``handle``.

        Lines that do not match the schema or lack a required column are quarantined. That runs as
        a separate streaming query, because ``transform`` may aggregate.
        """
        schema = f"{SCHEMAS[table_name]}, _corrupt_record string"
        lines = lake.spark.readStream.text(self.folder).select(
            "_metadata.file_name", "value"
        )
        lines = with_columns_no_pushdown(
            lines, row=from_json("value", schema, READER_OPTIONS)
        )
        lines = lines.filter(trim("value") != "")
        row = col("row")
        is_missing_key = greatest(
            *(row[name].isNull() for name in REQUIRED_COLUMNS[table_name])
        )
        reason = when(row["_corrupt_record"].isNotNull(), "bad_line").when(
            is_missing_key, "no_key"
        )
        valid_rows = (
            lines.filter(reason.isNull()).select("row.*").drop("_corrupt_record")
        )
        rejects = lines.select("file_name", reason, "value").toDF(
            "place", "reason", "raw_text"
        )
        quarantine = partial(set_aside, job)
        run_concurrently(
            lake.spark,
            [
                partial(
                    drain,
                    lake,
                    job,
                    transform(valid_rows),
                    handle,
                    output_mode,
                    numbered,
                ),
                partial(drain, lake, f"{job}_rejects", rejects.dropna(), quarantine),
            ],
        )


def rejected_lines_table(lake: Lake, job: str) -> AppendTable:
    """Return a job's quarantine table, with each line's source location, reason and raw text."""
    return lake.rejects(f"{job}_lines")


def set_aside(job: str, lake: Lake, rejects: DataFrame) -> None:
    if not rejects.isEmpty():
        insert_new(rejected_lines_table(lake, job), rejects, ["place", "raw_text"])


def drain(
    lake: Lake,
    job: str,
    stream: DataFrame,
    handle: BatchHandler,
    output_mode: str = "append",
    numbered: bool = False,
) -> None:
    """Process all available data with ``handle`` and wait for the query to terminate."""

    def handle_batch(batch: DataFrame, batch_number: int) -> None:
        # A batch belongs to the stream's own session, which may have adaptive execution disabled.
        # The union moves it to the lake's session, where skewed joins are split.
        rows = empty_dataframe(lake.spark, batch.schema).union(materialize(batch))
        if numbered:
            stream_id = json.loads((lake.progress(job) / "metadata").read_text())["id"]
            handle(lake, rows, BatchId(stream_id, batch_number))
        else:
            handle(lake, rows)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.progress(job).path)
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
        .start()
    )
    query.awaitTermination()
