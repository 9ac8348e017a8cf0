"""Incrementally maintain token totals by source, language and tokenizer version.

Inserts produce positive deltas, deletes negative deltas, and updates both, so a batch's cost scales
with its changes and the corpus is never recounted. Deltas are partially aggregated within each task
before the shuffle.

A null source or language forms its own group. A null or empty text counts as a document with zero
tokens, texts are never truncated, and rows are not deduplicated. Other columns are ignored. An
empty batch is committed as a no-op.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from tenant_lake.llm.bpe.tokenizer import BpeTokenizer
from tenant_lake.sources.location import Location

GROUP_KEY = ["source", "lang", "tokenizer_version"]
METRIC_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in GROUP_KEY),
        *(f"{metric} bigint" for metric in METRIC_COLUMNS),
    ]
)


def count_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add the ``tokenizer_version``, ``n_tokens`` and ``n_bytes`` columns used to build deltas.

    Existing columns with those names are overwritten.
    """
    return docs.withColumns(
        {
            "tokenizer_version": lit(tokenizer.version),
            "n_tokens": size(tokenizer.encode("text")).cast("bigint"),
            "n_bytes": zeroifnull(octet_length("text")).cast("bigint"),
        }
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of new documents. Null counts are treated as zero."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts, source, language or tokenizer have changed."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


class TokenRollup:
    """Token totals persisted at ``path``. Concurrent writers are not supported.

    Each batch writes the new totals to its own snapshot folder, then publishes them by creating a
    commit file that records the batch id and folder. A job that fails before the commit has no
    effect and replayed batches are skipped, so every batch is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._commits = Location(spark, path) / "commits"
        self._versions = Location(spark, path) / "totals"

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed. Usable directly with ``foreachBatch``.

        Batches may arrive in any order. A group is dropped when all its totals return to zero.
        """
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        sums = (F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
        totals = (
            self.totals()
            .union(deltas.select(*GROUP_KEY, *METRIC_COLUMNS))
            .groupBy(*GROUP_KEY)
            .agg(*sums)
        )
        snapshot_id = uuid.uuid4().hex
        has_nonzero_metric = exists(array(*METRIC_COLUMNS), lambda metric: metric != 0)
        totals.filter(has_nonzero_metric).write.parquet(
            (self._versions / snapshot_id).path
        )
        self._commits.add_file(
            f"{len(committed_ids):012}-{quote(str(batch_id), safe='')}", snapshot_id
        )
        return True

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._commits.names()]

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per group as of the latest commit."""
        commits = self._commits.names()
        if not commits:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        snapshot_folder = self._versions / (self._commits / commits[-1]).read_text()
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(snapshot_folder.path)


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.withColumn("n_docs", lit(1))
    return counts.select(
        *(col(key).cast("string") for key in GROUP_KEY),
        *(
            (zeroifnull(metric).cast("bigint") * sign).alias(metric)
            for metric in METRIC_COLUMNS
        ),
    )
