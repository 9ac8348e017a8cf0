"""Train the model by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

The weights are stored as a sparse table containing only the rows updated during training. Tasks
read and write the table directly; the driver holds only its file names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tenant_lake.llm.arrays import binary_array, unpack_binary, run_offsets
from tenant_lake.llm.lm.maxent import zero_weights
from tenant_lake.llm.lm.symbols import tokenize
from tenant_lake.llm.runtime import CHUNK_BYTES, materialize_to_storage
from tenant_lake.llm.texts import Texts
from tenant_lake.sources.listing import Folder

# Controls the number of parallel training tasks per step. Past MAX_SHARDS, shards grow instead.
TOKENS_PER_SHARD = 4_000_000
MIN_SHARDS = 4
MAX_SHARDS = 4096

ROWS_PER_BLOCK = 512

_BLOCK_SCHEMA = "block int, shard int, rows binary"
_FLOAT16_MAX = np.finfo(np.float16).max


@dataclass(frozen=True)
class StoredWeights:
    """An ``n_rows`` by ``width`` matrix in ``files`` of a shared folder. Missing rows are zero."""

    n_rows: int
    width: int
    folder: Folder | None = None
    files: tuple[str, ...] = ()

    def kept_in(self, table: DataFrame) -> StoredWeights:
        paths = [unquote(uri).rpartition("/") for uri in table.inputFiles()]
        folder = Folder.at(table.sparkSession, paths[0][0])
        return replace(self, folder=folder, files=tuple(name for *_, name in paths))

    @property
    def row_type(self) -> np.dtype:
        """The structured dtype of a stored row.

        ``scale`` is the square root of the row's sum of squared gradients. ``evidence`` is the same
        quantity for the current step's gradients only.
        """
        value_fields = [
            ("scale", "<f2"),
            ("evidence", "<f2"),
            ("weights", "<f2", self.width),
        ]
        return np.dtype([("row", "<i4"), *value_fields])

    def load(self) -> tuple[np.ndarray, np.ndarray]:
        """Load a task-local copy of the weights and each row's sum of squared gradients."""
        weights = zero_weights(self.n_rows, self.width)
        grad_sq = np.zeros(self.n_rows, np.float32)
        for name in self.files:
            with self.folder.open(name) as file:
                blocks = pq.ParquetFile(file).read(["rows"], use_threads=False)
            rows, _ = unpack_binary(blocks["rows"], self.row_type)
            weights[rows["row"]] = rows["weights"]
            grad_sq[rows["row"]] = np.square(rows["scale"], dtype=np.float32)
        return weights, grad_sq


@lru_cache(maxsize=1)
def shared_weights(stored: StoredWeights) -> np.ndarray:
    """Load the weights from within a task, caching them per worker."""
    return stored.load()[0]


def train(
    docs: DataFrame, tree: Broadcast, start: StoredWeights, n_tokens: int, steps: int
) -> StoredWeights:
    """Train for one epoch split into ``steps`` steps. ``tree`` holds the ``Leaves`` and ``MaxEnt``.

    In each step, every shard trains a local copy of the weights on its texts, and the updated rows
    are averaged. A hash of each document determines its step, shard and order within the shard, so
    the result is independent of the partitioning of ``docs`` and of task retries.
    """
    n_shards = min(
        max(math.ceil(n_tokens / steps / TOKENS_PER_SHARD), MIN_SHARDS), MAX_SHARDS
    )
    doc_hash = xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns))
    shard = pmod(shiftright("draw", 32), lit(n_shards)).cast("int")
    hashed_docs = docs.select("text", doc_hash.alias("draw"))
    weights = start
    weights_df = None
    for step in range(steps if n_tokens else 0):
        texts = hashed_docs.filter(pmod("draw", lit(steps)) == step).withColumn(
            "shard", shard
        )
        sorted_texts = texts.repartitionById(n_shards, "shard").sortWithinPartitions(
            "draw"
        )
        updates = sorted_texts.mapInArrow(
            partial(_train_shard, tree, weights), _BLOCK_SCHEMA
        )
        block_versions = updates if weights_df is None else updates.union(weights_df)
        by_block = block_versions.repartition("block").sortWithinPartitions(
            "block", "shard"
        )
        weights_df = materialize_to_storage(
            by_block.mapInArrow(
                partial(_average_shard_weights, weights.row_type), _BLOCK_SCHEMA
            )
        )
        weights = weights.kept_in(weights_df)
    return weights


def _train_shard(
    tree: Broadcast, start: StoredWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard's texts and yield the updated weight rows, packed into blocks."""
    (leaves, base_model), (weights, prev_grad_sq) = tree.value, start.load()
    model = replace(base_model, weights=weights)
    grad_sq = prev_grad_sq.copy()
    shard = 0
    for chunk in _deterministic_chunks(batches):
        tokens = tokenize(Texts.of(chunk["text"]))
        shard = chunk["shard"][0].as_py()
        hashes = tokens.hashes()
        model.learn(leaves.of(hashes), tokens.offsets, grad_sq, hashes)
    updated_row_ids = np.flatnonzero(grad_sq > prev_grad_sq)
    for row_ids in np.array_split(updated_row_ids, len(updated_row_ids) // 2**15 + 1):
        rows = np.empty(len(row_ids), start.row_type)
        rows["row"], rows["weights"] = row_ids, weights[row_ids]
        rows["scale"] = np.sqrt(grad_sq[row_ids]).clip(max=_FLOAT16_MAX)
        rows["evidence"] = np.sqrt(grad_sq[row_ids] - prev_grad_sq[row_ids]).clip(
            max=_FLOAT16_MAX
        )
        yield _pack_blocks(rows, shard)


def _deterministic_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup texts into chunks by byte size, independent of Spark's batch boundaries."""
    pending, pending_bytes = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(
            np.diff(Texts.of(batch["text"]).offsets).tolist(), 1
        ):
            pending_bytes += length + 1
            if pending_bytes >= CHUNK_BYTES:
                yield pa.Table.from_batches([*pending, batch[start:end]])
                pending, pending_bytes, start = [], 0, end
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _average_shard_weights(
    row_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average each row across shards, weighted by each shard's ``evidence`` for that row.

    The previous version has zero evidence, so it is retained only if no shard updated the row.
    """
    records = (
        record for batch in batches for record in zip(batch["block"], batch["rows"])
    )
    for block, versions in groupby(records, lambda record: record[0].as_py()):
        total_evidence, grad_sq = np.zeros((2, ROWS_PER_BLOCK), np.float32)
        weighted_sums = np.zeros(
            (ROWS_PER_BLOCK, *row_type["weights"].shape), np.float32
        )
        for _, packed in versions:
            rows = np.frombuffer(packed.as_buffer(), row_type)
            idx = rows["row"] % ROWS_PER_BLOCK
            evidence = rows["evidence"].astype(np.float32) + 1e-6
            total_evidence[idx] += evidence
            grad_sq[idx] += evidence * np.square(rows["scale"], dtype=np.float32)
            weighted_sums[idx] += evidence[:, None] * rows["weights"]
        idx = np.flatnonzero(total_evidence)
        means = np.zeros(len(idx), row_type)
        means["row"] = block * ROWS_PER_BLOCK + idx
        means["scale"] = np.sqrt(grad_sq[idx] / total_evidence[idx])
        means["weights"] = weighted_sums[idx] / total_evidence[idx, None]
        yield _pack_blocks(means, -1)


def _pack_blocks(rows: np.ndarray, shard: int) -> pa.RecordBatch:
    block_ids = rows["row"] // ROWS_PER_BLOCK
    offsets = run_offsets(block_ids)
    shard_ids = np.full(len(offsets) - 1, shard, np.int32)
    packed = rows.view(np.uint8)
    columns = (
        block_ids[offsets[:-1]],
        shard_ids,
        binary_array(packed, offsets * rows.itemsize),
    )
    return pa.record_batch(dict(zip(["block", "shard", "rows"], columns)))
