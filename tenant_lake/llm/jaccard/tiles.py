"""Exact comparison of the shingle sets in a candidate group, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenant_lake.llm.arrays import unpack_binary, offsets_to_row_indices, run_offsets
from tenant_lake.llm.jaccard.partenum import PartEnum
from tenant_lake.operators.joins import join_on
from tenant_lake.session import get_shuffle_partitions

SHINGLES_PER_BLOCK = 2**18
MATRIX_COLUMNS = 4096

LinkFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def all_links(
    labels: np.ndarray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every similar pair in a tile, with the smaller label first."""
    left, right = np.nonzero(is_similar & (labels[:, None] < labels))
    return labels[left], labels[right]


def spanning_links(
    labels: np.ndarray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each label to the smallest label reachable in the tile, with at most one edge per set."""
    min_labels, previous = labels, None
    while not np.array_equal(min_labels, previous):
        min_labels, previous = (
            np.where(is_similar, min_labels, min_labels[:, None]).min(axis=1),
            min_labels,
        )
    return min_labels[min_labels != labels], labels[min_labels != labels]


@dataclass(frozen=True)
class Tiling:
    """Assigns members (hub, doc_id, n_shingles, label) to tiles and compares the sets in each tile.

    ``shingles`` holds each member's packed shingle set. A block is a hash partition of a candidate
    group, limited to roughly ``block_sets`` sets and ``SHINGLES_PER_BLOCK`` shingles. A tile is up
    to twice that size.
    """

    shingles: DataFrame
    scheme: PartEnum
    block_sets: int

    def block_count(self, condition: Column | bool = True) -> Column:
        """Return an aggregate counting the blocks needed for group members matching ``condition``."""
        weight = greatest(lit(SHINGLES_PER_BLOCK // self.block_sets), "n_shingles")
        return ceil(
            F.sum(when(lit(condition), weight).otherwise(0)) / SHINGLES_PER_BLOCK
        )

    def overlapping_tiles(self, members: DataFrame) -> DataFrame:
        """Hash each member into two tiles, enough to connect a near-duplicate cluster in linear
        time. A single-block candidate group forms one tile, so all of its pairs are compared.
        """
        block_counts = members.groupBy("hub").agg(self.block_count().alias("blocks"))
        tile_ids = array_distinct(
            array(_assign_block("blocks", seed=1), _assign_block("blocks", seed=2))
        )
        return join_on(members, block_counts, ["hub"]).withColumn(
            "tile", explode(tile_ids)
        )

    def covering_tiles(self, members: DataFrame, is_open: Column) -> DataFrame:
        """Return tiles that pair each ``is_open`` member with every other member of its group."""
        block_counts = members.groupBy("hub").agg(
            self.block_count(is_open).alias("open"),
            self.block_count(~is_open).alias("closed"),
        )
        block_id = when(is_open, _assign_block("open")).otherwise(
            col("open") + _assign_block("closed")
        )
        n_partner_blocks = col("open") + when(is_open, col("closed")).otherwise(0)
        return (
            join_on(members, block_counts.filter(col("open") > 0), ["hub"])
            .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
            .withColumn(
                "tile",
                least(block_id, "partner") * 2**32 + greatest(block_id, "partner"),
            )
        )

    def compare(self, tiles: DataFrame, link_fn: LinkFunction) -> DataFrame:
        """Compare each tile's sets and return the label edges (source, target) chosen by ``link_fn``."""
        scheme = self.scheme

        def compare_tile(tile: pa.Table) -> pa.Table:
            hashes, offsets = unpack_binary(tile["shingles"], np.uint64)
            overlaps = _intersection_sizes(hashes, offsets)
            sizes = np.diff(offsets)
            is_similar = scheme.is_similar(overlaps, sizes[:, None] + sizes - overlaps)
            return pa.table(
                link_fn(tile["label"].to_numpy(), is_similar),
                names=["source", "target"],
            )

        return (
            tiles.select("hub", "tile", "doc_id", "label")
            .join(self.shingles, "doc_id")
            .repartition(get_shuffle_partitions(tiles.sparkSession), "hub", "tile")
            .groupBy("hub", "tile")
            .applyInArrow(compare_tile, "source bigint, target bigint")
        )


def _assign_block(block_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), greatest(block_count_col, lit(1)))


def _intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix product. Only off-diagonal entries are valid."""
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    rows = offsets_to_row_indices(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for start in range(0, len(doc_freqs), MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(overlaps), min(MATRIX_COLUMNS, len(doc_freqs) - start)), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
