"""Exact top-k search by inner product, using branch and bound over a columnar vector layout.

Each tile stores its candidates in dimension-major order (de Vries et al., SIGMOD 2002). Scores are
accumulated one block of dimensions at a time. The contribution of the remaining dimensions is
bounded by the product of the two vectors' residual norms, so candidates that can no longer reach a
query's k-th best score are pruned, and the remaining pairs are compacted.

That k-th best score is the query's pruning threshold (the ``bar`` column). The first candidate
block is searched first to seed the thresholds for the other tiles. Within a tile, candidates are
sorted by descending norm, so a query terminates early once its upper bound is below its threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from tenant_lake.llm.arrays import list_parts, offsets_to_row_indices, concat_ranges
from tenant_lake.llm.runtime import configure_session, materialize_to_storage
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.ranking import top_n_per_group

BLOCK_DIMENSIONS = 8
BATCH_QUERIES = 128
BATCH_CANDIDATES = 1024

# Gathering one pair costs about as much as this many pairs in a dense matrix product.
COMPACTION_RATIO = 16

# Relative tolerance on the bounds, so that rounding error never prunes a valid candidate.
ROUNDING_TOLERANCE = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    tile_values: int = 2**20,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, embedding); other columns are ignored. Each pair of a query block and
    a candidate block forms one tile, with about ``tile_values`` vector components per side.
    The ``products`` accumulator counts the component multiplications that were not pruned.

    Ranks start at 1 and ties go to the smaller id. Scores are exact integers if both inputs are
    integral (provided they fit in 64 bits), otherwise doubles. Rows with a null id, a null vector,
    or a null or non-finite component are skipped. Shorter vectors are zero-padded. Duplicate
    candidates each get a rank, and queries with the same id share one ranking. An empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = configure_session(queries.sparkSession)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        materialize_to_storage(_prepare_vectors(df, score_type))
        for df in (queries, candidates)
    )
    min_query_blocks, n_candidate_blocks = (
        _block_count(df, tile_values) for df in (queries, candidates)
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        tables = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
        return search_tile(*tables, k, exclude_own_id, products and products.add)

    def search_blocks(query_df: DataFrame, start: int, end: int) -> DataFrame:
        n_query_blocks = max(
            min_query_blocks, spark.sparkContext.defaultParallelism // (end - start)
        )
        query_df = query_df.select(
            "*", _block_id(n_query_blocks), _blocks(start, end), lit(True)
        )
        candidate_df = candidates.where(
            _block_id(n_candidate_blocks).between(start, end - 1)
        )
        candidate_df = candidate_df.select(
            "*",
            no_threshold,
            _blocks(0, n_query_blocks),
            _block_id(n_candidate_blocks),
            lit(False),
        )
        return (
            query_df.union(candidate_df)
            .toDF(*candidates.columns, "bar", "row", "column", "is_query")
            .repartition(2 * n_query_blocks * (end - start), "row", "column")
            .groupBy("row", "column")
            .applyInArrow(
                process_tile, f"query_id bigint, vec_id bigint, score {score_type}"
            )
        )

    no_threshold = lit(-math.inf)
    matches = search_blocks(queries.withColumn("bar", no_threshold), 0, 1)
    if n_candidate_blocks > 1:
        matches = materialize_to_storage(matches)
        threshold = when(count("*") >= k, F.min("score").cast("double")).alias("bar")
        thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(threshold)
        seeded_queries = join_on(queries, thresholds, ["vec_id"], "left").fillna(
            -math.inf, "bar"
        )
        matches = matches.union(search_blocks(seeded_queries, 1, n_candidate_blocks))
    top_matches = top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def is_finite(vector: Column | str) -> Column:
    """Return whether all components of a vector are finite, or null for a null vector."""
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    exclude_own_id: bool,
    count_products: Callable[[int], object] | None = None,
) -> pa.Table:
    """Return the top ``k`` candidates for each query in a tile.

    If ``queries`` has a ``bar`` column, candidates scoring below that threshold are excluded.
    """
    query_vectors, candidate_vectors = _to_columnar(queries, candidates)
    candidate_vectors = candidate_vectors.take(np.argsort(-candidate_vectors.norms[0]))
    has_thresholds = "bar" in queries.column_names
    thresholds = (
        queries["bar"].to_numpy() if has_thresholds else np.full(len(queries), -np.inf)
    )
    matches = [
        (query_vectors.ids[:0], candidate_vectors.ids[:0], query_vectors.values[0, :0])
    ]
    for start in range(0, len(query_vectors.ids), BATCH_QUERIES):
        batch = slice(start, start + BATCH_QUERIES)
        top_matches, n_products = _search_batch(
            query_vectors[batch],
            candidate_vectors,
            thresholds[batch],
            k,
            exclude_own_id,
        )
        matches.append((query_vectors.ids[batch][top_matches[0]], *top_matches[1:]))
        if count_products:
            count_products(n_products)
    query_ids, candidate_ids, scores = map(np.concatenate, zip(*matches))
    scores = scores.astype(queries["embedding"].type.value_type.to_pandas_dtype())
    return pa.table({"query_id": query_ids, "vec_id": candidate_ids, "score": scores})


@dataclass(frozen=True)
class _ColumnarVectors:
    """Vectors stored as ``values[dimension, vector]``; ``norms[b]`` covers blocks b onward."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def __getitem__(self, indices: slice) -> _ColumnarVectors:
        return _ColumnarVectors(
            self.ids[indices], self.values[:, indices], self.norms[:, indices]
        )

    def take(self, indices: np.ndarray) -> _ColumnarVectors:
        """Copy the selected vectors. Unlike fancy indexing, this preserves the columnar layout."""
        return _ColumnarVectors(
            *(array.take(indices, -1) for array in (self.ids, self.values, self.norms))
        )

    def block(self, index: int) -> np.ndarray:
        return self.values[index * BLOCK_DIMENSIONS : (index + 1) * BLOCK_DIMENSIONS]


def _search_batch(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    thresholds: np.ndarray,
    k: int,
    exclude_own_id: bool,
) -> tuple[tuple[np.ndarray, ...], int]:
    """Return the top-k (query index, candidate id, score) arrays and the multiplication count.

    Candidates must be sorted by descending norm.
    """
    top_matches = np.zeros(0, np.int64), candidates.ids[:0], candidates.values[0, :0]
    thresholds, n_products = thresholds.copy(), 0
    start = 0
    batch_size = min(4 * k, BATCH_CANDIDATES)
    while start < len(candidates.ids):
        upper_bounds = queries.norms[0] * candidates.norms[0, start]
        active_idx = np.flatnonzero(
            upper_bounds * (1 + ROUNDING_TOLERANCE) >= thresholds
        )
        if not len(active_idx):
            break
        active_queries = queries.take(active_idx)
        batch = candidates[start : start + batch_size]
        query_idx, candidate_idx, scores, batch_products = _prune_candidates(
            active_queries, batch, thresholds[active_idx]
        )
        query_idx, n_products = active_idx[query_idx], n_products + batch_products
        is_allowed = (queries.ids[query_idx] != batch.ids[candidate_idx]) | (
            not exclude_own_id
        )
        new_matches = (
            query_idx[is_allowed],
            batch.ids[candidate_idx[is_allowed]],
            scores[is_allowed],
        )
        query_idx, candidate_ids, scores = map(
            np.concatenate, zip(top_matches, new_matches)
        )
        order = np.lexsort((candidate_ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        thresholds[query_idx[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        top_matches = tuple(
            column[order[ranks < k]] for column in (query_idx, candidate_ids, scores)
        )
        start = start + batch_size
        batch_size = min(2 * batch_size, BATCH_CANDIDATES)
    return top_matches, n_products


def _prune_candidates(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Prune pairs that score below their query's threshold.

    Return the remaining query indices, candidate indices and scores, and the multiplication count.
    """
    thresholds = (
        thresholds - ROUNDING_TOLERANCE * queries.norms[0] * candidates.norms[0].max()
    )
    n_blocks, scores = len(queries.norms) - 1, 0
    for blocks_done in range(1, n_blocks + 1):
        scores += queries.block(blocks_done - 1).T @ candidates.block(blocks_done - 1)
        # While the residual norms alone meet most thresholds, checking would prune too few pairs.
        skip_pruning = (
            np.mean(
                queries.norms[blocks_done] * candidates.norms[blocks_done].mean()
                >= thresholds
            )
            > 0.5
        )
        if skip_pruning and blocks_done < n_blocks:
            continue
        upper_bounds = np.multiply.outer(
            queries.norms[blocks_done], candidates.norms[blocks_done]
        )
        upper_bounds += scores
        keep_mask = upper_bounds >= thresholds[:, None]
        if np.count_nonzero(keep_mask) * COMPACTION_RATIO < keep_mask.size:
            break
    n_products = blocks_done * BLOCK_DIMENSIONS * keep_mask.size
    (query_idx, candidate_idx), scores = np.nonzero(keep_mask), scores[keep_mask]
    for block in range(blocks_done, n_blocks):
        products = (
            queries.block(block)[:, query_idx]
            * candidates.block(block)[:, candidate_idx]
        )
        scores += products.sum(axis=0)
        n_products += products.size
        upper_bounds = (
            scores
            + queries.norms[block + 1, query_idx]
            * candidates.norms[block + 1, candidate_idx]
        )
        keep_mask = upper_bounds >= thresholds[query_idx]
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores, n_products


def _to_columnar(*tables: pa.Table) -> list[_ColumnarVectors]:
    """Convert queries and candidates to columnar layout, highest-energy dimensions first.

    Integers are cast to doubles for faster multiplication whenever the result stays exact.
    """
    parts = [list_parts(table["embedding"].combine_chunks()) for table in tables]
    n_blocks = math.ceil(
        max(np.diff(list_offsets).max(initial=1) for _, list_offsets in parts)
        / BLOCK_DIMENSIONS
    )
    matrices = []
    for values, offsets in parts:
        flat_values = values.to_numpy()
        lengths = np.diff(offsets)
        matrices.append(
            np.zeros((n_blocks * BLOCK_DIMENSIONS, len(lengths)), flat_values.dtype)
        )
        matrices[-1][
            concat_ranges(np.zeros_like(lengths), lengths),
            offsets_to_row_indices(offsets),
        ] = flat_values
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1))
    if math.prod(squared.sum(axis=0).max(initial=0) for squared in squares) < 2.0**104:
        matrices = [matrix.astype(np.float64) for matrix in matrices]
    columnar_vectors = []
    for table, matrix, energy in zip(tables, matrices, squares):
        block_energy = (
            energy[order].reshape(n_blocks, BLOCK_DIMENSIONS, len(table)).sum(axis=1)
        )
        residual_energy = np.pad(
            block_energy[::-1].cumsum(axis=0)[::-1], ((0, 1), (0, 0))
        )
        columnar_vectors.append(
            _ColumnarVectors(
                table["vec_id"].to_numpy(), matrix[order], np.sqrt(residual_energy)
            )
        )
    return columnar_vectors


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid rows, cast, and add a unique id that spreads even duplicates across blocks."""
    return df.where(col("vec_id").isNotNull() & is_finite("embedding")).select(
        col("vec_id").cast("bigint"),
        col("embedding").cast(f"array<{element_type}>"),
        monotonically_increasing_id().alias("serial"),
    )


def _block_count(df: DataFrame, tile_values: int) -> int:
    n_values = df.agg(count("*") * F.max(size("embedding"))).first()[0]
    return math.ceil((n_values or 1) / tile_values)


def _block_id(n_blocks: int) -> Column:
    return pmod(F.hash("serial"), lit(n_blocks))


def _blocks(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))
