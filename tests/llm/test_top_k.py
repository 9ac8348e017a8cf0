from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenant_lake.llm.top_k import search_tile, top_k_search
from tests.llm.samples import multiset, table, with_conflicting_columns


def make_vectors(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, candidates, k, exclude_own_id) -> Counter:
    results = Counter()
    for query_id, query in queries:
        eligible = (
            row for row in candidates if not exclude_own_id or row[0] != query_id
        )
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in eligible
        )[:k]
        results.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )
    return results


@pytest.mark.parametrize("tile_values", [2**20, 1500])
def test_ties_and_edge_case_vectors_match_brute_force_for_any_tile_size(
    spark, tile_values
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-1, 1) for _ in range(rng.choice([19, 19, 7]))])
        for n in range(300)
    ]
    rows += [
        (300, []),
        (301, [0] * 19),
        (302, [2**30 + 1] * 3),
        (303, [2**30 + 3] * 3),
        rows[5],
    ]
    queries = rows[:300:7] + rows[300:303]
    invalid = [(400, None), (401, [1, None]), (None, [9])]
    queries_df = make_vectors(spark, queries + invalid)
    candidates_df = make_vectors(spark, rows + invalid)
    actual = top_k_search(
        queries_df, candidates_df, 10, exclude_own_id=True, tile_values=tile_values
    )
    assert multiset(actual) == brute_force_top_k(queries, rows, 10, True)


def test_pruning_preserves_exact_top_k_on_many_float_vectors():
    matrix = np.random.default_rng(2).normal(size=(5000, 70)) * np.linspace(0.1, 2, 70)
    vectors = pa.table({"vec_id": np.arange(5000), "embedding": matrix.tolist()})
    actual = search_tile(vectors.slice(0, 150), vectors, 5, exclude_own_id=False)
    expected = np.argsort(-matrix[:150] @ matrix.T, axis=1)[:, :5]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [0.5, 1.0]), (2, [1.0, -1.0])]
    vectors_df = make_vectors(
        spark, [*rows, (3, [math.nan, 1.0]), (4, [-math.inf, 0.0])], "float"
    )
    empty_df = make_vectors(spark, [], "float")
    assert multiset(top_k_search(vectors_df, vectors_df, 20)) == brute_force_top_k(
        rows, rows, 20, False
    )
    assert (
        top_k_search(vectors_df, empty_df, 20).collect()
        == top_k_search(empty_df, vectors_df, 20).collect()
        == []
    )


def test_pruning_skips_most_multiplications_when_norms_vary():
    rng, product_counts = np.random.default_rng(3), []
    matrix = rng.normal(size=(10_000, 64)) * rng.lognormal(sigma=0.7, size=(10_000, 1))
    vectors = pa.table({"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()})
    actual = search_tile(
        vectors.slice(0, 100), vectors, 5, False, product_counts.append
    )
    expected = np.argsort(-matrix[:100] @ matrix.T, axis=1)[:, :5]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()
    assert sum(product_counts) < 0.25 * 100 * matrix.size


def test_score_thresholds_from_first_block_prune_remaining_tiles(spark):
    rng = np.random.default_rng(4)
    product_count = spark.sparkContext.accumulator(0)
    centroids = rng.choice([-40, 40], size=(40, 64))
    matrix = centroids[rng.integers(40, size=4000)] + rng.integers(
        -2, 3, size=(4000, 64)
    )
    rows = list(enumerate(matrix.tolist()))
    queries_df = make_vectors(spark, rows[:40])
    candidates_df = make_vectors(spark, rows)
    actual = top_k_search(
        queries_df, candidates_df, 3, True, tile_values=500 * 64, products=product_count
    )
    assert multiset(actual) == brute_force_top_k(rows[:40], rows, 3, True)
    assert 0 < product_count.value < 0.22 * 40 * matrix.size


def test_first_block_with_fewer_than_k_candidates_sets_no_threshold(spark):
    rows = [(n, [n % 7 - 3, n % 5 - 2]) for n in range(30)]
    actual = top_k_search(
        make_vectors(spark, rows[:4]),
        make_vectors(spark, rows),
        20,
        True,
        tile_values=12,
    )
    assert multiset(actual) == brute_force_top_k(rows[:4], rows, 20, True)
