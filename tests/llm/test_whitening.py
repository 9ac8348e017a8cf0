from __future__ import annotations

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from tenant_lake.llm.whitening import (
    BLOCKS_PER_TASK,
    CentredRows,
    identity_error,
    whiten,
)
from tests.llm.samples import table, with_conflicting_columns


def make_embeddings(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def correlated_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def collect_whitened_vectors(df) -> np.ndarray:
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def test_multi_block_whitening_with_large_mean_matches_local_svd(spark, monkeypatch):
    products = []
    original_multiply = BlockMatrix.multiply

    def spy_multiply(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
        products.append(original_multiply(left, right))
        return products[-1]

    monkeypatch.setattr(BlockMatrix, "multiply", spy_multiply)
    vectors = correlated_vectors(701, 6) + 1e8
    centred = CentredRows(
        make_embeddings(spark, enumerate(vectors.tolist())), block_cells=30
    )
    model = centred.fit(4)
    actual = collect_whitened_vectors(centred.project(model.matrix))
    left, singular, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = left[:, :4] * np.sqrt(len(vectors))
    assert actual == pytest.approx(
        expected * np.sign((expected * actual).sum(axis=0)), abs=1e-5
    )
    assert model.explained == pytest.approx((singular**2 / (singular**2).sum())[:4])

    scatter_sizes, projection_sizes = (
        product.blocks.glom().map(len).collect() for product in products
    )
    assert scatter_sizes == [1] * 9
    assert sum(projection_sizes) == 141 and max(projection_sizes) <= BLOCKS_PER_TASK


def test_whiten_drops_invalid_vectors_and_keeps_duplicates(spark):
    valid = [
        *enumerate(correlated_vectors(20, 3).tolist()),
        (7, [1.0, 2.0, 3.0]),
        (7, [1.0, 2.0, 3.0]),
    ]
    valid += [(None, [0.0, 1.0, 0.0]), (30, [4.0]), (31, [])]
    invalid = [
        (40, None),
        (41, [1.0, None, 2.0]),
        (42, [np.nan] * 3),
        (43, [1.0, np.inf, 0.0]),
    ]
    input_df = make_embeddings(spark, valid + invalid).withColumnRenamed(
        "label", "whitened"
    )
    result_df = whiten(input_df)
    assert result_df.columns == input_df.columns
    actual = result_df.collect()
    assert sorted(str((row.vec_id, row.embedding)) for row in actual) == sorted(
        map(str, valid)
    )
    assert np.cov(
        [row.whitened for row in actual], rowvar=False, bias=True
    ) == pytest.approx(np.eye(3), abs=1e-9)
    assert [row.whitened for row in actual if row.vec_id == 31] == [[0, 0, 0]]
    assert (
        identity_error(result_df) < 1e-9 < 0.1 < identity_error(input_df, "embedding")
    )


def test_integer_sums_are_exact_and_zero_variance_components_are_dropped(spark):
    rows = [(n, [2**40 + n, 2**62 + 1, 2 * n]) for n in range(5)]
    centred = CentredRows(make_embeddings(spark, rows, "bigint"))
    assert (centred.count, centred.sums) == (5, [5 * 2**40 + 10, 5 * 2**62 + 5, 20])
    model = centred.fit(3)
    assert model.variances == pytest.approx([10])
    unseen_df = make_embeddings(spark, [(1, [2**40 + 4, 0, 8, 99])], "bigint")
    assert collect_whitened_vectors(
        model.transform(unseen_df)
    ).ravel() == pytest.approx([np.sqrt(2)])


def test_equal_variances_whiten_to_identity_covariance(spark):
    unit_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    actual = collect_whitened_vectors(
        whiten(make_embeddings(spark, enumerate(unit_vectors)))
    )
    assert actual.T @ actual / 4 == pytest.approx(np.eye(2))


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_has_no_components(spark, rows):
    assert [row.whitened for row in whiten(make_embeddings(spark, rows)).collect()] == [
        []
    ] * len(rows)
