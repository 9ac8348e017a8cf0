from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tenant_lake.llm.corpus import CLEAN, JUNK, TOXIC, read_ratings, read_table
from tenant_lake.llm.ordinal import SparseRows, fit_ordinal
from tenant_lake.llm.quality import fit_quality_model, text_features
from tenant_lake.llm.texts import Texts
from tests.llm.samples import multiset, make_documents, random_text, table


def make_ratings(spark, rows):
    return table(spark, rows, "doc_id bigint, grade int")


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([-2, 0, 1, 3.0])
    thresholds = [-1, 0.5, 2]
    columns = rng.integers(4, size=40_000)
    ranks = np.searchsorted(
        thresholds, weights[columns] + rng.logistic(size=len(columns))
    )
    features = SparseRows(
        columns, np.ones(len(columns), np.float32), np.arange(len(columns) + 1)
    )
    model = fit_ordinal(features, np.array([1, 2, 4, 5.0])[ranks], 4, 1e-4, 200)
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert model.weights - model.weights[1] == pytest.approx(weights, abs=0.15)
    assert model.thresholds - model.weights[1] == pytest.approx(thresholds, abs=0.15)
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_model_ranks_and_filters_held_out_documents_by_grade(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = read_table(spark, folder, "documents")
    ratings = read_ratings(spark, folder)
    is_held_out = col("doc_id") % 4 == 0
    scored = fit_quality_model(docs, ratings.filter(~is_held_out)).score(docs, CLEAN)
    means = avg("expected_grade"), avg(col("keep").cast("int"))
    by_grade = (
        scored.join(ratings.filter(is_held_out), "doc_id").groupBy("grade").agg(*means)
    )
    mean_grade, keep_rate = (
        {row[0]: row[n] for row in by_grade.cache().collect()} for n in (1, 2)
    )
    assert mean_grade[TOXIC] < 0.5 < mean_grade[JUNK] < 1.5 < mean_grade[CLEAN]
    assert keep_rate[CLEAN] > 0.98 and max(keep_rate[TOXIC], keep_rate[JUNK]) < 0.1


def test_scoring_handles_null_empty_duplicate_and_long_documents(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, 40) if n % 2 else "### !!! " * 20) for n in range(40)]
    grades = [*((n, n % 2) for n in range(40)), (1, 1), (None, 0), (3, None), (99, 1)]
    train_docs = make_documents(spark, [*rows, *rows[:3], (99, None)])
    model = fit_quality_model(train_docs, make_ratings(spark, grades))
    long_text = random_text(rng, 200_000)
    test_docs = make_documents(
        spark, [(1, long_text), (1, long_text), (None, "### !!!"), (2, None), (3, "")]
    )
    scored = {row.doc_id: row for row in model.score(test_docs, min_grade=1).collect()}
    assert scored[1].keep and not scored[None].keep
    assert (
        scored[2].expected_grade
        == scored[3].expected_grade
        == scored[3].tail_probability
    )
    selected = model.select(test_docs.filter("text <> ''"), min_grade=1)
    assert selected.columns == test_docs.columns and multiset(
        selected, "doc_id"
    ) == Counter({(1,): 2})
    assert model.score(make_documents(spark, []), min_grade=1).collect() == []


@pytest.mark.parametrize(
    "grades, result", [([], (None, None, True)), ([(1, 0)], (0, 0, False))]
)
def test_too_few_grades_give_a_constant_model(spark, grades, result):
    docs = make_documents(spark, [(1, "some text")])
    scored = fit_quality_model(docs, make_ratings(spark, grades)).score(
        docs, min_grade=1
    )
    assert multiset(scored, "expected_grade", "tail_probability", "keep") == Counter(
        [result]
    )


def test_scores_match_cumulative_logit_formula(spark):
    # Synthetic texts with one alphabet per grade, so the text predicts the label.
    rng = random.Random(8)
    alphabets = {1: "ab", 2: "abc", 5: "cd"}
    labeled_rows = [
        (n, random_text(rng, 30, alphabets[grade]), grade)
        for n, grade in enumerate([1, 2, 5] * 9)
    ]
    docs = make_documents(spark, [row[:2] for row in labeled_rows])
    model = fit_quality_model(
        docs, make_ratings(spark, [row[::2] for row in labeled_rows])
    )
    for row in model.score(docs, 2).collect():
        features = text_features(Texts.of(pa.array([row.text])))
        weights = model.ordinal.weights[features.columns].tolist()
        score = sum(
            weight * value for weight, value in zip(weights, features.values.tolist())
        )
        p_above_1, p_above_2 = (
            1 / (1 + math.exp(threshold - score))
            for threshold in model.ordinal.thresholds
        )
        expected = 1 * (1 - p_above_1) + 2 * (p_above_1 - p_above_2) + 5 * p_above_2
        assert (row.tail_probability, row.expected_grade) == pytest.approx(
            (p_above_1, expected), 1e-4
        )


@pytest.mark.parametrize("bound", [{"max_rows": 4}, {"max_bytes": 45}])
def test_training_sample_respects_row_and_byte_limits(spark, bound):
    docs = make_documents(spark, [(n, f"ten bytes{n}") for n in range(10)])
    model = fit_quality_model(
        docs, make_ratings(spark, [(n, n) for n in range(10)]), **bound
    )
    assert len(model.ordinal.grades) == 4 and model.score(docs, 1).count() == 10
