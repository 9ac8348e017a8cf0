from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tenant_lake.llm.language_id import fit_language_model, select_mixtures
from tests.llm.samples import (
    multiset,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "aeklmn", "bb": "aekstu", "cc": "aoöprß"}


def make_training_data(spark, rows):
    return with_conflicting_columns(table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 800, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ] * 2
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        (random_text(rng, 50), None),
        ("123", "digits"),
    ]
    return fit_language_model(make_training_data(spark, rows + edge_case_rows))


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 3},
        {"bb": 100_000},
        {"aa": 140, "cc": 60},
        {"cc": 250, "bb": 150, "aa": 100},
    ]
    texts = [
        " ".join(random_text(rng, n, ALPHABETS[lang]) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for row in model.identify(make_documents(spark, enumerate(texts))).collect():
        word_counts = mixtures[row.doc_id]
        expected = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert [component.lang for component in row.mixture] == list(word_counts)
        assert dict(row.mixture) == pytest.approx(expected, abs=0.08)
        assert (row.lang_pred, row.score) == tuple(row.mixture[0])


def test_language_is_added_only_if_likelihood_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0] * 9 + [-20], [-20.0] * 9 + [0]])
    low_penalty_mix, high_penalty_mix = (
        select_mixtures(log_likelihoods, np.array([0, 10]), penalty)
        for penalty in (5, 25)
    )
    assert low_penalty_mix.ravel() == pytest.approx(
        [0.9, 0.1]
    ) and high_penalty_mix.ravel().tolist() == [1, 0]
    assert select_mixtures(np.zeros((2, 3)), np.array([0, 3]), 5).ravel().tolist() == [
        1,
        0,
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 — ½"),
        (None, "ÖPRÖ PROß"),
        (None, "ÖPRÖ PROß"),
    ]
    actual = multiset(
        model.identify(make_documents(spark, rows)), "doc_id", "lang_pred", "score"
    )
    assert actual == Counter(
        [(1, "und", 0), (2, "und", 0), (3, "und", 0), *[(None, "cc", 1)] * 2]
    )
    assert model.languages == list(ALPHABETS)


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_language_model(make_training_data(spark, []))
    assert (
        untrained_model.identify(make_documents(spark, [(1, "word")])).first().lang_pred
        == "und"
    )
    assert model.identify(make_documents(spark, [])).collect() == []


def test_selected_mixture_matches_grid_search_optimum():
    rng = np.random.default_rng(9)
    penalty = 12.0
    steps = range(41)
    grid = (
        np.array([(a, b, 40 - a - b) for a in steps for b in steps if a + b <= 40]) / 40
    )
    for counts in [(40, 0, 0), (39, 1, 0), (30, 0, 10), (20, 19, 1), (8, 12, 20)]:
        log_likelihoods = rng.normal(size=(3, 40)) + 9 * np.repeat(
            np.eye(3), counts, axis=1
        )
        scores = np.log(grid @ np.exp(log_likelihoods)).sum(axis=1) - penalty * (
            grid > 0
        ).sum(axis=1)
        actual = select_mixtures(log_likelihoods, np.array([0, 40]), penalty)
        assert actual.ravel() == pytest.approx(grid[scores.argmax()], abs=0.01)


def test_feature_dimension_is_independent_of_language_count(spark):
    training_df = make_training_data(
        spark, [("abc", f"language {n}") for n in range(300)]
    )
    assert fit_language_model(training_df).log_probabilities.shape == (300, 2**16)
    with pytest.raises(ValueError, match="too many for 20 bits"):
        fit_language_model(training_df, bits=20)
