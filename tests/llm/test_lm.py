from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenant_lake.llm.arrays import GOLDEN_GAMMA, mix64
from tenant_lake.llm.lm.maxent import (
    FEATURES,
    INITIAL_SQUARED_GRADIENTS,
    LEARNING_RATE,
    MaxEnt,
)
from tenant_lake.llm.lm.scoring import fit_corpus_model
from tenant_lake.llm.lm.symbols import tokenize
from tenant_lake.llm.texts import Texts
from tests.llm.samples import make_documents, random_text, words


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize(
    "rule",
    [lambda a, b: (b + 1) % 16, lambda a, b: (a + 5) % 16, lambda a, b: (a + b) % 16],
)
def test_learns_bigram_skipgram_and_trigram_rules_and_probabilities_sum_to_one(rule):
    a, b = np.random.default_rng(1).integers(16, size=(2, 40_000))
    model = MaxEnt.unigram(np.arange(1.0, 17), 2**14)
    squared_grads = np.zeros(len(model.weights), np.float32)
    model.learn(
        np.column_stack([a, b, rule(a, b)]).ravel(),
        np.arange(0, 120_001, 3),
        squared_grads,
    )
    trigrams = np.array([[3, 7, next_token] for next_token in range(16)]).ravel()
    probabilities = np.exp(model.log_probabilities(trigrams, np.arange(0, 49, 3))[2::3])
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[rule(3, 7)] > 0.7


@pytest.mark.parametrize("broadcast_words", [1000, 5])
def test_counts_are_exact_whether_broadcast_or_joined(spark, broadcast_words):
    rng = random.Random(2)
    texts = [random_text(rng, 60, "abÉ") for _ in range(20)] + [
        "x" * 100 + " A a",
        None,
        "",
    ] * 2
    model = fit_corpus_model(
        make_documents(spark, enumerate(texts)), 4, 256, 2, broadcast_words
    )
    counts = Counter(token for text in texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert model.tree.value[0].masses.sum() == pytest.approx(counts.total())
    long_text = random_text(rng, 100_000, "ab")
    rows = [*enumerate(texts), (0, texts[0]), (None, "unseen words"), (-1, long_text)]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )


def test_word_order_affects_model_score_but_not_base_score(spark):
    rng = random.Random(3)
    cycle = words(rng, 30)
    texts = [" ".join((cycle * 8)[rng.randrange(30) :]) for _ in range(60)]
    model = fit_corpus_model(make_documents(spark, enumerate(texts)))
    rows = [(1, " ".join(cycle)), (2, " ".join(reversed(cycle)))]
    forward, backward = sorted(model.score(make_documents(spark, rows)).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 3 and backward.score < backward.base_score
    )


@pytest.mark.parametrize("broadcast_words", [2**18, 5])
def test_learns_bigrams_of_rare_words_with_shared_suffix(spark, broadcast_words):
    # Synthetic vocabulary: 600 frequent words and 80 rarer words that share a suffix.
    frequent_texts = [" ".join(f"w{n}" for n in range(600))] * 50
    seen_pairs = [f"a{n}on b{n}on" for n in range(40)]
    docs = make_documents(spark, enumerate(frequent_texts + seen_pairs * 40))
    model = fit_corpus_model(docs, broadcast_words=broadcast_words)
    unseen_pairs = [f"a{n}on b{(n + 1) % 40}on" for n in range(40)]
    rows = sorted(
        model.score(
            make_documents(spark, enumerate(seen_pairs + unseen_pairs))
        ).collect()
    )
    assert all(
        seen.score > unseen.score + 0.3 for seen, unseen in zip(rows[:40], rows[40:])
    )


def test_deep_tree_starts_at_unigram_distribution_and_stays_normalized():
    rng, vocab_size = np.random.default_rng(4), 700
    masses = rng.zipf(1.5, vocab_size).clip(max=10_000).astype(float)
    model = MaxEnt.unigram(
        masses, 2**10, np.append(np.arange(16), rng.integers(8, 16, vocab_size - 16))
    )

    def predict_first_word() -> np.ndarray:
        return np.exp(
            model.log_probabilities(np.arange(vocab_size), np.arange(vocab_size + 1))
        )

    assert predict_first_word() == pytest.approx(masses / masses.sum(), rel=1e-4)
    squared_grads = np.zeros(len(model.weights), np.float32)
    model.learn(np.full(40_000, vocab_size - 1), np.arange(40_001), squared_grads)
    assert (
        predict_first_word().sum() == pytest.approx(1, abs=1e-5)
        and predict_first_word()[-1] > 0.7
    )


@pytest.mark.parametrize("side", [3, 4])
def test_training_step_matches_reference_adagrad_with_repeated_rows(side):
    model = MaxEnt.unigram(np.arange(1.0, side * side + 1), 2**10)
    rng = np.random.default_rng(side)
    offsets = np.arange(0, 1501, 50)
    leaves = rng.integers(side * side, size=1500)
    hashes = rng.zipf(1.2, 1500).astype(np.uint64)
    [(rows, nodes, targets, _)] = model._batches(leaves, offsets, hashes)
    errors = np.exp(model.priors[nodes].astype(float))
    errors[np.arange(len(nodes)), targets % side] -= 1
    weights = np.zeros(model.weights.shape)
    squared_grads = np.zeros(len(model.weights))
    for feature_rows in rows:
        for row in set(feature_rows):
            gradient = errors[: len(feature_rows)][feature_rows == row].sum(axis=0)
            squared_grads[row] += gradient @ gradient
            weights[row] -= (
                LEARNING_RATE
                * gradient
                / math.sqrt(INITIAL_SQUARED_GRADIENTS + squared_grads[row])
            )
    actual_squared_grads = np.zeros(len(squared_grads), np.float32)
    model.learn(leaves, offsets, actual_squared_grads, hashes)
    assert np.allclose(model.weights, weights, atol=1e-4) and np.allclose(
        actual_squared_grads, squared_grads, 1e-3
    )


def reference_score(model, counts: Counter, text: str) -> float:
    """Compute the log10 probability of a text by looping over each word, node and feature."""
    (leaves, tree), (weights, _) = model.tree.value, model.weights.load()
    hashes = tokenize(Texts.of(pa.array([text]))).hashes()
    leaf_ids, (n_rows, n_branches) = leaves.of(hashes), weights.shape
    oov_probability = 1 / (counts.total() + len(counts) + 1)
    score = 0

    def hash_int(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    for position, word in enumerate(tokens(text)):
        path = [int(tree.word_cells[leaf_ids[position]])]
        while (parent_cell := int(tree.node_cells[path[0] // n_branches])) >= 0:
            path.insert(0, parent_cell)
        probability = (
            (1 - oov_probability) * counts[word] / leaves.masses[leaf_ids[position]]
        )
        for level, (node, branch) in enumerate(
            divmod(cell, n_branches) for cell in path
        ):
            logits = tree.priors[node].astype(float)
            for feature_id, feature in enumerate(FEATURES, 1):
                values = (
                    tree.symbol_cells[leaf_ids] if feature.of_symbols else hashes
                ).tolist()
                key = hash_int(feature_id)
                for distance in feature.distances:
                    key = hash_int(
                        key
                        + (values[position - distance] if position >= distance else -1)
                    )
                if level < (feature.levels or len(path)):
                    logits += weights[
                        ((key + node * int(GOLDEN_GAMMA)) % 2**64 >> 32) * n_rows >> 32
                    ]
            probability *= math.exp(logits[branch]) / sum(map(math.exp, logits))
        score += math.log10(probability if counts[word] else oov_probability)
    return score


def test_scores_match_reference_softmax_regardless_of_partitioning(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 80, "ab") for _ in range(40)] + [
        random_text(rng, 60_000, "ab")
    ] * 12
    docs = make_documents(spark, enumerate(texts))
    eval_texts = [texts[0], "", "ab unseen ba ab"]
    settings = {"n_classes": 4, "rows_per_feature": 2**10, "steps": 2, "n_slots": 128}
    models = [
        fit_corpus_model(df, **settings)
        for df in (docs.coalesce(1), docs.repartition(7))
    ]
    first, second = (
        sorted(m.score(make_documents(spark, enumerate(eval_texts))).collect())
        for m in models
    )
    counts = Counter(token for text in texts for token in tokens(text))
    expected = [reference_score(models[0], counts, text) for text in eval_texts]
    assert first == second and [row.score for row in first] == pytest.approx(
        expected, rel=1e-5
    )
    assert len(counts) > 1000 and len(models[0].tree.value[0].masses) < 128 + 16


def test_handles_empty_inputs(spark):
    model = fit_corpus_model(make_documents(spark, []), n_classes=4)
    [row] = model.score(make_documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert model.score(make_documents(spark, [])).collect() == []
