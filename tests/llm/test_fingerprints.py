from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tenant_lake.llm.fingerprints import WeightedMinHash, estimate_similarity
from tests.llm.samples import make_documents, apply_random_edits, random_text, table

LARGE_SAMPLER = WeightedMinHash(n_samples=4096)


def generalised_jaccard(left: dict, right: dict) -> float:
    pairs = [(left.get(term, 0), right.get(term, 0)) for term in {*left, *right}]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def assert_estimates(df, exact_similarities: list[float]) -> None:
    """Assert that each estimate is within four standard errors of the exact similarity."""
    estimates = (
        df.orderBy("number")
        .select(estimate_similarity(col("left"), col("right")))
        .collect()
    )
    for (estimate,), similarity in zip(estimates, exact_similarities, strict=True):
        standard_error = math.sqrt(
            similarity * (1 - similarity) / LARGE_SAMPLER.n_samples
        )
        assert (
            abs(estimate - similarity)
            <= 4 * standard_error + 2 / LARGE_SAMPLER.n_samples
        )


def test_collision_rate_approximates_weighted_jaccard(spark):
    rng = random.Random(1)
    base = {f"t{n}": rng.lognormvariate(0, 2) for n in range(300)}
    pairs = [
        (base, base),
        (base, {term: 3 * weight for term, weight in base.items()}),
        (base, {term: weight * rng.uniform(0.2, 2) for term, weight in base.items()}),
        (base, dict(list(base.items())[100:]) | {"new": 50.0}),
        (base, {"other": 1.0}),
        ({"a": 1e-200}, {"a": 4e-200}),
        ({"a": 1e9, "": 2e9}, {"a": 2e9, "": 1e9}),
    ]
    schema = "number int, left map<string,double>, right map<string,double>"
    df = table(spark, [(index, *pair) for index, pair in enumerate(pairs)], schema)
    for side in ("left", "right"):
        df = LARGE_SAMPLER.fingerprint_weights(df, side, side)
    assert_estimates(df, [generalised_jaccard(*pair) for pair in pairs])


@pytest.mark.parametrize("width", [1, 3])
def test_text_fingerprints_are_weighted_by_term_frequency(spark, width):
    def count_terms(text: str) -> Counter:
        words = text.encode().lower().split()
        return Counter(
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        )

    rng = random.Random(2)
    sampler = WeightedMinHash(LARGE_SAMPLER.n_samples, width)
    text = random_text(rng, 400, "abÉ")
    pairs = [(text, apply_random_edits(rng, text, n_edits)) for n_edits in (0, 20, 200)]
    pairs += [
        (text, f"{text} {text}"),
        ("A\tb", "a  B"),
        ("a " * 90 + "b", "a " + "b " * 90),
    ]
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    df = table(spark, rows, "number int, left string, right string")
    for side in ("left", "right"):
        df = sampler.fingerprint_texts(df, side, side)
    assert_estimates(
        df, [generalised_jaccard(*map(count_terms, pair)) for pair in pairs]
    )


def test_fingerprint_depends_only_on_full_text(spark):
    rng, sampler = random.Random(3), WeightedMinHash()
    long_text = random_text(rng, 300_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        long_text,
        f"{long_text} {random_text(rng, 300_000)}",
    ]
    texts += [random_text(rng, 50) for _ in range(30)]
    docs = make_documents(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    docs = docs.withColumn("fingerprint", lit("extra"))
    coalesced_df, repartitioned_df = (
        sampler.fingerprint_texts(df) for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert (
        coalesced_df.columns == docs.columns and coalesced_df.count() == len(texts) + 2
    )
    actual = dict(coalesced_df.select("doc_id", "fingerprint").collect())
    assert actual == dict(repartitioned_df.select("doc_id", "fingerprint").collect())
    assert actual[0] == actual[1] == actual[2] == bytes(256)
    assert (
        actual[3] == actual[4] == actual[None] and np.frombuffer(actual[3], "u2").all()
    )
    assert (
        0.3
        < np.mean(np.frombuffer(actual[5], "u2") == np.frombuffer(actual[6], "u2"))
        < 0.7
    )


def test_ignores_terms_with_invalid_weights(spark):
    invalid_weights = {"b": 0.0, "c": -1.0, "d": None, "e": math.nan, "f": math.inf}
    weight_maps = [{"a": 2.0}, {"a": 2.0} | invalid_weights, invalid_weights, {}, None]
    df = table(spark, enumerate(weight_maps), "number int, weights map<string,double>")
    actual = dict(WeightedMinHash(8).fingerprint_weights(df).drop("weights").collect())
    assert actual[0] == actual[1] != actual[2] == actual[3] == actual[4] == bytes(16)
    reseeded_df = WeightedMinHash(8, seed=-1).fingerprint_weights(
        df.filter("number = 0")
    )
    assert reseeded_df.first().fingerprint != actual[0]


def test_handles_empty_input_and_null_fingerprints(spark):
    assert (
        WeightedMinHash().fingerprint_texts(make_documents(spark, [])).collect() == []
    )
    df = table(
        spark, [(b"ab", None), (None, b"ab"), (b"abcd", b"abdc")], "a binary, b binary"
    )
    estimates = df.select(estimate_similarity(col("a"), col("b"))).collect()
    assert [row[0] for row in estimates] == [None, None, 0.5]
