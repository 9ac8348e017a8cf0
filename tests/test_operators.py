"""Test join, ranking, set similarity and graph operators against brute force on random data."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit, spark_partition_id

from tenant_lake.operators import graph, joins, overlap, ranking
from tests.builders import multiset, table

SEEDS = [1, 2]
SET_SCHEMA = "client string, owner string, token string"
EDGE_SCHEMA = "client string, source string, target string"


def test_fan_out_join_splits_hot_key_across_partitions_and_returns_each_match_once(
    spark,
):
    keys = ["hot"] * 40 + ["warm"] * 5 + ["cold", None]
    left = list(zip(keys, range(99)))
    right = list(zip(keys[::2], range(99)))
    joined = joins.fan_out_join(
        table(spark, "k string, a int", left),
        table(spark, "k string, b int", right),
        ["k"],
        4,
    )
    assert multiset(joined) == multiset(
        (k, a, b) for k, a in left for j, b in right if k and k == j
    )
    assert len(multiset(joined.filter("k = 'hot'"), spark_partition_id())) > 1


def test_containment_join_is_literal_and_case_sensitive(spark):
    texts = ["acme-sub-1", "ACME", "a.c%e", "aaa", "", None]
    substrings = ["acme", "aa", "a.c", "_", ""]
    joined = joins.containment_join(
        table(spark, "text string", zip(texts)),
        "text",
        table(spark, "n string", zip(substrings)),
        "n",
    )
    assert multiset(joined, "text", "n") == multiset(
        (t, s) for t in texts[:-1] for s in substrings if s in t
    )


def test_ancestors_of_long_chain_uses_linear_space_and_few_iterations(
    spark, monkeypatch
):
    staged, original_stage = [], graph.stage
    monkeypatch.setattr(
        graph, "stage", lambda df: staged.append(original_stage(df)) or staged[-1]
    )
    edge_rows = [("acme", str(n + 1), str(n)) for n in range(30)] + [
        ("acme", "0", "30")
    ]
    edge_rows.append(("bolt", "x", "0"))
    edges = table(spark, "client string, source string, target string", edge_rows)
    result = graph.ancestors(
        edges, table(spark, "client string, target string", [("acme", "0")])
    )
    assert multiset(result) == multiset(("acme", str(n), "0") for n in range(1, 31))
    assert len(staged) < 20 and max(df.count() for df in staged) <= 32


def test_broadcast_hint_is_applied_only_within_size_limit(spark, capsys):
    for max_bytes, expect_broadcast in [(10**6, True), (100, False)]:
        joins.broadcast_if_small(spark.range(100), max_bytes).explain(True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_rows_are_numbered_across_blocks(spark):
    rows = [(key, n) for key in "ab" for n in Random(key).sample(range(200), 50)]
    block = floor(col("n") / 7)
    numbered = ranking.number_rows(
        table(spark, "k string, n int", rows), ["k"], block, ["n"], "no"
    )
    expected = ((*row, i % 50) for i, row in enumerate(sorted(rows)))
    assert multiset(numbered, "k", "n", "no") == multiset(expected)


def random_sets(seed):
    """Generate near-duplicate sets with two high-frequency tokens, plus a set of all other tokens."""
    rng = Random(seed)
    vocabulary = [f"t{n}" for n in range(30)]
    patterns = [rng.sample(vocabulary, rng.randint(1, 12)) for _ in range(6)]
    sets = {("acme", "all"): set(vocabulary), ("bolt", ""): {""}}
    for client in ("acme", "bolt"):
        for n in range(45):
            candidates = [
                "hub",
                "hub2",
                *rng.choice(patterns),
                *rng.sample(vocabulary, n % 2),
            ]
            sets[client, f"o{n}"] = {
                token for token in candidates if rng.random() < 0.93
            }
    return sets


def make_set_rows(spark, sets):
    return table(
        spark,
        SET_SCHEMA,
        [(*owner, token) for owner, tokens in sets.items() for token in tokens],
    )


def brute_force_pairs(sets):
    for a, b in combinations(sorted(sets), 2):
        if a[0] == b[0] and sets[a] & sets[b]:
            yield (*a, b[1]), sets[a] & sets[b], len(sets[a] | sets[b])


@pytest.mark.parametrize(
    ("seed", "threshold"), [(1, Fraction(3, 5)), (2, Fraction(4, 5))]
)
def test_similar_sets_match_brute_force(spark, seed, threshold):
    sets = random_sets(seed)
    expected = [
        (*pair, len(shared), len(shared) / union_size)
        for pair, shared, union_size in brute_force_pairs(sets)
        if Fraction(len(shared), union_size) >= threshold
    ]
    assert multiset(
        overlap.find_similar_sets(make_set_rows(spark, sets), ["client"], threshold)
    ) == multiset(expected)


@pytest.mark.parametrize(("seed", "least"), [(1, 2), (2, 5)])
def test_overlaps_match_brute_force(spark, seed, least):
    sets = random_sets(seed)
    pairs = [
        (pair, shared)
        for pair, shared, _ in brute_force_pairs(sets)
        if len(shared) >= least
    ]
    counts = overlap.overlap_counts(make_set_rows(spark, sets), ["client"], least)
    assert multiset(counts) == multiset((*pair, len(shared)) for pair, shared in pairs)
    tokens = overlap.overlap_tokens(make_set_rows(spark, sets), ["client"], least)
    assert multiset(tokens, "client", *overlap.PAIR_KEY, "token") == multiset(
        (*pair, token) for pair, shared in pairs for token in shared
    )


@pytest.mark.parametrize(("seed", "bits"), [(1, 64), (2, 3)])
def test_top_k_similar_sets_match_brute_force(spark, monkeypatch, seed, bits):
    monkeypatch.setattr(overlap, "_BITS", bits)
    sets = random_sets(seed)
    neighbors = defaultdict(list)
    sets |= {
        ("acme", f"loner{n}"): {"hub", "hub2", f"own{n}", f"own{n // 2}"}
        for n in range(30)
    }
    for (client, a, b), shared, union_size in brute_force_pairs(sets):
        for owner, neighbor in [(a, b), (b, a)] if len(shared) >= 2 else []:
            neighbors[client, owner].append(
                (-len(shared) / union_size, -len(shared), neighbor)
            )
    expected = [
        (*owner_key, neighbor, -neg_overlap, -neg_similarity, rank)
        for owner_key, candidates in neighbors.items()
        for rank, (neg_similarity, neg_overlap, neighbor) in enumerate(
            sorted(candidates)[:3], 1
        )
    ]
    assert multiset(
        overlap.top_k_similar_sets(make_set_rows(spark, sets), ["client"], 3, 2)
    ) == multiset(expected)


def test_tokens_shared_by_all_sets_do_not_cause_a_cartesian_product(spark):
    owners = spark.range(100_000).select(
        lit("acme").alias("client"), col("id").alias("owner")
    )
    sets = owners.withColumn("token", explode(array(lit(-1), lit(-2), "owner")))
    nearest = overlap.top_k_similar_sets(sets, ["client"], 1, 2)
    assert multiset(nearest, "owner_b", "similarity") == {(0, 0.5): 99_999, (1, 0.5): 1}


def random_edges(seed):
    """Generate one tenant with a long chain and shortcuts, and one with cycles, a self-loop and duplicate edges."""
    rng = Random(seed)
    chain = [f"n{n}" for n in rng.sample(range(100), 40)]
    acme = [
        *pairwise(chain),
        *((chain[n], chain[n + 5]) for n in rng.sample(range(35), 4)),
    ]
    bolt = [tuple(rng.choices(chain, k=2)) for _ in range(35)]
    bolt += [("x", "y"), ("y", "x"), ("y", "z"), ("y", "z"), ("loop", "loop")]
    return [("acme", *edge) for edge in acme] + [("bolt", *edge) for edge in bolt]


def distances(edges):
    adjacency = defaultdict(set)
    for client, source, target in edges:
        adjacency[client, source].add(target)
    hop_counts = {}
    for client, source in list(adjacency):
        frontier, hops = {source}, 0
        while frontier:
            hops += 1
            reached = set().union(*(adjacency[client, node] for node in frontier))
            frontier = {
                node for node in reached if (client, source, node) not in hop_counts
            }
            hop_counts |= {(client, source, node): hops for node in frontier}
    return hop_counts


@pytest.mark.parametrize("seed", SEEDS)
def test_shortest_paths_match_a_breadth_first_search(spark, seed):
    edges = random_edges(seed)
    expected = [
        (*path, hops) for path, hops in distances(edges).items() if path[1] != path[2]
    ]
    paths = graph.shortest_paths(table(spark, EDGE_SCHEMA, edges))
    assert multiset(paths, *graph.EDGE_COLUMNS, "hops") == multiset(expected)


@pytest.mark.parametrize("seed", SEEDS)
def test_longest_paths_match_repeated_relaxation(spark, seed):
    edges = random_edges(seed)
    depths = defaultdict(int)
    for client, source, target in edges * (3 * len(edges)):
        depths[client, target] = max(
            depths[client, target], depths.get((client, source), 0) + 1
        )
    expected = [
        (*node, depth if depth <= len(edges) else None)
        for node, depth in depths.items()
    ]
    assert multiset(graph.longest_paths(table(spark, EDGE_SCHEMA, edges))) == multiset(
        expected
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_connected_components_match_undirected_reachability(spark, seed):
    edges, roots = random_edges(seed), {}
    for client, node, reachable_node in distances(
        edges + [(client, b, a) for client, a, b in edges]
    ):
        roots[client, node] = min(roots.get((client, node), node), reachable_node)
    expected = [
        (client, node, root) for (client, node), root in roots.items() if node != root
    ]
    assert multiset(
        graph.connected_components(table(spark, EDGE_SCHEMA, edges))
    ) == multiset(expected)
