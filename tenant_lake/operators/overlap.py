"""Exact set similarity and overlap joins that avoid an all-pairs comparison.

The input is distinct (``scope`` columns, ``owner``, ``token``) rows that define each owner's token
set. No set is ever collected into a single row or sorted by a single task.

The threshold joins use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With tokens
ordered by ascending frequency, two sets that share k tokens must share one that is not among the
last k - 1 of either. Candidate pairs are generated only from these prefix tokens, so a token that
appears in nearly every set generates no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    stack,
    when,
    xxhash64,
)

from tenant_lake.operators.joins import fan_out_join, join_on
from tenant_lake.operators.ranking import number_rows, top_n_per_group
from tenant_lake.session import materialize

PAIR_KEY = ["owner_a", "owner_b"]

_BLOCKS_PER_FREQUENCY = 256
_BITS = 64


def find_similar_sets(
    sets: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with Jaccard ``similarity`` of at least ``threshold``.

    ``shared`` is the intersection size. Identical sets are deduplicated before the search and
    expanded back to their owners in the output.
    """
    sets = materialize(sets)
    set_groups = materialize(_group_identical_sets(sets, scope))
    leaders = set_groups.filter(col("owner") == col("leader")).drop("leader")
    tokens = materialize(join_on(sets, leaders, [*scope, "owner"]))

    candidates = _similarity_candidates(tokens, scope, threshold)
    similar_pairs = (
        join_on(
            candidates, _side(tokens.drop("size"), "a", "owner"), [*scope, "owner_a"]
        )
        .join(_side(tokens, "b", "owner"), [*scope, "owner_b", "token"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select(
            *scope, *PAIR_KEY, "shared", (col("sizes") - col("shared")).alias("union")
        )
        .filter(
            col("shared") * threshold.denominator >= col("union") * threshold.numerator
        )
    )
    self_pairs = leaders.select(*scope, "owner", "owner", "size", "size")

    def get_group_members(side: str) -> DataFrame:
        leader = col("leader").alias(f"owner_{side}")
        owner = col("owner").alias(side)
        return set_groups.select(*scope, leader, owner)

    left_expanded = materialize(
        join_on(
            get_group_members("a"), similar_pairs.union(self_pairs), [*scope, "owner_a"]
        )
    )
    return (
        fan_out_join(left_expanded, get_group_members("b"), [*scope, "owner_b"])
        .filter((col("owner_a") != col("owner_b")) | (col("a") < col("b")))
        .select(
            *scope,
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            "shared",
            (col("shared") / col("union")).alias("similarity"),
        )
    )


def top_k_similar_sets(
    sets: DataFrame, scope: Sequence[str], count: int, min_shared: int
) -> DataFrame:
    """Return the top ``count`` neighbors of each ``owner_a``, ranked by Jaccard ``similarity``.

    Pairs must share at least ``min_shared`` tokens. Ties in ``rank`` are broken by the larger
    intersection (``shared``), then by ascending owner.

    A *hub* is a high-frequency token, and pairing all of its owners would blow up the join. Among
    owners with the same hubs, the smallest sets score highest against any set that shares only
    hubs with them. Hubs therefore generate only those few candidates; any candidate that could
    outrank them is found through a rarer token.
    """
    owner_key = [*scope, "owner"]
    is_rare = col("hub") == 0
    shared = col("shared")
    sets = materialize(_with_hub_bits(materialize(sets), scope))
    owner_stats = materialize(
        sets.groupBy(*owner_key).agg(
            F.count("*").alias("size"), bit_or("hub").alias("hubs")
        )
    )
    hub_owners = owner_stats.filter(bit_count("hubs") >= min_shared)
    smallest_sets = top_n_per_group(
        hub_owners, [*scope, "hubs"], ["size", "owner"], count + 1, "rank"
    )
    candidate_tokens = materialize(
        sets.filter(is_rare).union(
            join_on(sets.filter(~is_rare), smallest_sets, owner_key, "left_semi")
        )
    )
    join_sides = _side(sets.drop("hub"), "a", "owner"), _side(
        candidate_tokens, "b", "owner"
    )
    a, b = col("owner_a"), col("owner_b")
    pairs = (
        fan_out_join(*join_sides, [*scope, "token"])
        .filter(when(is_rare, a < b).otherwise(a != b))
        .groupBy(*scope, least(a, b).alias("owner_a"), greatest(a, b).alias("owner_b"))
        .agg(count_if(is_rare).alias("rare"))
    )
    for side in "ab":
        side_stats = _side(owner_stats, side, "owner", "size", "hubs")
        pairs = join_on(pairs, side_stats, [*scope, f"owner_{side}"])
    shared_hubs = bit_count(col("hubs_a").bitwiseAND(col("hubs_b")))
    similarity = shared / (col("size_a") + col("size_b") - shared)
    symmetric_pairs = stack(lit(2), a, b, b, a).alias(*PAIR_KEY)
    scored_pairs = (
        pairs.withColumn("shared", col("rare") + shared_hubs)
        .filter(shared >= min_shared)
        .select(*scope, symmetric_pairs, shared, similarity.alias("similarity"))
    )
    rank_order = [desc("similarity"), desc("shared"), "owner_b"]
    return top_n_per_group(scored_pairs, [*scope, "owner_a"], rank_order, count, "rank")


def overlap_counts(sets: DataFrame, scope: Sequence[str], min_shared: int) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` whose ``shared`` count is at least ``min_shared``."""
    sets = materialize(sets)
    prefixes, tails = _split_frequent_tokens(sets, scope, min_shared - 1)
    prefix_counts = materialize(
        _self_join_on_token(prefixes, scope).groupBy(*scope, *PAIR_KEY).count()
    )
    tail_matches = _shared_tail_tokens(prefix_counts.drop("count"), sets, tails, scope)
    return (
        prefix_counts.union(tail_matches.select(*scope, *PAIR_KEY, lit(1)))
        .groupBy(*scope, *PAIR_KEY)
        .agg(F.sum("count").alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def overlap_tokens(sets: DataFrame, scope: Sequence[str], min_shared: int) -> DataFrame:
    """Return one row per shared ``token`` for each pair in :func:`overlap_counts`."""
    sets = materialize(sets)
    prefixes, tails = _split_frequent_tokens(sets, scope, min_shared - 1)
    prefix_matches = materialize(_self_join_on_token(prefixes, scope))
    candidates = prefix_matches.drop("token").distinct()
    matches = prefix_matches.unionByName(
        materialize(_shared_tail_tokens(candidates, sets, tails, scope))
    )
    qualifying_pairs = (
        matches.groupBy(*scope, *PAIR_KEY).count().filter(col("count") >= min_shared)
    )
    return join_on(matches, qualifying_pairs, [*scope, *PAIR_KEY], "left_semi")


def _side(rows: DataFrame, side: str, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{side}" for name in names})


def _with_frequency(sets: DataFrame, scope: Sequence[str]) -> DataFrame:
    frequencies = sets.groupBy(*scope, "token").agg(F.count("*").alias("frequency"))
    return join_on(sets, frequencies, [*scope, "token"])


def _with_hub_bits(sets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add a ``hub`` bitmask: a unique bit for each hub token in a scope, and 0 for other tokens.

    Hubs are the most frequent tokens whose self-join would produce more rows than their scope has.
    """
    frequency = col("count")
    frequencies = sets.groupBy(*scope, "token").count()
    totals = sets.groupBy(*scope).agg(F.count("*").alias("total"))
    frequent_tokens = join_on(
        frequencies, totals, scope, "left_semi", frequency > sqrt("total")
    )
    hub_bit = call_function("shiftleft", lit(1).cast("bigint"), col("rank") - 1)
    hubs = top_n_per_group(
        frequent_tokens, scope, [frequency.desc(), "token"], _BITS, "rank"
    )
    hubs = hubs.select(*scope, "token", hub_bit.alias("hub"))
    return join_on(sets, hubs, [*scope, "token"], "left").fillna(0, ["hub"])


def _group_identical_sets(sets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each owner's set ``size`` and ``leader``, the lowest owner with an identical set.

    Sets are compared by size and an order-independent 192-bit sum of token hashes.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "token").cast("decimal(20,0)")) for seed in range(3)
    ]
    signatures = sets.groupBy(*scope, "owner").agg(
        F.count("*").alias("size"), concat_ws(",", *hash_sums).alias("signature")
    )
    signature_key = [*scope, "size", "signature"]
    leaders = signatures.groupBy(*signature_key).agg(F.min("owner").alias("leader"))
    return join_on(signatures, leaders, signature_key).drop("signature")


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    """Return the ceiling of ``share * size``."""
    return floor((size * share.numerator + share.denominator - 1) / share.denominator)


def _similarity_candidates(
    tokens: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that share a prefix token, with the sum of their set ``sizes``.

    The smaller set uses a shorter prefix. Positional filtering requires enough tokens from the
    matching token onward to reach the minimum overlap (Xiao, Wang, Lin and Yu, WWW 2008).
    """
    block = col("frequency") * _BLOCKS_PER_FREQUENCY + pmod(
        xxhash64("token"), lit(_BLOCKS_PER_FREQUENCY)
    )
    tokens_with_frequency = materialize(_with_frequency(tokens, scope))
    ranked = number_rows(
        tokens_with_frequency, [*scope, "owner"], block, ["token"], "rank"
    )
    prefixes = materialize(
        ranked.withColumn("rest", col("size") - col("rank"))
        .filter(
            (col("frequency") > 1)
            & (col("rest") >= _ceil_fraction(threshold, col("size")))
        )
        .select(*scope, "token", "owner", "size", "rest")
    )
    overlap_ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.filter(
        col("rest") >= _ceil_fraction(2 * overlap_ratio, col("size"))
    )
    size_sum = col("size_a") + col("size_b")
    is_smaller = (col("size_a") < col("size_b")) | (
        (col("size_a") == col("size_b")) & (col("owner_a") < col("owner_b"))
    )
    side_cols = ("owner", "size", "rest")
    return (
        fan_out_join(
            _side(short_prefixes, "a", *side_cols),
            _side(prefixes, "b", *side_cols),
            [*scope, "token"],
        )
        .filter(
            is_smaller
            & (least("rest_a", "rest_b") >= _ceil_fraction(overlap_ratio, size_sum))
        )
        .select(*scope, *PAIR_KEY, size_sum.alias("sizes"))
        .distinct()
    )


def _split_frequent_tokens(
    sets: DataFrame, scope: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split each set into prefix rows and a ``tail`` array of its ``count`` most frequent tokens."""
    owner_key = [*scope, "owner"]
    frequency_desc = [desc("frequency"), desc("token")]
    top_tokens = top_n_per_group(
        _with_frequency(sets, scope), owner_key, frequency_desc, count, "rank"
    )
    tails = materialize(
        top_tokens.groupBy(*owner_key).agg(collect_list("token").alias("tail"))
    )
    prefixes = join_on(
        sets, tails, owner_key, "left_anti", array_contains("tail", col("token"))
    )
    return materialize(prefixes), tails


def _self_join_on_token(prefixes: DataFrame, scope: Sequence[str]) -> DataFrame:
    joined = fan_out_join(
        _side(prefixes, "a", "owner"), _side(prefixes, "b", "owner"), [*scope, "token"]
    )
    return joined.filter(col("owner_a") < col("owner_b"))


def _shared_tail_tokens(
    pairs: DataFrame, sets: DataFrame, tails: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each pair's shared tokens that appear in at least one owner's ``tail``."""
    for side in "ab":
        pairs = join_on(
            pairs, _side(tails, side, "owner", "tail"), [*scope, f"owner_{side}"]
        )
    probes = pairs.withColumn("token", explode(array_union("tail_a", "tail_b")))
    probe_owner = when(array_contains("tail_a", col("token")), col("owner_b"))
    probes = probes.select(
        *scope, *PAIR_KEY, "token", probe_owner.otherwise(col("owner_a")).alias("owner")
    )
    return join_on(probes, sets, [*scope, "owner", "token"], "left_semi").drop("owner")
