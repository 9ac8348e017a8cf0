"""Distributed join helpers for null keys, skewed keys and substring matches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substr,
    to_json,
    xxhash64,
)

from tenant_lake.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 32
TILE_ROWS = 1000
SIEVE_WORDS = 2**19


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join.

    A null-safe join reshuffles both sides, even after an aggregation on the same keys. That plan
    lets adaptive query execution (AQE) split a skewed key across tasks, so also use this join when
    one tenant may dominate ``left``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), reduce(and_, predicates), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is small enough.

    AQE would make the same choice, but only after starting to shuffle the large side. Above
    ``max_bytes`` the join remains a regular shuffle join.
    """
    rows = materialize(rows)
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= max_bytes else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that a join input that grows with the data is never broadcast.

    Spark estimates the size of rows exploded from JSON from the compressed documents, minus pruned
    columns. It can therefore mistake millions of keys for a small table, even after a checkpoint.
    """
    return rows.hint("merge")


def prefilter_by_keys(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows``, without shuffling them, to those whose keys may be in ``build_side``.

    Broadcasts a single-hash Bloom filter of at most ``SIEVE_WORDS`` words. False positives increase
    as the filter fills up, so an exact join must follow. The keys must have the same types on both
    sides.
    """
    bit_position = pmod(xxhash64(*keys), lit(64 * SIEVE_WORDS))
    word_index = shiftright(bit_position, 6)
    bit_offset = (bit_position % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (bit_get("_bits", bit_offset) == 1)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to split them across tasks.

    A key with more than ``tile_rows`` rows on either side is split into a grid of tiles, each with
    about that many rows per side, and the tiles are distributed across the cluster. AQE cannot do
    this because it only sees the small input, not the large output. Both sides are read twice, so
    pass materialized DataFrames.
    """

    def count_tiles(side: str) -> Column:
        return ceil(count_if(col("_side") == side) / tile_rows).alias(f"_{side}_tiles")

    tagged_keys = left.select(*keys, lit("left").alias("_side")).union(
        right.select(*keys, lit("right"))
    )
    tile_counts = tagged_keys.groupBy(*keys).agg(
        count_tiles("left"), count_tiles("right")
    )
    tile_counts = broadcast_if_small(
        tile_counts.filter(col("_left_tiles") * col("_right_tiles") > 1)
    )
    salted_keys = [*keys, "_left_tile", "_right_tile"]

    def salt_and_repartition(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tiles, other_tiles = (
            coalesce(f"_{name}_tiles", lit(1)) for name in (side, other_side)
        )
        salted = join_on(rows, tile_counts, keys, "left").select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), own_tiles).alias(f"_{side}_tile"),
            explode(sequence(lit(0), other_tiles - 1)).alias(f"_{other_side}_tile"),
        )
        return salted.repartition(
            get_shuffle_partitions(rows.sparkSession), *salted_keys
        )

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_keys
    )
    return joined.drop("_left_tile", "_right_tile")


def containment_join(
    texts: DataFrame, text: str, search_terms: DataFrame, term_col: str
) -> DataFrame:
    """Return the distinct row pairs where column ``term_col`` is a substring of column ``text``.

    Each text is exploded into all substrings with the length of a search term, which turns the
    match into an equi-join. Cost scales with the sum of the input sizes rather than their product.
    Only the distinct lengths are collected, and their count is bounded by the longest term.
    """
    length_rows = search_terms.select(length(term_col)).dropna().distinct().collect()
    term_lengths = lit([row[0] for row in length_rows]).cast("array<int>")
    last_start = length(text) - col("_width") + 1
    substrings = (
        texts.withColumn("_width", explode(term_lengths))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .select(*texts.columns, substr(text, "_start", "_width").alias(term_col))
    )
    return substrings.join(search_terms, term_col).distinct()
