"""Count the rows each filter removes under every possible filter order.

Five filters have 32 subsets. Each document is encoded as a 32-bit *survival bitmask*, where bit s
is set if it passes every filter in subset s. Summing each bit position over the documents gives the
survivor count of every subset, and all metrics derive from differences of those counts. The corpus
is therefore scanned once, and only 32 counts per part and label are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    lit,
    map_from_arrays,
    transform,
    when,
)

from tenant_lake.llm.arrays import list_array, run_offsets
from tenant_lake.llm.runtime import configure_session

MAX_FILTERS = 5
WORD_BITS = 2**MAX_FILTERS


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with that step's ``filter`` name.

    ``fail_conditions`` maps one to five filter names to the condition that removes a row.
    ``filter_order`` joins the names with ``separator``. These row counts are reported per part,
    including zeros:

    ================ ============================================================================
    ``kept``         rows remaining after this step
    ``removed``      rows removed at this step
    ``redundant``    rows that fail this filter but were removed earlier
    ``unique_fails`` rows that fail only this filter
    ``<label>_lost`` rows removed at this step that match that condition in ``labels``
    ``shapley``      this filter's ``removed`` summed over all orders; divide by the number of
                     orders to get its Shapley value
    ================ ============================================================================

    Null conditions are treated as false, and a null part as an empty string. Duplicate rows are
    counted individually. Input columns are not passed through, so names cannot collide. Empty input
    produces empty output.
    """
    names, labels = list(fail_conditions), dict(labels or {})
    survivors = count_subset_survivors(
        df, list(fail_conditions.values()), part, list(labels.values())
    )
    prior_filters = col("before")
    current_filter = col("own")
    all_filters = 2 ** len(names) - 1

    def count_kept(subset: Column | int, label_index: int = 0) -> Column:
        return col("survivors")[label_index * WORD_BITS + subset]

    def count_removed(label_index: int = 0) -> Column:
        return count_kept(prior_filters, label_index) - count_kept(
            prior_filters + current_filter, label_index
        )

    def compute_shapley(filter_bit: int) -> Column:
        return sum(
            factorial(subset.bit_count())
            * factorial(len(names) - subset.bit_count() - 1)
            * (count_kept(subset) - count_kept(subset | filter_bit))
            for subset in range(all_filters)
            if not subset & filter_bit
        )

    shapley_totals = array(*(compute_shapley(1 << i) for i in range(len(names))))
    part_stats = survivors.withColumn(
        "shares", map_from_arrays(lit(names), shapley_totals)
    )
    steps = part_stats.select("*", inline(_enumerate_filter_steps(len(names))))
    ordered_names = transform("order", lambda i: lit(names)[i])
    return steps.withColumn("filter", element_at(ordered_names, col("step"))).select(
        "part",
        array_join(ordered_names, separator).alias("filter_order"),
        "step",
        count_kept(prior_filters + current_filter).alias("kept"),
        count_removed().alias("removed"),
        (count_kept(0) - count_kept(current_filter) - count_removed()).alias(
            "redundant"
        ),
        (count_kept(all_filters - current_filter) - count_kept(all_filters)).alias(
            "unique_fails"
        ),
        *(count_removed(i).alias(f"{label}_lost") for i, label in enumerate(labels, 1)),
        col("shares")[col("filter")].alias("shapley"),
        "filter",
    )


def count_subset_survivors(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count each subset's ``survivors`` per ``part``: 32 counts for all rows, then 32 per label.

    Subset s contains filter i if bit i of s is set. Counts are pre-aggregated map-side, so a part
    that contains most of the corpus does not skew the shuffle.
    """
    configure_session(df.sparkSession)
    bitmask = survival_bitmask(fail_conditions)
    bitmasks = [bitmask, *(when(label, bitmask).otherwise(0) for label in labels)]
    n_counts = len(bitmasks) * WORD_BITS

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = batch.column(0).dictionary_encode()
            order = np.argsort(parts.indices.to_numpy())
            sorted_masks = np.column_stack(batch.columns[1:]).astype(np.uint32)[order]
            offsets = run_offsets(parts.indices.to_numpy()[order])
            counts = np.ravel(
                [
                    positional_popcount(sorted_masks[start:end])
                    for start, end in pairwise(offsets)
                ]
            )
            part_counts = list_array(counts, np.arange(len(offsets)) * n_counts)
            yield pa.record_batch({"part": parts.dictionary, "counts": part_counts})

    encoded = df.select(
        coalesce(part.cast("string"), lit("")).alias("part"),
        *(mask.alias(f"word_{i}") for i, mask in enumerate(bitmasks)),
    )
    totals = array(*(F.sum(col("counts")[i]) for i in range(n_counts)))
    partial_counts = encoded.mapInArrow(
        pre_aggregate, "part string, counts array<bigint>"
    )
    return partial_counts.groupBy("part").agg(totals.alias("survivors"))


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Build a row's survival bitmask: a failed filter clears the bits of subsets containing it."""
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters.")

    def build_exclusion_mask(filter_index: int) -> int:
        return sum(
            1 << subset for subset in range(WORD_BITS) if not subset >> filter_index & 1
        )

    masks = (
        when(condition, build_exclusion_mask(i)).otherwise(2**WORD_BITS - 1)
        for i, condition in enumerate(fail_conditions)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count set bits per position in each column of 32-bit words (Klarqvist et al., 2021).

    A carry-save adder reduces three words to a sum of the same weight and a carry of twice that
    weight, across all 32 positions at once. At most two words per weight remain to be unpacked.
    """
    counts = np.zeros((words.shape[1], WORD_BITS), np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c, remainder = np.split(
                words, [n_triples, 2 * n_triples, 3 * n_triples]
            )
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            words = np.concatenate([partial_sum ^ c, remainder])
        counts += weight * (words[:, :, None] >> np.arange(WORD_BITS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _enumerate_filter_steps(n_filters: int) -> Column:
    """List every step of every order, with current (``own``) and prior (``before``) filter bits."""
    steps = (
        f"named_struct('order', array({', '.join(map(str, order))}), 'step', {position + 1}, "
        f"'own', {1 << filter_index}, 'before', {sum(1 << i for i in order[:position])})"
        for order in permutations(range(n_filters))
        for position, filter_index in enumerate(order)
    )
    return expr(f"array({', '.join(steps)})")
