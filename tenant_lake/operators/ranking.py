"""Per-group top-N, row numbering and prefix sums that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

Ordering = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Ordering, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle, so each input task emits at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Ordering,
    **values: Column,
) -> DataFrame:
    """Add per-group exclusive prefix sums of ``values``, ordered by ``block`` and then ``order``.

    Rows are sorted only within their block; the group-wide window sums just one total per block.
    Keys, blocks and values must not be null. ``rows`` is read twice.
    """

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    rows = rows.withColumn("_block", block)
    block_key = [*keys, "_block"]
    group_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*block_key).orderBy(*order)
    totals = rows.groupBy(*block_key).agg(
        *(F.sum(col).alias(name) for name, col in values.items())
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, group_window) for name in values}
    )
    sums = {
        name: F.col(name) + sum_preceding(col, block_window)
        for name, col in values.items()
    }
    return rows.join(offsets, block_key).withColumns(sums).drop("_block")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Ordering,
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``block`` and then ``order``."""
    return with_prefix_sums(rows, keys, block, order, **{output_col: lit(1)})
