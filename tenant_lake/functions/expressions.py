"""Helpers that evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    posexplode,
    posexplode_outer,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns while blocking predicate pushdown, so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression, so a document
    would be parsed once per reference. The generator used here acts as a pushdown barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def explode_with_index(
    rows: DataFrame,
    array_col: str,
    index_col: str,
    element_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode an array column into (index, element) rows; ``outer`` keeps rows with empty arrays.

    The array is dropped in the same projection, since Spark would otherwise copy it into every row.
    """
    explode = posexplode_outer if outer else posexplode
    other_cols = [name for name in rows.columns if name != array_col]
    return rows.select(*other_cols, explode(array_col).alias(index_col, element_col))
