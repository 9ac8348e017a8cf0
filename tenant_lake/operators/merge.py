"""Insert-only merges: the first version of a key is kept, and rows are never updated or deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NumericType

from tenant_lake.operators.joins import join_on, hint_shuffle_join
from tenant_lake.operators.ranking import first_row_per_group
from tenant_lake.sources.loads import AppendTable


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, filling missing columns with null and casting incompatible types to string."""
    dfs = list(dfs)
    types_by_column: dict[str, set[DataType]] = {}
    for field in (field for df in dfs for field in df.schema):
        types_by_column.setdefault(field.name, set()).add(field.dataType)
    conflicting_cols = {
        name
        for name, dtypes in types_by_column.items()
        if len({dtype.simpleString() for dtype in dtypes}) > 1
        and not all(isinstance(dtype, NumericType) for dtype in dtypes)
    }
    aligned = (
        df.withColumns(
            {n: col(n).cast("string") for n in conflicting_cols & set(df.columns)}
        )
        for df in dfs
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing`` (null-safe), keeping duplicates.

    Only the key columns of ``existing`` are read. They are deduplicated first, so a heavily
    repeated key is compared with each incoming row only once.
    """
    return join_on(
        incoming, hint_shuffle_join(existing.select(*key).distinct()), key, "left_anti"
    )


def merge_new_rows(
    existing: DataFrame | None, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union the existing rows with the incoming rows that have new keys, merging their schemas."""
    if existing is None:
        return incoming
    return union_by_name([existing, filter_new_rows(incoming, existing, key)])


def filter_not_in_table(
    table: AppendTable, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in the table, or all rows if it does not exist yet.

    If the table has an index on the key, the existing keys are neither shuffled nor sorted, but
    the incoming keys are read several times.
    """
    if not table.exists():
        return incoming
    index = table.index_on(key)
    if index is None:
        return filter_new_rows(incoming, table.read(), key)
    return index.unknown(incoming, table.without_replaced)


def insert_new(table: AppendTable, incoming: DataFrame, key: Sequence[str]) -> int:
    """Append rows with new keys to a table, creating it if needed, and return the inserted count.

    Loads are atomic, so a retry neither loses nor duplicates rows.
    """
    return table.append(filter_not_in_table(table, incoming, key))


def deduplicate_new_rows(
    table: AppendTable, incoming: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the first incoming row, by ``order_by``, for each key that is not in the table.

    Each task shuffles at most one row per key, regardless of skew. With an index only one shuffle
    is needed: each existing key is added to its group as a sentinel row that sorts first.
    """
    index = table.index_on(key)
    if index is None:
        return filter_not_in_table(
            table, first_row_per_group(incoming, key, order_by), key
        )
    existing_keys = index.known(incoming, table.without_replaced).withColumn(
        "_is_new", lit(False)
    )
    candidates = incoming.withColumn("_is_new", lit(True)).unionByName(
        existing_keys, True
    )
    return (
        first_row_per_group(candidates, key, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )
