"""Distributed schema inference: the keys of semi-structured records and the type of each.

The value types observed for a key form a bitmask, which is aggregated with a bitwise OR. The
bitmask determines a single column type that can represent all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    schema_of_variant,
    when,
)

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let
from tenant_lake.operators.ranking import top_n_per_group


class ValueType(IntFlag):
    BOOLEAN = auto()
    BIGINT = auto()
    DOUBLE = auto()
    DATE = auto()
    TIMESTAMP = auto()
    STRING = auto()
    # An integer that would lose precision as a double.
    WIDE_BIGINT = auto()


# The value types each column type can represent. Any other combination, or none, maps to string.
_COLUMN_TYPES = {
    "boolean": ValueType.BOOLEAN,
    "bigint": ValueType.BIGINT | ValueType.WIDE_BIGINT,
    "double": ValueType.BIGINT | ValueType.DOUBLE,
    "date": ValueType.DATE,
    "timestamp": ValueType.TIMESTAMP,
}


def value_type(value: Column) -> Column:
    """Return the ``ValueType`` of a variant: 0 for null, ``STRING`` for arrays and objects."""
    is_integer = schema_of_variant(value) == "BIGINT"
    numeric_type = when(is_integer, ValueType.BIGINT.value).otherwise(
        ValueType.DOUBLE.value
    )
    return let(
        V.json_type(value),
        lambda json_type: when(json_type == "number", numeric_type)
        .when(json_type == "boolean", ValueType.BOOLEAN.value)
        .when(json_type != "null", ValueType.STRING.value)
        .otherwise(0),
    )


def column_type(type_mask: Column) -> Column:
    """Return the name of the narrowest column type that covers a bitmask of value types."""
    type_name = when(type_mask == 0, "string")
    for candidate, allowed in _COLUMN_TYPES.items():
        type_name = type_name.when(
            type_mask.bitwiseOR(allowed.value) == allowed.value, candidate
        )
    return type_name.otherwise("string")


def explode_key_types(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the variant map ``fields`` into one (key, types) row per entry."""
    exploded = df.select(*passthrough_cols, explode("fields"))
    return exploded.select(
        *passthrough_cols, "key", value_type(col("value")).alias("types")
    )


def build_key_catalogue(key_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``column_type`` and ``use_count`` per ``key`` for each table identified by ``by``."""
    return key_types.groupBy(*by, "key").agg(
        column_type(bit_or("types")).alias("column_type"), count("*").alias("use_count")
    )


def collect_top_keys(
    key_types: DataFrame, limit: int, by: Sequence[str] = ()
) -> dict[tuple, tuple[dict[str, str], bool]]:
    """Collect the types of up to ``limit`` keys per table, and whether the list was truncated.

    Over the limit, keys are selected round-robin across tenants, most frequent first, so a tenant
    with many keys cannot crowd out the others.
    """

    def collect_ranked(
        catalogue: DataFrame, *priority_cols: str
    ) -> dict[tuple, list[tuple[str, str]]]:
        order_by = [*priority_cols, desc("use_count"), "key"]
        if by:
            ranked = top_n_per_group(
                catalogue, by, order_by, limit + 1, "rank"
            ).collect()
            rows = sorted(ranked, key=lambda row: row["rank"])
        else:
            rows = catalogue.orderBy(*order_by).take(limit + 1)
        keys_by_table: dict[tuple, list[tuple[str, str]]] = {}
        for row in rows:
            table = tuple(row[name] for name in by)
            keys_by_table.setdefault(table, []).append((row["key"], row["column_type"]))
        return keys_by_table

    catalogue = build_key_catalogue(key_types, by)
    keys_by_table = collect_ranked(catalogue)
    if "client" in key_types.columns and any(
        len(keys) > limit for keys in keys_by_table.values()
    ):
        tenant_counts = key_types.groupBy(*by, "client", "key").count()
        tenant_ranks = top_n_per_group(
            tenant_counts, [*by, "client"], [desc("count"), "key"], limit + 1, "turn"
        )
        best_ranks = tenant_ranks.groupBy(*by, "key").agg(F.min("turn").alias("turn"))
        keys_by_table = collect_ranked(catalogue.join(best_ranks, [*by, "key"]), "turn")
    return {
        table: (dict(keys[:limit]), len(keys) > limit)
        for table, keys in keys_by_table.items()
    }
