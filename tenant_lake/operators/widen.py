"""Convert records with dynamic keys to and from wide tables with one typed column per key.

A wide table can have any number of logical columns, but Spark plans and Parquet footers cannot. A
write therefore promotes at most ``MAX_COLUMNS`` keys to physical columns and stores the rest as
variants in the ``rare_fields`` overflow map. This only affects storage:
:func:`describe_source_columns`, :func:`column_profiles` and :func:`select_key_columns` return the
same type and values for a key regardless of where it is stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    struct,
    transform_values,
    when,
    zeroifnull,
)

from tenant_lake.functions import variants as V
from tenant_lake.operators import catalogue
from tenant_lake.operators.catalogue import ValueType
from tenant_lake.operators.joins import fan_out_join, join_on
from tenant_lake.session import stage
from tenant_lake.sources.schemas import (
    RARE_FIELDS_COLUMN,
    SOURCE_KEY,
    allocate_column_name,
    source_column,
    source_fields,
)

MAX_COLUMNS = 2000


def widen_records(rows: DataFrame) -> DataFrame:
    """Expand ``fields``, a map of JSON values, into one typed column per key found in any row.

    A column is inferred as boolean, bigint or double if all its values fit that type. Otherwise it
    falls back to string, with non-string values kept as JSON text. Type inference needs an extra
    pass over ``rows``, so pass a materialized DataFrame.
    """
    tenant_cols = ["client"] if "client" in rows.columns else []
    key_types, has_overflow = plan_column_layout(
        catalogue.explode_key_types(rows, *tenant_cols)
    )
    columns = {
        key: V.cast(col("fields")[key], data_type)
        for key, data_type in key_types.items()
    }
    return _unpack_columns(rows, "fields", columns, has_overflow)


def widen_collections(rows: DataFrame) -> dict[str, DataFrame]:
    """Build one wide table per collection, with that collection's attributes as columns."""
    key_type_cols = explode("attributes.key").alias("key"), lit(
        ValueType.STRING.value
    ).alias("types")
    key_usage = rows.select("collection_name", "client", *key_type_cols)
    layouts = catalogue.collect_top_keys(key_usage, MAX_COLUMNS, ["collection_name"])
    attribute_maps = rows.withColumn("attributes", map_from_entries("attributes"))
    return {
        collection: _unpack_columns(
            attribute_maps.filter(col("collection_name") == collection),
            "attributes",
            {key: col("attributes")[key] for key in key_types},
            has_overflow,
        )
        for (collection,), (key_types, has_overflow) in sorted(layouts.items())
    }


def plan_column_layout(key_usage: DataFrame) -> tuple[dict[str, str], bool]:
    """Return the types of the keys to promote to columns, and whether any other keys overflow."""
    return catalogue.collect_top_keys(key_usage, MAX_COLUMNS).get((), ({}, False))


def source_columns(
    columns: Mapping[str, Column], reserved_names: Iterable[str]
) -> list[Column]:
    """Alias each key's column to a safe name that does not collide with ``reserved_names``."""
    used_names = {name.lower() for name in reserved_names}
    # When keys differ only in case, the lowercase one sorts first and keeps its name.
    keys = sorted(columns, key=lambda key: (key.lower(), key.swapcase()))
    return [
        columns[key].alias(
            allocate_column_name(key, used_names), metadata={SOURCE_KEY: key}
        )
        for key in keys
    ]


def describe_source_columns(wide_df: DataFrame) -> DataFrame:
    """Return the ``key`` and ``column_type`` of every source column in a wide table."""
    return catalogue.build_key_catalogue(_compute_key_stats(wide_df, [])).drop(
        "use_count"
    )


def column_profiles(wide_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile every source column per group, including columns that are all null in that group.
    Returns ``column_name``, ``column_type``, the group's ``row_count`` and the non-null ``filled_count``.
    """
    stats = _compute_key_stats(wide_df, group_cols)
    if RARE_FIELDS_COLUMN in wide_df.columns:
        stats = stage(stats)
        cross_join_key = lit(0).alias("_all")
        groups = stage(
            wide_df.groupBy(*group_cols).agg(
                count("*").alias("row_count"), cross_join_key
            )
        )
        keys = stage(
            stats.groupBy("key").agg(bit_or("types").alias("types"), cross_join_key)
        )
        non_null_counts = stats.groupBy(*group_cols, "key").agg(
            F.sum("filled_count").alias("filled_count")
        )
        stats = join_on(
            fan_out_join(groups, keys, ["_all"]),
            non_null_counts,
            [*group_cols, "key"],
            "left",
        )
    else:
        stats = stats.withColumn("types", col("laid_out_as"))
    return stats.select(
        *group_cols,
        col("key").alias("column_name"),
        catalogue.column_type(col("types")).alias("column_type"),
        "row_count",
        zeroifnull("filled_count").alias("filled_count"),
    )


def select_key_columns(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the base columns plus a typed column per key; missing keys default to string type."""
    key_types = dict(
        describe_source_columns(wide_df).filter(col("key").isin(list(keys))).collect()
    )
    columns = {
        key: source_column(wide_df, key, key_types.get(key, "string")) for key in keys
    }
    excluded_cols = {
        RARE_FIELDS_COLUMN,
        *(field.name for field in source_fields(wide_df).values()),
    }
    base_cols = [name for name in wide_df.columns if name not in excluded_cols]
    return wide_df.select(*base_cols, *source_columns(columns, base_cols))


def source_values(wide_df: DataFrame, data_type: str = "string") -> Column:
    """Return a row's source fields as a (key, value) array with string or ``variant`` values."""
    pairs = (
        struct(lit(key).alias("key"), col(field.name).cast(data_type).alias("value"))
        for key, field in source_fields(wide_df).items()
    )
    values = array(*pairs).cast(f"array<struct<key:string,value:{data_type}>>")
    if RARE_FIELDS_COLUMN not in wide_df.columns:
        return values
    overflow = transform_values(
        RARE_FIELDS_COLUMN, lambda _, value: V.cast(value, data_type)
    )
    return concat(values, coalesce(map_entries(overflow), array()))


def filled_count(wide_df: DataFrame) -> Column:
    """Count the non-null source columns in each row of a wide table."""
    return array_size(array_compact(source_values(wide_df)["value"]))


def _compute_key_stats(wide_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute non-null counts and value types per group, key and storage (column or overflow map)."""

    def build_stats_struct(key: str, col_name: str, type_mask: int) -> Column:
        non_null_count = count(col_name)
        observed_types = when(non_null_count > 0, type_mask).otherwise(0)
        return struct(
            lit(key), observed_types, lit(type_mask), non_null_count, count("*")
        )

    stats_array = array(
        *(
            build_stats_struct(
                key, field.name, ValueType[field.dataType.simpleString().upper()].value
            )
            for key, field in source_fields(wide_df).items()
        )
    ).cast(
        "array<struct<key:string,types:int,laid_out_as:int,filled_count:long,row_count:long>>"
    )
    column_stats = (
        wide_df.groupBy(*group_cols)
        .agg(stats_array.alias("columns"))
        .select(*group_cols, inline("columns"))
    )
    if RARE_FIELDS_COLUMN not in wide_df.columns:
        return column_stats
    key_usage = catalogue.explode_key_types(
        wide_df.select(*group_cols, col(RARE_FIELDS_COLUMN).alias("fields")),
        *group_cols,
    )
    non_null_count = count_if(col("types") != 0).alias("filled_count")
    overflow_stats = key_usage.groupBy(*group_cols, "key").agg(
        bit_or("types").alias("types"), non_null_count
    )
    return column_stats.unionByName(overflow_stats, allowMissingColumns=True)


def _unpack_columns(
    rows: DataFrame, map_col: str, columns: Mapping[str, Column], has_overflow: bool
) -> DataFrame:
    if has_overflow:
        overflow = map_filter(map_col, lambda key, _: ~key.isin(list(columns)))
        rows = rows.withColumn(RARE_FIELDS_COLUMN, overflow.cast("map<string,variant>"))
    base_cols = [name for name in rows.columns if name != map_col]
    return rows.select(*base_cols, *source_columns(columns, base_cols))
