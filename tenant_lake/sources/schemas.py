"""Column mapping for arbitrary JSON keys, and schema evolution across runs.

A JSON key can be any string, may differ from another only in case, and may change type. A column
derived from a key therefore stores that key in its metadata. The column is named after the key if
that name is valid and unused; otherwise it gets a sanitized name with a hash suffix.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tenant_lake.functions import variants as V

SOURCE_KEY = "source_key"

# Reserved names: the load partition column, and the map of keys that are not expanded into columns.
# Columns derived from JSON keys must not use them.
LOAD_NO = "load_no"
RARE_FIELDS_COLUMN = "rare_fields"


def source_key(field: StructField) -> str | None:
    """Return the JSON key a column was derived from, or None for library-defined columns."""
    return field.metadata.get(SOURCE_KEY)


def source_fields(df: DataFrame) -> dict[str, StructField]:
    """Map each source JSON key to the field derived from it."""
    return {
        source_key(field): field for field in df.schema if source_key(field) is not None
    }


def source_column(df: DataFrame, key: str, data_type: str | None = None) -> Column:
    """Return this exact key's values from its column or the rare fields map, or null if absent.

    ``data_type`` defaults to the type of the key's column, or string if it has no column.
    """
    field = source_fields(df).get(key)
    data_type = data_type or (field.dataType.simpleString() if field else "string")
    column = (col(field.name) if field else lit(None)).try_cast(data_type)
    if RARE_FIELDS_COLUMN not in df.columns:
        return column
    return coalesce(column, V.cast(col(RARE_FIELDS_COLUMN)[key], data_type))


def allocate_column_name(key: str, used_names: set[str]) -> str:
    """Choose a unique column name for ``key`` and add it to the lowercase set ``used_names``."""
    used_names |= {LOAD_NO, RARE_FIELDS_COLUMN}
    name, attempt = key, 0
    while (
        not re.fullmatch(r"[A-Za-z]\w{0,99}", name, re.ASCII)
        or name.lower() in used_names
    ):
        attempt += 1
        name = _sanitise_name(key, attempt)
    used_names.add(name.lower())
    return name


def safe_folder_name(name: str) -> str:
    """Return a directory name that avoids collisions, even on case-insensitive file systems."""
    return (
        name
        if re.fullmatch(r"[a-z][a-z0-9]{0,99}", name)
        else _sanitise_name(name, 0).lower()
    )


def _sanitise_name(text: str, attempt: int) -> str:
    stem = "_".join(re.findall(r"[A-Za-z][A-Za-z0-9]*", text))[:60] or "x"
    return f"{stem}_{hashlib.sha256(f'{attempt}:{text}'.encode()).hexdigest()[:12]}"


def conform_to_schema(
    df: DataFrame, table_schema: StructType
) -> tuple[DataFrame, StructType]:
    """Return ``df`` renamed to match ``table_schema``, and that schema with any new columns added.

    A key whose type has changed gets an additional column, since files with conflicting types
    cannot be read together. :func:`merge_retyped_columns` merges these columns on read.
    """
    fields_by_name = {
        field.name: field for field in table_schema if source_key(field) is None
    }
    fields_by_source = {
        (source_key(field), field.dataType): field for field in table_schema
    }
    used_names = {field.name.lower() for field in table_schema}
    used_names |= {
        field.name.lower() for field in df.schema if source_key(field) is None
    }
    names, new_fields = [], []
    for field in df.schema:
        key = source_key(field)
        target = (
            fields_by_name.get(field.name)
            if key is None
            else fields_by_source.get((key, field.dataType))
        )
        if target is None:
            name = field.name if key is None else allocate_column_name(key, used_names)
            target = StructField(name, field.dataType, True, field.metadata)
            new_fields.append(target)
        elif target.dataType.simpleString() != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is stored as {target.dataType}, not {field.dataType}"
            )
        names.append(target.name)
    return df.toDF(*names), StructType([*table_schema, *new_fields])


def common_type(types: Iterable[DataType]) -> DataType:
    """Return the shared type if all match, double if all are numeric, and string otherwise."""
    distinct = set(types)
    if len(distinct) == 1:
        return distinct.pop()
    return (
        DoubleType()
        if all(isinstance(dtype, NumericType) for dtype in distinct)
        else StringType()
    )


def merge_retyped_columns(df: DataFrame) -> DataFrame:
    """Coalesce columns that store the same JSON key under different types into one column."""
    fields_by_key: dict[str, list[StructField]] = {}
    for field in df.schema:
        if source_key(field) is not None:
            fields_by_key.setdefault(source_key(field), []).append(field)
    for first, *others in (group for group in fields_by_key.values() if len(group) > 1):
        data_type = common_type(field.dataType for field in (first, *others))
        merged = coalesce(
            *(col(field.name).cast(data_type) for field in (first, *others))
        )
        df = df.withColumn(first.name, merged).withMetadata(first.name, first.metadata)
        df = df.drop(*(field.name for field in others))
    return df


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in fields
    )
    return spark.range(1).select(*null_cols).limit(0)
