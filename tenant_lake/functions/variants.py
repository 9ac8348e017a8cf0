"""Strictly typed accessors for semi-structured JSON stored as ``variant`` values.

Spark's casts are lenient: they coerce ``7`` to ``"7"``. The jobs need the original JSON type,
so each accessor here returns null, or an empty array, on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    map_filter,
    schema_of_variant,
    to_json,
    transform_values,
    try_variant_get,
    when,
    zip_with,
)

from tenant_lake.functions.expressions import let

READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_END_SENTINEL = '["end of text"]'


def parse(text: Column) -> Column:
    """Parse JSON into a variant; return null unless the entire string is one valid value."""
    return _parse_strict(text, "variant")


def parse_elements(text: Column) -> Column:
    """Parse JSON into an array of variants; return null unless it is one valid array.

    Spark's 128 MiB variant limit then applies per element rather than to the whole document.
    """
    return _parse_strict(text, "array<variant>")


def parse_object(text: Column, members: str) -> Column:
    """Parse JSON into a struct of ``members``; return null unless it is one valid object.

    ``members`` lists the struct fields in DDL, such as ``rows: array<variant>``. An object too
    large for one variant is parsed field by field, so Spark's size limit applies to each part.
    """
    parsed_by_field = _parse_strict(
        text, f"struct<{members}, _end: variant>", f'{{"_end":{_END_SENTINEL}}}'
    )
    return coalesce(
        cast(parse(text), f"struct<{members}>"),
        let(parsed_by_field, lambda parsed: parsed.dropFields("_end")),
    )


def cast(value: Column, data_type: str, *keys: str) -> Column:
    """Cast the value at the path ``keys`` to ``data_type``; parts that cannot be cast become null."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), data_type
    )


def get(value: Column, *keys: str) -> Column:
    """Return the variant at ``keys``. A missing path yields SQL null; a JSON null does not."""
    return cast(value, "variant", *keys) if keys else value


def is_object(value: Column, *keys: str) -> Column:
    return cast(value, "struct<>", *keys).isNotNull()


def is_array(value: Column, *keys: str) -> Column:
    return cast(value, "array<struct<>>", *keys).isNotNull()


def is_false(value: Column, *keys: str) -> Column:
    return to_json(get(value, *keys)).eqNullSafe("false")


def string(value: Column, *keys: str) -> Column:
    """Return the JSON string at ``keys``, or null if the value is not a string."""
    is_string = schema_of_variant(get(value, *keys)) == "STRING"
    return when(is_string, cast(value, "string", *keys))


def identifier(value: Column, *keys: str) -> Column:
    """Return the JSON string at ``keys``, or null if the value is empty or not a string."""
    return when(cast(value, "string", *keys) != "", string(value, *keys))


def elements(value: Column, *keys: str) -> Column:
    """Return the elements of the array at ``keys``, or an empty array if the value is not an array."""
    return coalesce(cast(value, "array<variant>", *keys), array())


def length(value: Column, *keys: str) -> Column:
    """Return the length of the array at ``keys``, or 0 if the value is not an array."""
    size = array_size(cast(value, "array<struct<>>", *keys))
    return coalesce(size, lit(0)).cast("bigint")


def fields(value: Column) -> Column:
    """Return an object's fields as a map of variants sorted by key, or null for a non-object."""
    return cast(value, "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    scalar_type = let(
        schema_of_variant(value),
        lambda type_name: when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number"),
    )
    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(scalar_type)
    )


def string_fields(value: Column) -> Column:
    """Return an object's string-valued fields as a map of strings."""
    strings = map_filter(fields(value), lambda _, field: json_type(field) == "string")
    return transform_values(strings, lambda _, field: cast(field, "string"))


def split_json_array(text: Column, key: str | None = None) -> Column:
    """Split a JSON array, top-level or at ``key``, into one string per element.

    Unlike variants, these strings preserve key order. String elements are unquoted.
    """
    if key is None:
        return from_json(text, "array<string>", READER_OPTIONS)
    return from_json(text, f"`{key}` array<string>", READER_OPTIONS)[key]


def elements_as_json(text: Column, parsed: Column, key: str | None = None) -> Column:
    """Serialize each array element as single-line JSON, preserving key order and explicit nulls.

    The array is either ``text`` itself or its ``key`` field; ``parsed`` holds its parsed elements.
    """
    json_strings = zip_with(
        parsed,
        split_json_array(text, key),
        lambda element, raw_json: when(
            is_object(element) | is_array(element), raw_json
        ).otherwise(to_json(element)),
    )
    return coalesce(json_strings, array())


def _parse_strict(
    text: Column, data_type: str, sentinel: str = _END_SENTINEL
) -> Column:
    """Parse JSON, rejecting trailing content. Spark ignores anything after the first value, so the
    input is wrapped in a two-element array whose second element must be the sentinel.
    """
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    return let(
        from_json(wrapped, f"array<{data_type}>", READER_OPTIONS),
        lambda values: when(
            (array_size(values) == 2) & (to_json(F.get(values, 1)) == sentinel),
            F.get(values, 0),
        ),
    )
