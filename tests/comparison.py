"""Compare a Spark result with a DuckDB query over the same input tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenant_lake.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, and return the row count.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = _multiset(actual)
    expected_rows = _multiset(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=_non_float_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_non_float_key)
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} lacking {missing[:3]}"
    return actual.num_rows


def _multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_key(row: tuple) -> str:
    return str([str(value) for value in row if not isinstance(value, float)])


def _is_close(left: tuple, right: tuple) -> bool:
    return all(
        a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
        for a, b in zip(left, right)
    )
