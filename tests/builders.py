"""Builders for small test inputs. All names, addresses and ids are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenant_lake import Lake
from tenant_lake.plans import run_log
from tenant_lake.sources.inputs import SCHEMAS

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2024, 3, day) for day in (1, 2, 3, 4))
TODAY = date(2024, 3, 11)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, where ``schema`` is a DDL string or an input table name.

    Dicts and lists in string columns are serialized as JSON.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def encode_value(field: pa.Field, value: Any) -> Any:
        is_json = field.type == pa.string() and isinstance(value, dict | list)
        return json.dumps(value) if is_json else value

    records = [
        {f.name: encode_value(f, value) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame, padding rows that are shorter than the schema with nulls."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(directory: Path, tables: Mapping[str, list[tuple]]) -> None:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )


def write_parquet(path: Path, columns: Mapping[str, Any], **options: Any) -> None:
    """Write a plain Parquet file, as an external system would."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(dict(columns)), path, **options)


def file_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching path under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob(pattern)}


def multiset(rows: DataFrame | Iterable, *columns: Column | str) -> Counter:
    """Return rows as a multiset of tuples, or of scalars if there is only one column."""
    if not isinstance(rows, DataFrame):
        return Counter(rows)
    values = [
        c.to_pylist()
        for c in (rows.select(*columns) if columns else rows).toArrow().columns
    ]
    return Counter(values[0] if len(values) == 1 else zip(*values))


def user(
    graph_id: str, access_right: str | None = "Viewer", **fields: Any
) -> dict[str, Any]:
    return {
        "graphId": graph_id,
        "groupUserAccessRight": access_right,
        "principalType": "User",
        **fields,
    }


def snapshot(client: str, run_date: date, *docs: Any) -> list[tuple]:
    """Build rows for ``workspace_scans`` or ``workspace_lists``."""
    return [(client, run_date, pos, doc) for pos, doc in enumerate(docs)]


def make_scans(spark: SparkSession, *docs: Any) -> DataFrame:
    return table(spark, "workspace_scans", snapshot("acme", DAY_1, *docs))


def activity_event(
    event_id: str,
    created: str,
    landed: str | None = None,
    activity: str = "ViewReport",
    user_id: str | None = "ann",
    object_id: str | None = "r1",
    workspace_id: str | None = "w1",
    client: str = "acme",
) -> tuple:
    """Build an ``activity_events`` row."""
    timestamps = at(landed or created), at(created)
    return (
        event_id,
        client,
        *timestamps,
        activity,
        user_id,
        workspace_id,
        object_id,
        '{"Extra":1}',
    )


def cost_file(kind: str, run_date: date, *rows: Any, subscription: str = "s1") -> tuple:
    """Build a ``cost_files`` row. ``(amount, day)`` tuples in ``rows`` get default labels."""
    values = [
        [*row, "rg", "vm", "Compute"] if isinstance(row, tuple) else row for row in rows
    ]
    indexed_rows = [
        dict(enumerate(row)) if isinstance(row, list) else row for row in values
    ]
    body = indexed_rows if kind == "silver" else {"properties": {"rows": values}}
    return "acme", subscription, kind, run_date, body


def logged_messages(lake: Lake, kind: str) -> Counter:
    """Return the tenant and message of each log entry of the given kind."""
    return multiset(
        run_log.read_log_entries(lake).where(f"kind = '{kind}'"), "client", "log_text"
    )


@contextmanager
def stopping(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after a function call and assert that the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args: Any, **kwargs: Any) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
