"""Generate randomly corrupted copies of the input tables. All corruption is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq

from tenant_lake.sources.inputs import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "\U0001f600",
    chr(0xFFEE),
    "null",
    "7",
    "[1]",
    "a,b",
    "x\ny",
    "\\",
]
EDGE_CASE_VALUES = [
    None,
    7,
    7.5,
    2**63,
    True,
    False,
    [],
    {},
    [1, "x", None],
    {"id": "q"},
    *EDGE_CASE_STRINGS,
]
EDGE_CASE_KEYS = [
    "zUserAccessRight",
    "aUserAccessRight",
    "objectId",
    "ID",
    "a.b`c",
    "",
    "client",
]

# Fraction of values to corrupt in each JSON column. The rate for pages is low, so that many
# pagination chains stay complete.
JSON_CORRUPTION_RATES = {
    "doc": 0.02,
    "body": 0.006,
    "result_body": 0.01,
    "extra_json": 0.03,
}

# These columns may hold any string or null. The others identify the row.
UNCONSTRAINED_COLUMNS = {
    "activity_events": ["activity", "user_id", "workspace_id", "object_id"],
    "usage_records": ["resource_group", "resource_type", "meter_category"],
    "run_logs": ["client", "log_date", "log_time", "operation", "kind", "log_text"],
}
SHIFTED_TIMESTAMP_COLUMNS = ["creation_time", "usage_ts"]


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        # Seed from the row's contents so that duplicate rows stay identical.
        rows = [
            _corrupt_row(name, row, Random(f"{seed}{row}")) for row in table.to_pylist()
        ]
        Random(seed).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(table_name: str, row: dict[str, Any], rng: Random) -> dict[str, Any]:
    for column, value in row.items():
        if column in JSON_CORRUPTION_RATES and value:
            row[column] = _corrupt_text(value, JSON_CORRUPTION_RATES[column], rng)
        elif column in UNCONSTRAINED_COLUMNS.get(table_name, []):
            should_replace = rng.random() < 0.03
            row[column] = (
                rng.choice([None, *EDGE_CASE_STRINGS])
                if should_replace
                else _corrupt_id(value)
            )
        elif column in SHIFTED_TIMESTAMP_COLUMNS and rng.random() < 0.05:
            midnight = datetime.combine(value, datetime.min.time(), value.tzinfo)
            row[column] = midnight - timedelta(rng.randrange(40), 0, rng.randrange(2))
    return row


def _corrupt_text(text: str, rate: float, rng: Random) -> str:
    try:
        value = _corrupt_value(json.loads(text), rate, rng)
    except ValueError:
        return text
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    escaped = text.replace("UserAccess", f"User\\u{ord('A'):04x}ccess")
    mutations = [text[:-1], text + " x", f"\n {text}\r\n", escaped]
    return rng.choice(mutations) if rng.random() < 3 * rate else text


def _corrupt_value(value: Any, rate: float, rng: Random) -> Any:
    if rng.random() < rate:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, list):
        duplicates = value[:1] if rng.random() < 4 * rate else []
        return [_corrupt_value(element, rate, rng) for element in value + duplicates]
    if isinstance(value, dict):
        fields = [field for field in value.items() if rng.random() > rate]
        if rng.random() < 4 * rate:
            fields.append((rng.choice(EDGE_CASE_KEYS), rng.choice(EDGE_CASE_VALUES)))
        if "reports" in value and rng.random() < 8 * rate:
            fields.append(
                (rng.choice(["report", "Reports", "workspaces"]), value["reports"])
            )
        rng.shuffle(fields)
        return {key: _corrupt_value(field, rate, rng) for key, field in fields}
    return _corrupt_id(value)


def _corrupt_id(value: Any) -> Any:
    """Replace about 5% of ids with an edge-case string, consistently across all occurrences."""
    if not isinstance(value, str) or value.count("-") != 4:
        return value
    index = crc32(value.encode()) % (20 * len(EDGE_CASE_STRINGS))
    return EDGE_CASE_STRINGS[index] if index < len(EDGE_CASE_STRINGS) else value
