"""Read JSON files of any size in parallel, as independent splits of a few megabytes.

An array cannot be split at an arbitrary offset, since a comma there may be inside a string or a
nested value. Each block of a large file is therefore summarised twice: assuming it starts outside
a string, and assuming it starts inside one. Prefix sums over the summaries give the correct case
and the block's initial nesting depth. The file is split at each block's first top-level comma.

Each split is bracketed to form its own array. The file is a valid array if and only if every split
is valid and non-empty, so validation and parsing are left to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from io import BufferedReader

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    sequence,
)

from tenant_lake.session import get_shuffle_partitions
from tenant_lake.sources.listing import Folder
from tenant_lake.sources.tasks import Record, flat_map_rows

BLOCK_BYTES = 4 * 2**20

# Spark's size limit for one parsed value. Longer ranges with no split point are not read.
MAX_ELEMENT_BYTES = 128 * 2**20

# Objects count double, so depth 1 always means directly inside a top-level array.
_DEPTH_CHANGES = {"[": 1, "]": -1, "{": 2, "}": -2}
_IS_STRUCTURAL_BYTE = bytes(chr(byte) in '[]{},"' for byte in range(256))
_DEPTH_CHANGE_BY_BYTE = np.array(
    [_DEPTH_CHANGES.get(chr(byte), 0) for byte in range(256)], np.int8
)

_BLOCK_SUMMARY_SCHEMA = (
    "quotes bigint, readings array<struct<rise:bigint,comma:bigint,comma_rise:bigint>>"
)


def read_arrays(files: DataFrame, folder: str) -> DataFrame:
    """Read ``files`` (file_path, size_bytes) as one row per split, with its text in ``body``.

    ``piece_start`` orders a file's splits, and is null if the file was not split. An empty file
    has an empty body. Other columns are passed through.
    """
    root = Folder.at(files.sparkSession, folder)
    size = col("size_bytes")
    blocks = _blocks(files.filter(size > BLOCK_BYTES))
    summaries = flat_map_rows(
        blocks,
        partial(_summarise_block, root),
        f"{_schema_ddl(blocks)}, {_BLOCK_SUMMARY_SCHEMA}",
    )
    window = Window.partitionBy("file_path").orderBy("start")

    def prefix_sum(column: str) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding), lit(0))

    split_points = (
        summaries.withColumn(
            "reading", get("readings", (prefix_sum("quotes") % 2).cast("int"))
        )
        .withColumn("depth", prefix_sum("reading.rise") + col("reading.comma_rise"))
        .filter((col("depth") == 1) & (col("start") > 0))
        .select(*files.columns, "reading.comma")
    )
    starts = files.withColumn("start", lit(0).cast("bigint")).union(split_points)
    spans = _repartition_spans(starts.withColumn("end", lead("start").over(window)))
    schema = f"{_schema_ddl(files)}, piece_start bigint, body binary"
    splits = flat_map_rows(spans, partial(_read_split, root), schema, batch_rows=1)
    return splits.withColumn("body", col("body").cast("string"))


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read each non-blank line as ``body``, with its byte offset in the file as ``piece_start``."""
    root = Folder.at(files.sparkSession, folder)
    schema = (
        f"{_schema_ddl(files)}, lines array<struct<piece_start:bigint,body:binary>>"
    )
    blocks = flat_map_rows(
        _blocks(files), partial(_read_lines, root), schema, batch_rows=1
    )
    lines = blocks.select(*files.columns, inline("lines"))
    return lines.withColumn("body", col("body").cast("string"))


def _blocks(files: DataFrame) -> DataFrame:
    size = col("size_bytes")
    starts = explode(sequence(lit(0), size - 1, lit(BLOCK_BYTES)))
    blocks = files.filter(size > 0).withColumn("start", starts)
    return _repartition_spans(
        blocks.withColumn("end", least(col("start") + BLOCK_BYTES, size))
    )


def _repartition_spans(spans: DataFrame) -> DataFrame:
    return spans.repartition(
        get_shuffle_partitions(spans.sparkSession), "file_path", "start"
    )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)


def _summarise_block(root: Folder, block: Record) -> Iterator[Record]:
    """Yield a block's quote count and its summaries for starting outside and inside a string.

    Each summary holds the net depth change over the block, the offset of the first minimum-depth
    comma, and the depth change up to that comma.
    """
    start = block["start"]
    with root.open(block["file_path"]) as file:
        text = file.read_at(block["end"] - start, start)
        if _is_escaped(file, start):
            text = b" " + text[1:]
    text = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(np.frombuffer(text.translate(_IS_STRUCTURAL_BYTE), bool))
    tokens = np.frombuffer(text, np.uint8)[offsets]
    is_quote, summaries = tokens == ord('"'), []
    for starts_in_string in (0, 1):
        is_unquoted = np.cumsum(is_quote) % 2 == starts_in_string
        deltas = _DEPTH_CHANGE_BY_BYTE[tokens] * is_unquoted
        depths = np.cumsum(deltas)
        commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        split_candidate = None, None
        if len(commas):
            comma_index = commas[depths[commas].argmin()]
            split_candidate = start + int(offsets[comma_index]), int(
                depths[comma_index]
            )
        summaries.append((int(deltas.sum()), *split_candidate))
    yield {"quotes": int(is_quote.sum()), "readings": summaries}


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    run_start = offset
    while run_start:
        chunk_start = max(run_start - 4096, 0)
        run_start = chunk_start + len(
            file.read_at(run_start - chunk_start, chunk_start).rstrip(b"\\")
        )
        if run_start > chunk_start:
            break
    return (offset - run_start) % 2 == 1


def _read_split(root: Folder, span: Record) -> Iterator[Record]:
    """Read a byte range between split points or file boundaries, bracketing it as a JSON array."""
    start = span["start"]
    is_last = span["end"] is None
    length = (span["size_bytes"] if is_last else span["end"]) - start
    body = None
    if length <= BLOCK_BYTES + MAX_ELEMENT_BYTES:
        with root.open(span["file_path"]) as file:
            text = file.read_at(length, start)
        body = (b"[" + text[1:] if start else text) + (b"" if is_last else b"]")
    yield {"piece_start": None if is_last and not start else start, "body": body}


def _read_lines(root: Folder, block: Record) -> Iterator[Record]:
    """Read the non-blank lines that start within the block."""
    offset, lines = block["start"], []
    with BufferedReader(root.open(block["file_path"]), 2**20) as file:
        if offset:
            file.seek(offset - 1)
            offset += len(file.readline()) - 1
        while offset < block["end"] and (line := file.readline()):
            if not line.isspace():
                lines.append((offset, line.rstrip(b"\r\n")))
            offset += len(line)
    yield {"lines": lines}
