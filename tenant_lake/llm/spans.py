"""Merge and remove UTF-8 byte spans of a text, represented as ``array<struct<start, end>>``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array

from tenant_lake.llm.arrays import (
    binary_array,
    span_mask,
    list_array,
    list_parts,
    offsets_to_row_indices,
    struct_array,
)
from tenant_lake.llm.runtime import text_udf
from tenant_lake.llm.texts import Texts

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def bytes_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the bytes of ``text`` outside its merged spans. Null text is treated as empty."""

    def remove_spans(column: pa.Array, lists: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        return _remove_byte_ranges(texts, *flatten_spans(lists, texts.offsets))

    return text_udf(remove_spans, "binary")(text, spans)


def text_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the characters of ``text`` that start inside its merged spans. Nulls are preserved."""
    return text_udf(cut_characters, "string")(text, spans)


def cut_characters(column: pa.Array, lists: pa.Array) -> pa.Array:
    """Apply :func:`text_outside_spans` to Arrow arrays, for tasks that compute their own spans."""
    texts = Texts.of(column)
    padded = np.append(texts.data, np.uint8(0))
    bounds = np.stack(flatten_spans(lists, texts.offsets))
    while (is_continuation_byte := padded[bounds] >> 6 == 0b10).any():
        bounds += is_continuation_byte
    remaining = _remove_byte_ranges(texts, *bounds).view(pa.string())
    return pc.if_else(column.is_valid(), remaining, None)


def flatten_spans(
    lists: pa.ListArray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row spans to absolute starts and ends; row i begins at ``row_offsets[i]``."""
    spans, list_offsets = list_parts(lists)
    shift = row_offsets[offsets_to_row_indices(list_offsets)]
    return (
        spans.field("start").to_numpy() + shift,
        spans.field("end").to_numpy() + shift,
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray
) -> pa.ListArray:
    """Invert :func:`flatten_spans`, merging overlapping or adjacent spans within each row."""
    starts, ends = np.sort(starts), np.sort(ends)
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_gap[:-1]]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    spans = struct_array(start=starts - row_offsets[rows], end=ends - row_offsets[rows])
    return list_array(spans, np.searchsorted(rows, np.arange(len(row_offsets))))


def _remove_byte_ranges(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    remaining = texts.keep(~span_mask(len(texts.data), starts, ends))
    return binary_array(remaining.data, remaining.offsets)
