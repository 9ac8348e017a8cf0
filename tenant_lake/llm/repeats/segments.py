"""Partition the suffixes of a corpus so that those with a long common prefix are co-located.

A window is the first ``min_length`` bytes of a suffix. Its anchor is its minimizer: the leftmost
k-gram with the smallest hash, where k is a third of the window length. Identical windows have the
same anchor at the same offset. Adjacent windows usually share an anchor and are grouped into one
segment.

A segment's ``core`` is its partition key: the hash of bytes common to all its windows. Its
``variant`` is the hash of all its bytes. Oversized partitions are split further by anchor offset,
which produces longer cores, up to the full window.

Periodic text produces one identical segment per period. These are run-length encoded as a single
row, with their total ``copies`` and combined ``extent``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tenant_lake.llm.arrays import concat_ranges, run_offsets
from tenant_lake.llm.runtime import split_batches
from tenant_lake.llm.texts import NOT_SPACE, Texts

SEGMENTS_SCHEMA = (
    "id bigint, digest bigint, copies bigint, start bigint, length bigint, lead bigint, "
    "core bigint, variant bigint, extent bigint"
)
WORD_RUNS_SCHEMA = "id bigint, digest bigint, start bigint, end bigint, core bigint"

SLICE_BYTES = 2**19

_STRETCH_BYTES = 2**16


@dataclass(frozen=True)
class Segmenter:
    min_length: int

    @property
    def anchor_length(self) -> int:
        return max(self.min_length // 3, 1)

    @property
    def max_offset(self) -> int:
        return self.min_length - self.anchor_length

    def finer_steps(self) -> list[int]:
        """Return the number of anchor offsets per partition for each successive split."""
        return [isqrt(self.max_offset) + 1, 1]

    def cut(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Split a chunk of texts (id, digest, copies, text) from :func:`slices` into segments."""
        texts = Texts.of(chunk["text"])
        change_points, anchors = self._anchor_changes(texts.data)
        max_starts = texts.offsets[1:] - self.min_length
        first_windows = np.union1d(change_points, texts.offsets[:-1])
        last_windows = np.append(first_windows[1:], len(texts.data)) - 1
        rows = np.searchsorted(texts.offsets[:-1], first_windows, "right") - 1
        valid = first_windows <= max_starts[rows]
        first_windows = first_windows[valid]
        last_windows = np.minimum(last_windows, max_starts[rows])[valid]
        rows = rows[valid]
        anchors = anchors[np.searchsorted(change_points, first_windows, "right") - 1]
        cores = _hash_spans(texts.data, anchors, anchors + self.anchor_length)
        return self._segments(
            chunk, texts, rows, (first_windows, last_windows), anchors, cores
        )

    def recut(self, chunk: pa.RecordBatch, step: int) -> pa.RecordBatch:
        """Split segments (id, digest, copies, text, lead) into buckets of ``step`` anchor offsets."""
        texts = Texts.of(chunk["text"])
        max_offsets = chunk["lead"].to_numpy()
        min_offsets = max_offsets - (np.diff(texts.offsets) - self.min_length)
        bucket_counts = max_offsets // step - min_offsets // step + 1
        rows = np.repeat(np.arange(len(texts)), bucket_counts)
        low = concat_ranges(min_offsets // step, bucket_counts) * step
        high = np.minimum(low + step - 1, self.max_offset)
        anchors = (texts.offsets[:-1] + max_offsets)[rows]
        windows = anchors - np.minimum(high, max_offsets[rows]), anchors - np.maximum(
            low, min_offsets[rows]
        )
        cores = (
            _hash_spans(texts.data, anchors - low, anchors - high + self.min_length)
            ^ low
        )
        return self._segments(chunk, texts, rows, windows, anchors, cores)

    def _segments(
        self,
        chunk: pa.RecordBatch,
        texts: Texts,
        rows: np.ndarray,
        windows: tuple[np.ndarray, np.ndarray],
        anchors: np.ndarray,
        cores: np.ndarray,
    ) -> pa.RecordBatch:
        starts = windows[0]
        ends = windows[1] + self.min_length
        variants = _hash_spans(texts.data, starts, ends)
        run_bounds = run_offsets(rows, cores, variants)
        first_indices, last_indices, rows = (
            run_bounds[:-1],
            run_bounds[1:] - 1,
            rows[run_bounds[:-1]],
        )
        return pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in ("id", "digest")},
                "copies": chunk["copies"].to_numpy()[rows] * np.diff(run_bounds),
                "start": starts[first_indices]
                - texts.offsets[rows]
                + chunk["offset"].to_numpy()[rows],
                "length": (ends - starts)[first_indices],
                "lead": (anchors - starts)[first_indices],
                "core": cores[first_indices],
                "variant": variants[first_indices],
                "extent": ends[last_indices] - starts[first_indices],
            }
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and each new anchor's position."""
        change_points = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.int64)]
        for block_start in range(0, len(data) - self.min_length + 1, _STRETCH_BYTES):
            block = data[
                block_start : block_start + _STRETCH_BYTES + self.min_length - 1
            ]
            hashes = _rolling_reduce(
                block.astype(np.uint32), self.anchor_length, _hash_pair
            )
            sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
            positions = _rolling_reduce(sort_keys, self.max_offset + 1, np.minimum) & (
                2**31 - 1
            )
            run_starts = run_offsets(positions)[:-1]
            change_points.append(run_starts + block_start)
            anchors.append(positions[run_starts] + block_start)
        distinct_indices = run_offsets(np.concatenate(anchors))[:-1]
        return (
            np.concatenate(change_points)[distinct_indices],
            np.concatenate(anchors)[distinct_indices],
        )


def slices(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks of texts, splitting oversized texts into overlapping single-row slices.

    The ``offset`` column holds each slice's start in the original text. Every window of
    ``overlap + 1`` bytes is contained in exactly one slice.
    """
    for chunk in split_batches(batches):
        texts = chunk["text"].cast(pa.binary())
        metadata = chunk.drop_columns("text")
        is_long = pc.greater(pc.binary_length(texts), SLICE_BYTES + overlap).fill_null(
            False
        )
        unsliced = metadata.append_column("text", texts).filter(pc.invert(is_long))
        yield unsliced.append_column("offset", pa.repeat(0, len(unsliced)))
        for row in np.flatnonzero(is_long):
            text = texts[row].as_py()
            for offset in range(0, len(text) - overlap, SLICE_BYTES):
                text_slice = pa.array([text[offset : offset + SLICE_BYTES + overlap]])
                sliced = metadata.slice(row, 1).append_column("text", text_slice)
                yield sliced.append_column("offset", pa.array([offset]))


def short_word_runs(chunk: pa.RecordBatch, n_words: int, length: int) -> pa.RecordBatch:
    """Return the ``n_words``-word n-grams shorter than ``length`` bytes, hashed as ``core``."""
    texts = Texts.of(chunk["text"])
    words = texts.words(NOT_SPACE)
    ends = words.ends[n_words - 1 :]
    first_words = np.flatnonzero(ends - words.starts[: len(ends)] < length)
    rows = np.searchsorted(words.offsets, first_words, "right") - 1
    valid = first_words + n_words <= words.offsets[rows + 1]
    starts, ends, rows = (
        words.starts[first_words[valid]],
        ends[first_words[valid]],
        rows[valid],
    )
    return pa.record_batch(
        {
            **{name: chunk[name].take(rows) for name in ("id", "digest")},
            "start": starts - texts.offsets[rows],
            "end": ends - texts.offsets[rows],
            "core": _hash_spans(texts.data, starts, ends),
        }
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        shift = min(covered_width, width - covered_width)
        values = combine(values[:-shift], values[shift:])
        covered_width += shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * 0x9E3779B1
    hashes ^= hashes >> 15
    hashes += right
    return hashes


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    text = data.tobytes()
    hashes = (
        xxh3_64_intdigest(text[start:end]) for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
