"""Represent a batch of texts as a contiguous UTF-8 buffer, and words as spans of that buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenant_lake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    unpack_binary,
    span_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LOWER_CASE = bytes(range(256)).lower()

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a batch from an Arrow array, treating nulls as empty texts."""
        return cls(*unpack_binary(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translate(self, table: bytes) -> Texts:
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lower(self) -> Texts:
        """Lowercase ASCII letters only."""
        return self.translate(LOWER_CASE)

    def first_bytes(self) -> np.ndarray:
        """Return a boolean mask marking the first byte of each text."""
        is_first = np.zeros(len(self.data) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def keep(self, mask: np.ndarray) -> Texts:
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(self.data[mask], lengths_to_offsets(row_sums(mask, self.offsets)))

    def words(self, word_bytes: bytes) -> Words:
        """Tokenize each text into maximal runs of bytes in the given :func:`byte_class`."""
        is_word_byte = self.translate(word_bytes).data.view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans, where word i is ``data[starts[i]:ends[i]]``; ``offsets`` group them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.BinaryArray:
        word_data = self.data[span_mask(len(self.data), self.starts, self.ends)]
        return binary_array(word_data, lengths_to_offsets(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = concat_ranges(self.starts, block_counts, step=8)
        remaining = np.repeat(self.ends, block_counts) - block_starts
        blocks = uint64_view[block_starts] & _LOW_BYTES.take(remaining, mode="clip")
        return row_sums(
            mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts),
        )

    def windows(self, width: int) -> Windows:
        """Return all sliding windows (n-grams) of ``width`` words.

        A shorter text produces a single window, unless it has no words.
        """
        word_counts = self.counts()
        widths = np.minimum(word_counts, width)
        window_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        first_words = concat_ranges(self.offsets[:-1], window_counts)
        widths = np.repeat(widths, window_counts)
        word_hashes = self.hashes()
        hashes = np.zeros(len(first_words), np.uint64)
        for window_width in np.flatnonzero(np.bincount(widths)):
            mask = widths == window_width
            hashes[mask] = rolling_hashes(word_hashes, window_width)[first_words[mask]]
        return Windows(first_words, widths, hashes, lengths_to_offsets(window_counts))


@dataclass(frozen=True)
class Windows:
    """Word n-grams, identified by the index of their first word; ``offsets`` group them by text."""

    firsts: np.ndarray
    widths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the hash of every full sliding window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + n_windows]
    return mix64(hashes)
