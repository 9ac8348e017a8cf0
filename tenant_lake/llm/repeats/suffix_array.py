"""Find maximal repeats with a stack-based traversal of an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array, and
these intervals nest like the nodes of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, 2004). An
interval's prefix cannot be extended to the right. If its suffixes are preceded by different bytes
(left-diverse), it cannot be extended to the left either: it is a maximal repeat, and the interval
lists all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

DIVERSE = -1


class Segment(NamedTuple):
    """A substring that occurs ``copies`` times, with ``lead`` bytes before its anchor."""

    text: bytes
    lead: int
    copies: int = 1


class Interval(NamedTuple):
    """An LCP interval: suffixes ranked in ``[first, end)`` share a prefix of ``depth`` bytes."""

    depth: int
    first: int
    end: int
    is_left_diverse: bool


def common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    if left == right:
        return length
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def lcp_intervals(
    suffixes: Sequence[bytes], preceding_bytes: Sequence[int]
) -> Iterator[Interval]:
    """Yield the LCP intervals of sorted suffixes in post-order (children before parents).

    ``preceding_bytes`` holds the byte before each suffix, or ``DIVERSE`` if there is none. The
    stack tracks open intervals, each with the preceding byte its suffixes share so far, if any.
    """
    lcp_array = [
        common_prefix_length(left, right) for left, right in pairwise(suffixes)
    ]
    stack: list[tuple[int, int, int]] = []
    for rank, (lcp, prev_byte) in enumerate(zip([*lcp_array, -1], preceding_bytes)):
        first = rank
        while stack and stack[-1][0] >= lcp:
            depth, first, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = DIVERSE
            if depth > lcp:
                yield Interval(depth, first, rank + 1, prev_byte == DIVERSE)
        stack.append((lcp, first, prev_byte))


def maximal_repeats(
    segments: Sequence[Segment], min_length: int
) -> Iterator[tuple[bytes, set[tuple[int, int]]]]:
    """Yield each maximal repeat with all its (segment index, start) occurrences.

    The segments must share an anchor. A segment with multiple copies is indexed twice so that it
    matches itself.
    """
    entries = [
        i for i, segment in enumerate(segments) for _ in range(min(segment.copies, 2))
    ]
    suffix_array = sorted(
        (segments[i].text[start:], i, start)
        for i, start in _candidate_starts(segments, entries)
        if len(segments[i].text) - start >= min_length
    )
    suffixes = [suffix for suffix, _, _ in suffix_array]
    preceding_bytes = [
        segments[i].text[start - 1] if start else DIVERSE
        for _, i, start in suffix_array
    ]
    for depth, first, end, is_left_diverse in lcp_intervals(suffixes, preceding_bytes):
        if depth >= min_length and is_left_diverse:
            yield suffixes[first][:depth], {
                (i, start) for _, i, start in suffix_array[first:end]
            }


def _candidate_starts(
    segments: Sequence[Segment], entries: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the positions where segments diverge when read backwards from the anchor.

    All occurrences of a repeat have the anchor at the same offset, so a maximal repeat can only
    start at these positions. This leaves a few suffixes to sort per segment instead of one per byte.
    """
    reversed_prefixes = sorted(
        (segments[i].text[: segments[i].lead][::-1], i) for i in entries
    )
    for interval in lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes], [DIVERSE] * len(entries)
    ):
        for prefix, segment_idx in reversed_prefixes[interval.first : interval.end]:
            yield segment_idx, len(prefix) - interval.depth
