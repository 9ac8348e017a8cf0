"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def shingles(text: str | None, ngram_size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - ngram_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + ngram_size]) for start in starts)


def similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: str = "0.8"
) -> set[tuple[int, int]]:
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if (num_common := len(a & b))
        and num_common >= Fraction(threshold) * (len(a) + len(b) - num_common)
    }


def components(nodes: list[int], edges: set[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def repeated_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = (
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    counts = Counter(windows)
    results = []
    for text in encoded:
        is_covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_covered[start : start + length] = b"\1" * length
        groups = groupby(range(len(text)), is_covered.__getitem__)
        runs = (list(run) for is_repeated, run in groups if is_repeated)
        results.append([(run[0], run[-1] + 1) for run in runs])
    return results


def overlap(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words in matching n-grams, and the matched item ids."""

    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids if matched_id is not None),
    )
