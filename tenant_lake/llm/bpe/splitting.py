"""Pre-tokenize text into words for byte-level BPE. Merges never cross word boundaries.

A word is an English contraction suffix; a run of letters, numbers or other characters with an
optional leading space; or a run of whitespace. These rules need only local context, so they are
vectorized over whole batches instead of being applied with a regex.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tenant_lake.llm.arrays import concat_ranges
from tenant_lake.llm.texts import Texts, Words

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def split_words(texts: Texts, special_tokens: Sequence[bytes] = ()) -> Words:
    """Split texts losslessly into words. A special token is one word and acts as a text boundary."""
    starts, ends = _find_token_spans(texts, special_tokens)
    char_offsets = np.append(np.flatnonzero(texts.data >> 6 != 0b10), len(texts.data))
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[
        np.searchsorted(char_offsets, np.concatenate([texts.offsets, starts, ends]))
    ] = True
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    is_start = _find_word_starts(code_points, is_boundary)
    start_indices, end_indices = np.searchsorted(char_offsets, [starts, ends])
    is_start[concat_ranges(start_indices + 1, end_indices - start_indices - 1)] = False
    word_offsets = char_offsets[is_start]
    return Words(
        texts.data,
        word_offsets[:-1],
        word_offsets[1:],
        np.searchsorted(word_offsets, texts.offsets),
    )


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. ``is_boundary`` marks each text's start and the end of the input."""
    classes = _classify(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify(code_points: np.ndarray) -> np.ndarray:
    class_cache = _char_class_cache()
    classes = class_cache.take(code_points)
    if classes.all():
        return classes
    for code_point in np.unique(code_points[classes == _UNKNOWN]):
        class_cache[code_point] = _get_char_class(chr(code_point))
    return class_cache.take(code_points)


@cache
def _char_class_cache() -> np.ndarray:
    return np.full(0x110000, _UNKNOWN, np.uint8)


def _get_char_class(char: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1:
            return char_class
    return _SPACE


def _find_token_spans(texts: Texts, tokens: Sequence[bytes]) -> np.ndarray:
    """Return the start and end byte offsets of the leftmost-longest token matches in each text."""
    data, spans = texts.data.tobytes(), []
    if any(token in data for token in tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            spans += (match.span() for match in pattern.finditer(data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2).T
