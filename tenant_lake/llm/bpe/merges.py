"""A byte-level BPE vocabulary and an exact implementation of the BPE merge algorithm."""

from __future__ import annotations

import hashlib
import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tenant_lake.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from tenant_lake.llm.texts import Texts

# Words up to this length are merged in one vectorized batch; longer ones individually, in O(n log n).
BATCH_WORD_BYTES = 48

_NO_MERGE = 2**31 - 1
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and merge rules (id ``pairs`` and their ``results``) indexed by rank."""

    version: str
    tokens: pa.BinaryArray
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    results: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a Hugging Face tokenizer file, ignoring its truncation and padding settings."""
        content = Path(path).read_bytes()
        spec = json.loads(content)
        _require_plain_byte_bpe(spec, path)
        ids = spec["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_ids.items()}
        tokens |= {
            i: bytes(map(char_to_byte.get, token))
            for token, i in ids.items()
            if i not in tokens
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            version=f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}",
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            special_ids=special_ids,
            byte_ids=np.array([ids[char] for char in alphabet]),
            pairs=np.array(
                [ids[left] << 32 | ids[right] for left, right in merges], np.int64
            ),
            results=np.array([ids[left + right] for left, right in merges], np.int64),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by repeatedly merging its lowest-ranked pair, leftmost first."""
        texts = Texts.of(words)
        ids = self.byte_ids[texts.data]
        lengths = np.diff(texts.offsets)
        is_short = lengths <= BATCH_WORD_BYTES
        self._merge_together(ids, texts.offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            span = slice(*texts.offsets[word_index : word_index + 2])
            ids[span] = self._merge_singly(ids[span].tolist())
        merged = Texts(ids, texts.offsets).keep(ids >= 0)
        return list_array(merged.data.astype(np.int32), merged.offsets)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.get_indexer(left << 32 | right) & _NO_MERGE

    def _merge_together(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch in place, one merge per active word per pass. Consumed ids are set to -1.

        ``ranks`` holds the rank of the pair starting at each of the remaining ``positions``.
        """
        starts = starts[lengths > 1]
        lengths = lengths[lengths > 1]
        positions = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        ranks = self._ranks_of(ids[positions], np.roll(ids[positions], -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        while len(positions):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            left = best[can_merge] & 2**32 - 1
            ids[positions[left]], ids[positions[left + 1]] = (
                self.results[ranks[left]],
                -1,
            )
            ranks[left] = _NO_MERGE
            with_next = left[left + 2 < offsets[1:][can_merge]]
            with_prev = left[left > offsets[:-1][can_merge]]
            ranks[with_next] = self._ranks_of(
                ids[positions[with_next]], ids[positions[with_next + 2]]
            )
            ranks[with_prev - 1] = self._ranks_of(
                ids[positions[with_prev - 1]], ids[positions[with_prev]]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)

    def _merge_singly(self, ids: list[int]) -> list[int]:
        """Merge one word using a min-heap of pairs over a linked list. Consumed ids are set to -1."""
        rank_by_pair, end = self._rank_by_pair, len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] < 0 or next_pos[left] == end:
                return None
            return rank_by_pair.get(ids[left] << 32 | ids[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                ids[left], ids[next_pos[left]] = int(self.results[rank]), -1
                next_pos[left] = next_pos[next_pos[left]]
                prev_pos[next_pos[left]] = left
                for changed_pos in (prev_pos[left], left):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return ids

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-character table. Printable bytes map to themselves, others to code points 256+."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE else next(substitutes)) for byte in range(256)
    ]


def _require_plain_byte_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or pre_tokenizer.get("use_regex") is False,
        *(model.get(option) for option in options),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
