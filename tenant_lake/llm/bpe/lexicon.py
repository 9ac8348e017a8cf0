"""A minimal acyclic finite-state transducer (FST) from word bytes to token ids, in one flat file.

Each id is emitted on the earliest arc where all reachable words share it. The remaining outputs are
often identical and equivalent states are deduplicated, so words share suffixes as well as prefixes
(Mihov and Maurel, 2000). Workers on the same host share the file's memory-mapped pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tenant_lake.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from tenant_lake.llm.texts import Texts

# Label of every word's final arc. This byte never occurs in valid UTF-8.
END_OF_WORD = 0xFF

Entry = tuple[bytes, tuple[int, ...]]
Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct words and their ids into a serialized FST. Supports words of a few hundred bytes."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(words: list[Entry], depth: int, n_emitted: int) -> int:
        """Return the id of the state reached after the words' shared ``depth`` bytes and ``n_emitted`` ids."""
        if depth == len(words[0][0]):
            return 0
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            arc_words = list(group)
            prefix_ids = (
                arc_words[0][1]
                if len(arc_words) == 1
                else commonprefix([ids for _, ids in arc_words])
            )
            arcs.append(
                (
                    label,
                    prefix_ids[n_emitted:],
                    build_state(arc_words, depth + 1, len(prefix_ids)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    words = sorted((word + bytes([END_OF_WORD]), tuple(ids)) for word, ids in entries)
    root = build_state(words, 0, 0) if words else 0
    arcs = [
        (state_id << 8 | arc[0], *arc[1:])
        for state, state_id in states.items()
        for arc in state
    ]
    keys, outputs, targets = zip(*arcs, (2**32 - 1, (), 0))
    offsets = lengths_to_offsets(np.array([len(output) for output in outputs])).tolist()
    return np.array(
        [root, len(keys), *keys, *targets, *offsets, *chain(*outputs)], "<u4"
    ).tobytes()


@dataclass(frozen=True)
class Lexicon:
    """FST arcs sorted by ``keys`` (state * 256 + byte), followed by a sentinel arc that never matches."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a lexicon file without reading or copying it."""
        data = np.asarray(np.memmap(path, "<u4", "r"))
        root, n_arcs = data[:2].tolist()
        return cls(root, *np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids, using one vectorized traversal.

        Ids are read only from complete paths: an unknown word can share a prefix with a much longer
        word whose first arcs already emit all of its ids.
        """
        texts = Texts.of(words)
        labels = np.insert(texts.data, texts.offsets[1:], END_OF_WORD)
        starts = texts.offsets[:-1] + np.arange(len(texts))
        paths = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(texts), bool)
        active = np.arange(len(texts))
        states = np.full(len(texts), self.root, np.uint32)
        depth = 0
        while len(active):
            keys = states << 8 | labels[starts[active] + depth]
            order = np.argsort(keys)
            keys, active = keys[order], active[order]
            arcs = np.searchsorted(self.keys, keys)
            is_match = self.keys[arcs] == keys
            active = active[is_match]
            arcs = arcs[is_match]
            is_final = keys[is_match] & 0xFF == END_OF_WORD
            paths[starts[active] + depth] = arcs
            is_known[active[is_final]] = True
            active = active[~is_final]
            states = self.targets[arcs[~is_final]]
            depth = depth + 1
        lengths = np.diff(texts.offsets)[is_known] + 1
        arcs = paths[concat_ranges(starts[is_known], lengths)]
        output_starts = self.output_offsets[arcs].astype(np.int64)
        output_lengths = self.output_offsets[arcs + 1] - output_starts
        ids = self.outputs[concat_ranges(output_starts, output_lengths)].astype(
            np.int32
        )
        return is_known, list_array(
            ids, lengths_to_offsets(output_lengths)[lengths_to_offsets(lengths)]
        )
