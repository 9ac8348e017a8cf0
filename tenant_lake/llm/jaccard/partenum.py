"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006) for word shingle sets.

Similar sets of roughly equal size have a small Hamming distance. The shingle hash space is
partitioned into groups, and each group into cells. With enough groups, at least one contains no
more than ``omitted_cells`` differences, so the sets agree on its remaining cells. A signature is a
hash of the contents of such a subset of a group's cells, and all subsets are enumerated.

The scheme uses more groups than strictly required, so similar sets share several signatures. This
redundancy makes it safe to drop signatures that would match almost everything: empty ones, and
each set's most frequent ones, which come from boilerplate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np

from tenant_lake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from tenant_lake.llm.texts import NOT_SPACE, Texts

BAND_GROWTH = Fraction(3, 2)
SURPLUS_FACTOR = 1.25
SURPLUS_GROUPS = 3


@dataclass(frozen=True)
class ShingleSets:
    """The 64-bit hashes of each text's distinct shingles, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each set. Equal sets have equal keys."""
        return mix64(row_sums(self.hashes, self.offsets)).view(np.int64)

    def checksums(self) -> np.ndarray:
        """Return a second 64-bit hash of each set, independent of :meth:`keys`."""
        return row_sums(mix64(self.hashes), self.offsets).view(np.int64)


@dataclass(frozen=True)
class Signatures:
    """Signature ``values`` and the index of the set each belongs to.

    A set has signatures in its own size band and possibly the next. A value's lowest bit is its
    band parity, and ``spare[bit, set]`` is how many signatures in that band can safely be dropped.
    """

    values: np.ndarray
    owners: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The similarity criterion and the signature scheme used to generate candidates.

    Signatures are selective for thresholds of about 0.7 and above. Lower thresholds still give
    exact results, but are slow.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    cells_per_group: int = 3
    omitted_cells: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle must have a word."
            )
        if not 0 <= self.omitted_cells < self.cells_per_group:
            raise ValueError("A signature must cover at least one cell of its group.")

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_similar(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    def shingle(self, texts: Texts) -> ShingleSets:
        """Build each text's shingle set, lowercasing A-Z and tokenizing on ASCII whitespace."""
        windows = texts.lower().words(NOT_SPACE).windows(self.shingle_words)
        for start, end in pairwise(windows.offsets.tolist()):
            windows.hashes[start:end].sort()
        run_bounds = run_offsets(
            windows.hashes, offsets_to_row_indices(windows.offsets)
        )
        offsets = np.searchsorted(run_bounds, windows.offsets)
        return ShingleSets(windows.hashes[run_bounds[:-1]], offsets)

    def sign(self, sets: ShingleSets) -> Signatures:
        set_indices, bands = self._bands(sets.sizes())
        sizes = sets.sizes()[set_indices]
        max_sizes = self._band_tops[bands]
        shingles = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
        min_groups = (self._max_distance(max_sizes, max_sizes) + 1) / (
            self.omitted_cells + 1
        )
        group_offsets = lengths_to_offsets(
            np.ceil(min_groups * SURPLUS_FACTOR).astype(np.int64) + SURPLUS_GROUPS
        )
        cell_sums, is_occupied = self._partition(shingles, sizes, group_offsets)

        # Minimum number of differences needed to change all of a group's non-empty signatures.
        min_differences = np.minimum(is_occupied.sum(axis=0), self.omitted_cells + 1)
        spare = (
            row_sums(min_differences, group_offsets)
            - self._max_distance(sizes, max_sizes)
            - 1
        )

        entry_indices = offsets_to_row_indices(group_offsets)
        parts = []
        subset_size = self.cells_per_group - self.omitted_cells
        for subset in map(list, combinations(range(self.cells_per_group), subset_size)):
            is_nonempty = is_occupied[subset].any(axis=0)
            parts.append(
                (cell_sums[subset].sum(axis=0)[is_nonempty], entry_indices[is_nonempty])
            )

        # Two similar sets can agree on empty subsets alone only if both have their shingles skewed
        # into a few cells. As a fallback, such sets also get one signature per shingle.
        skewed = np.flatnonzero(spare < 0)
        fallback_shingles = shingles[
            concat_ranges(lengths_to_offsets(sizes)[skewed], sizes[skewed])
        ]
        parts.append((fallback_shingles, np.repeat(skewed, sizes[skewed])))

        values = [
            _hash_signatures(sums, bands[indices], subset_id)
            for subset_id, (sums, indices) in enumerate(parts)
        ]
        spare_by_parity = np.zeros((2, len(sets.sizes())), np.int64)
        spare_by_parity[bands & 1, set_indices] = np.maximum(spare, 0)
        signature_set_indices = set_indices[
            np.concatenate([indices for _, indices in parts])
        ]
        return Signatures(
            np.concatenate(values), signature_set_indices, spare_by_parity
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets are at most one band apart."""
        max_sizes = [4]
        while max_sizes[-1] < 2**32:
            max_sizes.append(
                math.ceil(max_sizes[-1] * max(BAND_GROWTH, 1 / self._ratio))
            )
        return np.array(max_sizes)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, bands) such that two similar sets share the larger set's band."""
        base_bands = np.searchsorted(self._band_tops, sizes)
        nonempty = np.flatnonzero(sizes)
        near_boundary = np.flatnonzero(
            self._largest_partner(sizes) > self._band_tops[base_bands]
        )
        return np.concatenate([nonempty, near_boundary]), np.concatenate(
            [base_bands[nonempty], base_bands[near_boundary] + 1]
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._ratio.denominator // self._ratio.numerator

    def _max_distance(self, sizes: np.ndarray, max_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance to a similar set no larger than ``max_sizes``."""
        numerator, denominator = self._ratio.as_integer_ratio()
        combined_sizes = sizes + np.minimum(self._largest_partner(sizes), max_sizes)
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def _partition(
        self, shingles: np.ndarray, sizes: np.ndarray, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash sums and an occupancy mask, both indexed by (cell, group)."""
        hash_halves = shingles.view(np.uint32).astype(np.int64)
        group = hash_halves[1::2] * np.repeat(np.diff(group_offsets), sizes) >> 32
        cell = hash_halves[::2] * self.cells_per_group >> 32
        flat_indices = (
            cell * group_offsets[-1] + np.repeat(group_offsets[:-1], sizes) + group
        )
        shape = self.cells_per_group, group_offsets[-1]
        cell_sums = np.zeros(shape, np.uint64)
        is_occupied = np.zeros(shape, bool)
        np.add.at(cell_sums.reshape(-1), flat_indices, shingles)
        is_occupied.reshape(-1)[flat_indices] = True
        return cell_sums, is_occupied


def _hash_signatures(
    hash_sums: np.ndarray, bands: np.ndarray, subset_id: int
) -> np.ndarray:
    """Compute salted signatures that match only for the same content, band and cell subset."""
    salt = (bands + (subset_id << 8)).view(np.uint64) * GOLDEN_GAMMA
    return (mix64(hash_sums + salt).view(np.int64) & -2) | (bands & 1)
