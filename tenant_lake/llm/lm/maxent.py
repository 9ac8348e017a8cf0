"""A maximum-entropy next-word model with feature hashing and a class-factored softmax.

Words are the leaves of a tree. The n * n symbols are sorted by frequency into n classes of n, and
each symbol has a subtree as deep as its words require. The model predicts each branch on the path
to a word, so a token costs a few small softmaxes instead of one large one (Goodman, 2001; Mikolov
et al., 2011). Each context feature is hashed together with the node to select one weight row. These
rows are added to the unigram log-probabilities, so an unseen context falls back to the unigram
distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tenant_lake.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets


class Feature(NamedTuple):
    """A context feature: its lookback distances, whether it uses symbols, and its tree depth limit."""

    distances: tuple[int, ...]
    of_symbols: bool = False
    levels: int | None = None


# Bigram, trigram, skip-bigram, and the previous word's symbol, which stays informative for rare
# words. Below the class and symbol levels, only the bigram is worth its cost.
FEATURES = (
    Feature((1,)),
    Feature((1, 2), levels=2),
    Feature((2,), levels=2),
    Feature((1,), of_symbols=True, levels=2),
)
BATCH_TOKENS = 2048
LEARNING_RATE = 1.0

# Initial AdaGrad accumulator value, which keeps the first updates to a rarely used row small.
INITIAL_SQUARED_GRADIENTS = 16.0

# Rows are processed in blocks that stay in the CPU cache between the read and the write-back.
_CACHE_BLOCK_ROWS = 1024
_ALIGNMENT = 128


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy language model with a hierarchical softmax.

    ``priors`` has one row per internal tree node and one cell per branch. ``word_cells`` and
    ``node_cells`` map each word or node to the cell of its incoming branch (-1 for the root).
    ``symbol_cells`` maps each word to the cell of its symbol.
    """

    symbol_cells: np.ndarray
    word_cells: np.ndarray
    node_cells: np.ndarray
    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, freqs: np.ndarray, rows_per_feature: int, symbols: np.ndarray | None = None
    ) -> MaxEnt:
        """Build an untrained model from word frequencies.

        The number of symbols must be a perfect square. By default, each word is its own symbol.
        """
        symbols = np.arange(len(freqs)) if symbols is None else symbols
        symbol_freqs = np.bincount(symbols, freqs)
        arity = math.isqrt(len(symbol_freqs))
        order = np.argsort(-symbol_freqs, kind="stable")
        freqs_by_class = symbol_freqs[order].reshape(arity, arity)
        priors = [
            _log_normalize(np.vstack([freqs_by_class, freqs_by_class.sum(axis=1)]))
        ]
        node_cells = [np.append(arity * arity + np.arange(arity), -1)]
        n_nodes = arity + 1
        word_cells = np.empty(len(freqs), np.int64)
        words_by_symbol = np.argsort(symbols, kind="stable")
        for cell, (start, end) in zip(
            np.argsort(order), pairwise(run_offsets(symbols[words_by_symbol]))
        ):
            words = words_by_symbol[start:end]
            cells, branch_freqs = _build_huffman_tree(freqs[words], arity)
            cells = np.append(cells + n_nodes * arity, cell)
            word_cells[words] = cells[: len(words)]
            node_cells.append(cells[len(words) :])
            priors.append(_log_normalize(branch_freqs))
            n_nodes += len(branch_freqs)
        word_cells = word_cells.astype(np.min_scalar_type(n_nodes * arity))
        weights = zero_weights(len(FEATURES) * rows_per_feature, arity)
        symbol_cells = np.argsort(order).astype(np.min_scalar_type(len(order)))[symbols]
        return cls(
            symbol_cells,
            word_cells,
            np.concatenate(node_cells),
            np.vstack(priors),
            weights,
        )

    def log_probabilities(
        self, words: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's natural log-probability given the preceding words in its text.

        ``hashes`` distinguishes context words that map to the same leaf.
        """
        results = [np.zeros(0)]
        for rows, nodes, targets, token_indices in self._batches(
            words, offsets, hashes
        ):
            exp_logits, normalizers = self._odds(rows, nodes)
            results.append(
                np.bincount(
                    token_indices,
                    np.log(exp_logits.take(targets) / normalizers, dtype=float),
                )
            )
        return np.concatenate(results)

    def learn(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        squared_gradients: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> None:
        """Update the weights with AdaGrad; ``squared_gradients`` is the per-row accumulator."""
        for rows, nodes, targets, _ in self._batches(
            words, offsets, hashes, interleave=True
        ):
            gradients, normalizers = self._odds(rows, nodes)
            gradients /= normalizers[:, None]
            gradients.reshape(-1)[targets] -= 1
            for feature_rows in rows:
                self._descend(*_sum_by_row(feature_rows, gradients), squared_gradients)

    def _descend(
        self, rows: np.ndarray, gradients: np.ndarray, squared_gradients: np.ndarray
    ) -> None:
        accumulated = squared_gradients.take(rows) + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        squared_gradients[rows] = accumulated
        rates = -LEARNING_RATE / np.sqrt(INITIAL_SQUARED_GRADIENTS + accumulated)
        records = _as_records(self.weights)
        for start in range(0, len(rows), _CACHE_BLOCK_ROWS):
            block = slice(start, start + _CACHE_BLOCK_ROWS)
            new_weights = np.einsum("ij,i->ij", gradients[block], rates[block])
            new_weights += self.weights.take(rows[block], axis=0)
            records.put(rows[block], new_weights.view(records.dtype))

    def _batches(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        hashes: np.ndarray | None,
        interleave: bool = False,
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of branch decisions as (rows per feature, nodes, target cells, token indices).

        Token indices are relative to the batch. Class decisions come first, then symbol decisions,
        so a depth-limited feature has rows for only a prefix of them. Interleaved batches sample
        across all texts so that no single text dominates an update.
        """
        n_rows, arity = self.weights.shape
        leaves = self.word_cells.take(words)
        symbols = self.symbol_cells.take(words)
        contexts = _hash_contexts(words if hashes is None else hashes, symbols, offsets)
        n_batches = math.ceil(len(words) / BATCH_TOKENS)
        for batch_index in range(n_batches):
            contiguous = slice(
                batch_index * BATCH_TOKENS, (batch_index + 1) * BATCH_TOKENS
            )
            batch = slice(batch_index, None, n_batches) if interleave else contiguous
            cells, token_indices = self._paths(
                leaves[batch].astype(int), symbols[batch].astype(int)
            )
            nodes, rows = cells // arity, []
            salts = nodes.view(np.uint64) * GOLDEN_GAMMA
            for context, feature in zip(contexts[batch].copy().T, FEATURES):
                prefix = slice(feature.levels and feature.levels * len(context))
                keys = context.take(token_indices[prefix]) + salts[prefix]
                rows.append(((keys >> 32) * n_rows >> 32).view(np.int64))
            yield rows, nodes, cells + (
                np.arange(len(cells)) - nodes
            ) * arity, token_indices

    def _paths(
        self, leaves: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every cell on the root-to-leaf paths, with the index of each cell's leaf."""
        arity = self.weights.shape[1]
        indices = np.arange(len(leaves))
        cells = [self.node_cells.take(symbols // arity), symbols]
        leaf_indices = [indices, indices]
        while len(below_symbol := np.flatnonzero(leaves >= arity * arity)):
            leaves = leaves.take(below_symbol)
            indices = indices.take(below_symbol)
            cells.append(leaves)
            leaf_indices.append(indices)
            leaves = self.node_cells.take(leaves // arity)
        return np.concatenate(cells), np.concatenate(leaf_indices)

    def _odds(
        self, rows: list[np.ndarray], nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators and the normalizer for each decision."""
        exp_logits = np.empty((len(nodes), self.priors.shape[1]), np.float32)
        normalizers = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _CACHE_BLOCK_ROWS):
            block = slice(start, start + _CACHE_BLOCK_ROWS)
            logits = self.priors.take(nodes[block], axis=0)
            for block_rows in (
                feature_rows[block]
                for feature_rows in rows
                if len(feature_rows) > start
            ):
                logits[: len(block_rows)] += self.weights.take(block_rows, axis=0)
            np.exp(logits.clip(-40, 40, out=logits), out=exp_logits[block])
            np.einsum("ij->i", exp_logits[block], out=normalizers[block])
        return exp_logits, normalizers


def zero_weights(n_rows: int, width: int) -> np.ndarray:
    """Allocate a zeroed, cache-aligned weight table so rows span as few cache lines as possible."""
    n_bytes = n_rows * width * np.dtype(np.float32).itemsize
    buffer = np.zeros(n_bytes + _ALIGNMENT, np.uint8)
    start = -buffer.ctypes.data % _ALIGNMENT
    return buffer[start : start + n_bytes].view(np.float32).reshape(n_rows, width)


def _hash_contexts(
    words: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash the context words or symbols per (token, feature), left-padding texts with a sentinel."""

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        shifted = np.empty(len(values) + distance, np.uint64)
        shifted[distance:] = values
        shifted[offsets[:, None] + np.arange(distance)] = 2**64 - 1
        return shifted[: len(values)]

    contexts = np.empty((len(words), len(FEATURES)), np.uint64)
    for feature_index, feature in enumerate(FEATURES):
        context = mix64(np.array([feature_index + 1], np.uint64))
        for distance in feature.distances:
            context = mix64(
                context + lag(symbols if feature.of_symbols else words, distance)
            )
        contexts[:, feature_index] = context
    return contexts


def _build_huffman_tree(freqs: np.ndarray, arity: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a Huffman tree with ``arity`` branches per node, minimizing the expected path length.

    Returns the cells of the leaves followed by those of the internal nodes (excluding the root,
    which is the last node), and a row of branch frequencies per internal node. Padding branches
    have zero frequency.
    """
    n_padding = (1 - len(freqs)) % (arity - 1)
    n_items = len(freqs)
    pending = np.arange(-n_padding, n_items)
    freqs = np.append(np.zeros(n_padding), freqs)
    merged = [pending[:0]]
    branch_freqs = [np.zeros((0, arity))]
    while len(pending) > 1:
        order = np.argsort(freqs, kind="stable")
        pending, freqs = pending[order], freqs[order]
        # Items no more frequent than the least frequent new node can be merged in the same pass.
        n_new_nodes = np.searchsorted(freqs, freqs[:arity].sum(), "right") // arity
        merged.append(pending[: n_new_nodes * arity])
        branch_freqs.append(freqs[: n_new_nodes * arity].reshape(n_new_nodes, arity))
        pending = np.append(
            pending[n_new_nodes * arity :], n_items + np.arange(n_new_nodes)
        )
        freqs = np.append(freqs[n_new_nodes * arity :], branch_freqs[-1].sum(axis=1))
        n_items += n_new_nodes
    return np.argsort(np.concatenate(merged))[n_padding:], np.vstack(branch_freqs)


def _log_normalize(freqs: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(freqs / freqs.sum(axis=1, keepdims=True)).astype(np.float32)


def _sum_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and their summed gradients. Only duplicates need the slow scatter-add.

    Rows are returned in ascending order so that the update accesses the weights sequentially.
    """
    packed_keys = np.sort(rows << 32 | np.arange(len(rows)))
    rows = packed_keys >> 32
    positions = packed_keys & 2**32 - 1
    is_first = np.append(True, rows[1:] != rows[:-1])
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    sums, duplicate_gradients = (
        gradients.take(positions.take(indices), axis=0)
        for indices in (first_indices, duplicate_indices)
    )
    _add_to_rows(
        sums,
        duplicate_indices - np.arange(1, len(duplicate_indices) + 1),
        duplicate_gradients,
    )
    return rows.take(first_indices), sums


def _add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add in place. Cost is per element, so float pairs are added as complex numbers if possible."""
    if table.shape[1] % 2 == 0:
        table = table.view(np.complex64)
        values = values.view(np.complex64)
    flat_indices = (rows * table.shape[1])[:, None] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))


def _as_records(table: np.ndarray) -> np.ndarray:
    """View each row as one opaque record, which NumPy scatters much faster than a numeric row."""
    return table.view(f"V{table.shape[1] * table.itemsize}").reshape(-1)
