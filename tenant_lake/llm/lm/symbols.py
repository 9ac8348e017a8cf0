"""Tokenize texts, hash words to tree leaves, and group the leaves into symbols."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenant_lake.llm.texts import NOT_SPACE, Texts, Words

SUFFIX_BYTES = 2

_N_SUFFIXES = 2**16

# Mass of the placeholder leaf added for each symbol that has no words.
_EPSILON = 1e-9


def tokenize(texts: Texts) -> Words:
    """Split each text into ASCII-lowercased words and append an empty word as the end token."""
    words = texts.lower().words(NOT_SPACE)
    starts = np.insert(words.starts, words.offsets[1:], texts.offsets[1:])
    ends = np.insert(words.ends, words.offsets[1:], texts.offsets[1:])
    return Words(words.data, starts, ends, words.offsets + np.arange(len(texts) + 1))


@dataclass(frozen=True)
class Leaves:
    """Maps words of any frequency or length to leaves through a fixed number of hash slots.

    Each slot that contains a training word is a leaf. ``numbers`` holds the leaf ID of each slot,
    and ``masses`` the token count of each leaf. A leaf's probability is split among its words in
    proportion to their counts, so the vocabulary can remain a distributed table of any size.
    """

    numbers: np.ndarray
    masses: np.ndarray

    @classmethod
    def fit(
        cls, word_counts: DataFrame, n_slots: int, n_symbols: int
    ) -> tuple[Leaves, np.ndarray]:
        """Return the leaves and their symbols, collecting at most one row per slot to the driver.

        The most frequent leaves each get a dedicated symbol. The rest share the second half of the
        symbols, grouped by the suffix of their most frequent word, which is a good indicator of
        language and part of speech.
        """

        def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = Texts.of(batch["word"])
                starts = texts.offsets[:-1]
                ends = texts.offsets[1:]
                offsets = np.arange(len(texts) + 1)
                slots = Words(texts.data, starts, ends, offsets).hashes() % n_slots
                suffixes = Words(
                    texts.data, np.maximum(ends - SUFFIX_BYTES, starts), ends, offsets
                )
                buckets = {"slot": slots, "ending": suffixes.hashes() % _N_SUFFIXES}
                columns = {
                    name: values.astype(np.int32) for name, values in buckets.items()
                }
                yield pa.record_batch(columns | {"n": batch["n"]})

        hashed_words = word_counts.mapInArrow(
            hash_words, "slot int, ending int, n bigint"
        )
        top_suffix = (F.max(col("n") * _N_SUFFIXES + col("ending")) % _N_SUFFIXES).cast(
            "int"
        )
        slots = hashed_words.groupBy("slot").agg(
            F.sum("n").alias("n"), top_suffix.alias("ending")
        )
        slots = slots.toArrow().sort_by([("n", "descending"), ("slot", "ascending")])
        leaf_ids = np.zeros(n_slots, np.int32)
        n_dedicated = min(len(slots), n_symbols // 2)
        leaf_ids[slots["slot"].to_numpy()] = np.arange(len(slots))
        symbols = n_dedicated + slots["ending"].to_numpy() % (n_symbols - n_dedicated)
        symbols[:n_dedicated] = np.arange(n_dedicated)
        unused_symbols = np.setdiff1d(np.arange(n_symbols), symbols)
        masses = np.append(
            slots["n"].to_numpy(), np.full(len(unused_symbols), _EPSILON)
        )
        return cls(leaf_ids, masses), np.append(symbols, unused_symbols)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the leaf ID per word hash. Unseen words in empty slots get an arbitrary leaf."""
        return self.numbers.take((hashes % len(self.numbers)).view(np.int64))
