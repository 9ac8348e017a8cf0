"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

A sample pairs one of a document's terms with a level below that term's weight. Two documents draw
the same sample with a probability equal to their generalised Jaccard similarity: the sum of minimum
weights divided by the sum of maximum weights. A fingerprint stores 16 bits per sample.

All randomness comes from hashing the term and the sample index. A fingerprint therefore depends
only on its own terms and weights, requires no shuffle, and is comparable across runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    length,
    lit,
    map_keys,
    map_values,
    sequence,
    substring,
)

from tenant_lake.functions.expressions import let
from tenant_lake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    list_parts,
    mix64,
    offsets_to_row_indices,
    run_offsets,
)
from tenant_lake.llm.runtime import configure_session, text_udf
from tenant_lake.llm.texts import NOT_SPACE, Texts, Words

SAMPLE_BYTES = 2
TERMS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class WeightedMinHash:
    """Computes fingerprints that estimate similarity with standard error <= 0.5 / sqrt(n_samples).

    A text's terms are its n-grams of ``term_words`` words, with ASCII letters lowercased, weighted
    by term frequency. Fingerprints are only comparable if computed with the same settings.
    """

    n_samples: int = 128
    term_words: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_samples, self.term_words) < 1:
            raise ValueError("n_samples and term_words must be positive.")

    def fingerprint_texts(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a binary fingerprint of each full text as ``output_col``, overwriting it if present.

        Identical texts, including duplicate rows, get identical fingerprints. Null, empty and blank
        texts all get the empty-set fingerprint, which shares no sample with any other. Empty input
        produces empty output.
        """
        configure_session(docs.sparkSession)
        return docs.withColumn(output_col, text_udf(self._of_texts, "binary")(text_col))

    def fingerprint_weights(
        self,
        df: DataFrame,
        weights_col: str = "weights",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Like :meth:`fingerprint_texts`, but for a map of arbitrary term weights, such as TF-IDF.

        Terms with null, non-finite or non-positive weights are ignored. A null map has no terms.
        """
        configure_session(df.sparkSession)
        weight_map = col(weights_col).cast("map<string,double>")
        fingerprint_udf = text_udf(self._of_weights, "binary", TERMS_PER_CHUNK)
        return df.withColumn(
            output_col, fingerprint_udf(map_keys(weight_map), map_values(weight_map))
        )

    def sample(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        row_indices: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        """Draw each row's samples from its distinct term hashes. ``row_indices`` must be ascending.

        Each distinct (term, weight) pair is ranked only once. Ties go to the smaller pair hash, so
        results are independent of the other rows in the batch.
        """
        samples = np.zeros((n_rows, self.n_samples), f"<u{SAMPLE_BYTES}")
        if not len(terms):
            return samples
        pair_hashes = mix64(terms + mix64(weights.view(np.uint64)))
        _, unique_indices, inverse = np.unique(
            pair_hashes, return_index=True, return_inverse=True
        )
        terms = terms[unique_indices]
        log_weights = np.log(weights[unique_indices]).astype(np.float32)
        row_starts = run_offsets(row_indices)[:-1]
        pair_indices = np.arange(len(terms))
        salts = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + self.seed % 2**64
        )
        for sample_index, salt in enumerate(salts):
            bits = mix64(terms + salt)
            levels, ranks = _draw_sample(bits, log_weights)
            min_indices = (
                np.minimum.reduceat(
                    (ranks << 32 | pair_indices).take(inverse), row_starts
                )
                & 2**32 - 1
            )
            sample_hashes = mix64(
                bits[min_indices]
                + levels[min_indices].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
            )
            samples[row_indices[row_starts], sample_index] = (
                sample_hashes % (256**SAMPLE_BYTES - 1) + 1
            )
        return samples

    def _of_texts(self, column: pa.Array) -> pa.Array:
        windows = Texts.of(column).lower().words(NOT_SPACE).windows(self.term_words)
        encoded = pa.array(windows.hashes).dictionary_encode()
        row_term_keys = np.sort(
            offsets_to_row_indices(windows.offsets) << 32 | encoded.indices.to_numpy()
        )
        offsets = run_offsets(row_term_keys)
        row_indices, codes = np.divmod(row_term_keys[offsets[:-1]], 2**32)
        terms = encoded.dictionary.to_numpy()[codes]
        counts = np.diff(offsets).astype(float)
        return _pack_samples(self.sample(terms, counts, row_indices, len(column)))

    def _of_weights(self, keys: pa.ListArray, values: pa.ListArray) -> pa.Array:
        term_strings, offsets = list_parts(keys)
        texts = Texts.of(term_strings)
        weights = values.flatten().fill_null(0).to_numpy()
        terms = Words(
            texts.data, texts.offsets[:-1], texts.offsets[1:], offsets
        ).hashes()
        is_valid = np.isfinite(weights) & (weights > 0)
        row_indices = offsets_to_row_indices(offsets)[is_valid]
        return _pack_samples(
            self.sample(terms[is_valid], weights[is_valid], row_indices, len(keys))
        )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def compute_match_ratio(pair: Column) -> Column:
        def is_match(start: Column) -> Column:
            left_sample, right_sample = (
                substring(pair[i], start, SAMPLE_BYTES) for i in (0, 1)
            )
            return left_sample == right_sample

        starts = sequence(lit(1), length(pair[0]), lit(SAMPLE_BYTES))
        return array_size(F.filter(starts, is_match)) * SAMPLE_BYTES / length(pair[1])

    return let(array(left, right), compute_match_ratio)


def _draw_sample(
    bits: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's level and rank from 64 random bits. The lowest rank becomes the sample.

    ``step`` and ``scale`` are the paper's r and c, both drawn from Gamma(2, 1) as the negative log
    of the product of two uniform variates. The rank is the log of the paper's a, in fixed point.
    """
    uniform = (bits.view("<u2").astype(np.float32) + 0.5) * 2**-16
    step = -np.log(uniform[0::4] * uniform[1::4])
    scale = -np.log(uniform[2::4] * uniform[3::4])
    phase = (bits * GOLDEN_GAMMA).view("<u2")[3::4].astype(np.float32) * 2**-16
    levels = np.floor(log_weights / step + phase)
    ranks = np.log(scale) - step * (levels - phase + 1)
    return levels, (ranks * 2**20).astype(np.int32).astype(np.int64)


def _pack_samples(samples: np.ndarray) -> pa.Array:
    return binary_array(samples.ravel(), np.arange(len(samples) + 1) * samples.shape[1])
