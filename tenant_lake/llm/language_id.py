"""Identify the languages in a text and their proportions using a mixture model.

Each text is split into segments of a few words. A segment is assumed to be monolingual, and its
likelihood under each language is computed from its byte n-grams. Expectation-maximisation (EM)
estimates the mixture proportions, and a language is included only if it improves the
log-likelihood by more than a penalty (following Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenant_lake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    struct_array,
)
from tenant_lake.llm.runtime import (
    split_batches,
    configure_session,
    text_udf,
    with_struct_fields,
)
from tenant_lake.llm.texts import Texts

UNDETERMINED = "und"
NGRAM_BYTES = (1, 2, 3, 4)
SEGMENT_BYTES = 32
SMOOTHING = 0.01
EM_ITERATIONS = 12

# The model is collected to the driver and broadcast, so larger models are rejected.
MAX_MODEL_CELLS = 2**26

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-gram buckets for each language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 12.0) -> DataFrame:
        """Add the ``lang_pred``, ``score`` and ``mixture`` columns.

        ``mixture`` is sorted by descending share; ``lang_pred`` and ``score`` are its top language
        and share. Ties are broken by language sort order. If a text is null or has no letters, or
        the model has no languages, the result is ``und`` with score 0 and an empty mixture.

        Predictions depend only on the full text, so other columns may contain nulls or duplicates.
        Existing columns with the output names are overwritten.
        """
        broadcast_model = configure_session(docs.sparkSession).sparkContext.broadcast(
            self
        )
        predict_udf = text_udf(
            lambda texts: broadcast_model.value.predict(texts, penalty),
            _PREDICTION_SCHEMA,
            2**18,
        )
        return with_struct_fields(docs, predict_udf("text"))

    def predict(self, column: pa.Array, penalty: float) -> pa.Array:
        shares = np.zeros((len(column), len(self.languages) + 1))
        if self.languages:
            shares[:, 1:] = select_mixtures(
                *self._stretch_likelihoods(column), penalty
            ).T
        has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False)
        shares[~has_letter.to_numpy(zero_copy_only=False)] = 0
        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        components = struct_array(
            lang=labels.take(order[shares > 0]), share=shares[shares > 0]
        )
        mixture = list_array(components, lengths_to_offsets((shares > 0).sum(axis=1)))
        return struct_array(
            lang_pred=labels.take(order[:, 0]), score=shares[:, 0], mixture=mixture
        )

    def _stretch_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods by (language, segment) and the offsets grouping segments by text.

        The n-grams overlap, so each sum is divided by the number of n-grams that cover a byte.
        """
        texts = _normalize_texts(column)
        segment_counts = -(-np.diff(texts.offsets) // SEGMENT_BYTES)
        segment_bounds = np.append(
            concat_ranges(texts.offsets[:-1], segment_counts, SEGMENT_BYTES),
            len(texts.data),
        )
        log_likelihoods = np.zeros((len(self.languages), segment_counts.sum()))
        for buckets in _ngram_buckets(
            texts, self.log_probabilities.shape[1].bit_length() - 1
        ):
            for sums, log_probs in zip(log_likelihoods, self.log_probabilities):
                sums += row_sums(log_probs.take(buckets), segment_bounds)
        return log_likelihoods / sum(NGRAM_BYTES), lengths_to_offsets(segment_counts)


def fit_language_model(docs: DataFrame, bits: int = 16) -> LanguageModel:
    """Fit a model from the n-gram counts of ``docs`` (text, lang), without truncating or deduplicating.

    Rows with a null language are ignored, and languages whose texts have no letters are omitted.
    Each language has ``2**bits`` hash buckets, regardless of the number of languages.
    """
    configure_session(docs.sparkSession)
    labelled = docs.select("text", col("lang").cast("string")).dropna()
    n_languages = docs.select("lang").distinct().count()
    if n_languages * 2**bits > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_languages} different labels are too many for {bits} bits each."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**bits, np.int64))
        for chunk in split_batches(batches):
            for language in chunk["lang"].unique():
                texts = _normalize_texts(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                for buckets in _ngram_buckets(texts, bits):
                    counts[language.as_py()] += np.bincount(buckets, minlength=2**bits)
        for language, bucket_counts in counts.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "n": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 2**bits))
    counts[pc.index_in(totals["lang"], languages), totals["bucket"]] = totals["n"]
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / 2**bits
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def select_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture proportions, by (language, text), with the best penalised likelihood.

    Languages are added in descending order of their share in the full mixture. The full mixture is
    an upper bound on any subset's likelihood, so the search stops early for a text once the
    possible gain cannot outweigh the penalty for another language.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -500)
    )
    shape = len(likelihoods), len(offsets) - 1
    full_shares, upper_bounds = _fit_proportions(
        likelihoods, offsets, np.ones(shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    best_shares = np.zeros(shape)
    best_scores = np.full(shape[1], -np.inf)
    active_texts = np.flatnonzero(np.diff(offsets))
    n_languages = 1
    while len(active_texts) and n_languages <= len(likelihoods):
        segment_counts = np.diff(offsets)[active_texts]
        active_likelihoods = likelihoods[
            :, concat_ranges(offsets[active_texts], segment_counts)
        ]
        shares, scores = _fit_proportions(
            active_likelihoods,
            lengths_to_offsets(segment_counts),
            ranks[:, active_texts] < n_languages,
        )
        is_better = scores - n_languages * penalty > best_scores[active_texts]
        best_shares[:, active_texts[is_better]] = shares[:, is_better]
        best_scores[active_texts[is_better]] = scores[is_better] - n_languages * penalty
        n_languages += 1
        active_texts = active_texts[
            upper_bounds[active_texts] - n_languages * penalty
            > best_scores[active_texts]
        ]
    return best_shares


def _fit_proportions(
    likelihoods: np.ndarray, offsets: np.ndarray, is_allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return the proportions and each text's log-likelihood."""
    segment_counts = np.diff(offsets)
    shares = is_allowed / is_allowed.sum(axis=0)
    joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
    for _ in range(EM_ITERATIONS):
        expected_counts = row_sums(joint / joint.sum(axis=0), offsets)
        previous = shares
        shares = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        if np.allclose(previous, shares, atol=1e-9):
            break
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
    return shares, row_sums(np.log(joint.sum(axis=0)), offsets)


def _normalize_texts(column: pa.Array) -> Texts:
    """Lowercase texts and keep runs of letters and non-ASCII characters, separated by one space."""
    texts = Texts.of(pc.utf8_lower(column)).translate(_LETTER_TRANSLATION_TABLE)
    is_letter = texts.data != ord(" ")
    return texts.keep(is_letter | np.roll(is_letter, 1) & ~texts.first_bytes())


def _ngram_buckets(texts: Texts, bits: int) -> Iterator[np.ndarray]:
    """For each length, yield the buckets of the n-grams ending at each byte, left-padding with spaces."""
    data = texts.data.astype(np.uint32)
    is_text_start = texts.first_bytes()
    ngrams = np.zeros_like(data)
    for length in NGRAM_BYTES:
        ngrams = np.roll(ngrams, 1)
        ngrams[is_text_start] = int.from_bytes(b" " * min(length - 1, 1), "big")
        ngrams = ngrams << 8 | data
        yield (ngrams * 0x9E3779B1 >> 32 - bits).astype(np.intp)
