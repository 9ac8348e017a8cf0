"""Fit the language model on a corpus, and score documents with it."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from tenant_lake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    row_sums,
    struct_array,
)
from tenant_lake.llm.lm.maxent import FEATURES, MaxEnt
from tenant_lake.llm.lm.symbols import Leaves, tokenize
from tenant_lake.llm.lm.training import StoredWeights, shared_weights, train
from tenant_lake.llm.runtime import (
    configure_session,
    materialize_to_storage,
    text_udf,
    with_struct_fields,
)
from tenant_lake.llm.texts import Texts
from tenant_lake.llm.vocabulary import collect_most_frequent, word_counts

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, score double, log_weights double, "
    "rare array<struct<word: binary, score_per_count: float>>"
)


@dataclass(frozen=True)
class CorpusModel:
    """Word-level language model of P(word | preceding words) over the full corpus vocabulary.

    ``tree`` and ``weights`` predict a word's leaf, whose probability is split among its words in
    proportion to their counts. Out-of-vocabulary words get their add-one smoothed unigram
    probability. ``counts`` (word, n) holds the full vocabulary. Only the ``frequent`` words are
    broadcast; rare words are looked up with a join.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    frequent: Broadcast
    tree: Broadcast
    weights: StoredWeights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return token counts and log10 probabilities for each row of ``docs`` (doc_id, text).

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``score`` is the
        log10 probability under the model, and ``base_score`` under an add-one unigram baseline.

        A null or empty text consists of the end token only, and texts are never truncated. IDs are
        passed through, so they may be null or duplicated. Other columns are ignored.
        """
        configure_session(docs.sparkSession)
        frequent = self.frequent
        tree = self.tree
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            leaves, base_model = tree.value
            maxent = replace(base_model, weights=shared_weights(weights))
            return _score_texts(texts, frequent.value, leaves, maxent)

        rows = docs.select("doc_id", "text", monotonically_increasing_id().alias("row"))
        rows = materialize_to_storage(
            with_struct_fields(
                rows, text_udf(score_texts, _PARTIAL_SCORE_SCHEMA, 2**22)("text")
            ).drop("text")
        )
        n = col("n")
        rare_word_scores = (
            rows.select("row", inline("rare"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*"),
                F.sum(log10(n + 1)),
                F.sum(log10(n) + col("score_per_count")),
            )
            .toDF("row", "n_seen", "log_seen", "seen_score")
        )
        total = self.n_tokens + self.n_words + 1
        n_tokens = col("n_tokens")
        n_known = col("n_frequent") + zeroifnull("n_seen")
        known_log_prob = math.log10(1 - 1 / total) if total > 1 else 0
        oov_adjustment = n_known * known_log_prob - (n_tokens - n_known) * math.log10(
            total
        )
        log_weights = col("log_weights") + zeroifnull("log_seen")
        rows = rows.withColumn("n_frequent", n_tokens - size("rare"))
        return rows.join(rare_word_scores, "row", "left").select(
            "doc_id",
            n_tokens,
            n_known.alias("n_known"),
            (log_weights - n_tokens * math.log10(total)).alias("base_score"),
            (col("score") + zeroifnull("seen_score") + oov_adjustment).alias("score"),
        )


def fit_corpus_model(
    docs: DataFrame,
    n_classes: int = 32,
    rows_per_feature: int = 2**17,
    steps: int = 3,
    broadcast_words: int = 2**18,
    n_slots: int = 2**20,
) -> CorpusModel:
    """Compute exact token counts for ``docs`` (text) and train the model for one epoch.

    Words are hashed into ``n_slots`` slots, which a tree groups into ``n_classes`` squared symbols.
    Driver and worker memory is bounded by the parameters alone: with the defaults, about 25 MB for
    the tree and 64 MiB for the weights. Increase them for a large corpus to reduce hash collisions.
    Duplicate rows are all counted, and null text is treated as empty. Empty input produces an empty
    vocabulary.
    """
    sc = configure_session(docs.sparkSession).sparkContext
    counts = materialize_to_storage(word_counts(docs, tokenize))
    n_tokens, n_words = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    frequent = sc.broadcast(
        collect_most_frequent(counts, broadcast_words).combine_chunks()
    )
    leaves, symbols = Leaves.fit(counts, n_slots, n_classes**2)
    tree = sc.broadcast((leaves, MaxEnt.unigram(leaves.masses, 0, symbols)))
    initial_weights = StoredWeights(len(FEATURES) * rows_per_feature, n_classes)
    weights = train(docs, tree, initial_weights, n_tokens, steps)
    return CorpusModel(counts, n_tokens, n_words, frequent, tree, weights)


def _score_texts(
    column: pa.Array, frequent: pa.Table, leaves: Leaves, maxent: MaxEnt
) -> pa.Array:
    """Return each text's partial scores and the ``rare`` words that need a vocabulary join."""
    tokens = tokenize(Texts.of(column))
    words = tokens.strings()
    hashes = tokens.hashes()
    offsets = tokens.offsets
    counts = (
        frequent["n"].take(pc.index_in(words, frequent["word"])).fill_null(0).to_numpy()
    )
    leaf_ids, is_rare = leaves.of(hashes), counts == 0
    leaf_log_probs = maxent.log_probabilities(leaf_ids, offsets, hashes) / math.log(10)
    score_per_count = (leaf_log_probs - np.log10(leaves.masses.take(leaf_ids))).astype(
        np.float32
    )
    rare_words = struct_array(
        word=words.filter(is_rare), score_per_count=score_per_count[is_rare]
    )
    return struct_array(
        n_tokens=tokens.counts(),
        score=row_sums(
            np.where(is_rare, 0, score_per_count + np.log10(counts + is_rare)), offsets
        ),
        log_weights=row_sums(np.log10(counts + 1), offsets),
        rare=list_array(rare_words, lengths_to_offsets(row_sums(is_rare, offsets))),
    )
