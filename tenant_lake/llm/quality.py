"""Train an ordinal quality classifier on hashed text features, and filter documents with it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tenant_lake.llm.arrays import (
    binary_array,
    unpack_binary,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from tenant_lake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from tenant_lake.llm.runtime import (
    configure_session,
    materialize_to_storage,
    text_udf,
    with_struct_fields,
)
from tenant_lake.llm.texts import ALPHANUMERIC, NOT_SPACE, Texts

FEATURE_BITS = 18
STEM_BYTES = 4

_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """Scores each row using only its full text, so IDs may be null or duplicated.

    A null or empty text has no features and gets the probabilities for a score of zero. A model
    trained without ratings returns nulls and keeps every row. A model trained on a single grade
    always predicts that grade.
    """

    ordinal: OrdinalModel

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or overwrite the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true when that is at
        least ``min_probability``.
        """
        configure_session(docs.sparkSession)
        return with_struct_fields(docs, self._scores(min_grade, min_probability))

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that :meth:`score` would flag as ``keep``, with the schema unchanged."""
        configure_session(docs.sparkSession)
        return docs.filter(self._scores(min_grade, min_probability)["keep"])

    def _scores(self, min_grade: float, min_probability: float) -> Column:
        model = self.ordinal

        def score_texts(column: pa.Array) -> pa.Array:
            probabilities = model.probabilities(text_features(Texts.of(column)))
            probabilities = probabilities[:, : len(model.grades)]
            tail_probs = probabilities @ (model.grades >= min_grade)
            is_unknown = np.full(len(column), len(model.grades) == 0)
            return struct_array(
                expected_grade=pa.array(probabilities @ model.grades, mask=is_unknown),
                tail_probability=pa.array(tail_probs, mask=is_unknown),
                keep=is_unknown | (tail_probs >= min_probability),
            )

        schema = "expected_grade double, tail_probability double, keep boolean"
        return text_udf(score_texts, schema)("text")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    penalty: float = 0.03,
    max_iterations: int = 80,
) -> QualityModel:
    """Fit a quality model on the ``docs`` (doc_id, text) that have ``ratings`` (doc_id, grade).

    Training uses a deterministic random sample of untruncated rated texts, limited to ``max_rows``
    rows and ``max_bytes`` in total. Ratings with a null ID or grade are dropped, and the rest are
    deduplicated. Different grades for the same document are separate examples.
    """
    configure_session(docs.sparkSession)
    texts = docs.select("doc_id", xxhash64("text").alias("digest"), "text")
    grades = ratings.select("doc_id", col("grade").cast("double")).dropna()
    size = zeroifnull(octet_length("text")).alias("size")
    rated_docs = (
        texts.select("doc_id", "digest", size)
        .distinct()
        .join(grades.distinct(), "doc_id")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id", "digest", "grade"]
    candidates = (
        rated_docs.filter(col("size") <= max_bytes).orderBy(*sort_keys).limit(max_rows)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy(*sort_keys)
    )
    sample = materialize_to_storage(
        candidates.withColumn("so_far", cumulative_bytes).filter(
            col("so_far") <= max_bytes
        )
    )

    def pack_features(column: pa.Array) -> pa.Array:
        rows = text_features(Texts.of(column))
        return struct_array(
            columns=binary_array(rows.columns, rows.offsets),
            values=binary_array(rows.values, rows.offsets),
        )

    examples = texts.join(broadcast(sample), ["doc_id", "digest"]).distinct()
    features = with_struct_fields(
        examples, text_udf(pack_features, "columns binary, values binary")("text")
    )
    table = (
        features.select("so_far", "grade", "columns", "values")
        .toArrow()
        .sort_by("so_far")
    )
    columns, offsets = unpack_binary(table["columns"], np.int32)
    rows = SparseRows(columns, unpack_binary(table["values"], np.float32)[0], offsets)
    targets = table["grade"].to_numpy()
    return QualityModel(
        fit_ordinal(rows, targets, 2**FEATURE_BITS, penalty, max_iterations)
    )


def text_features(texts: Texts) -> SparseRows:
    """Extract hashed features for words, stems and token shapes such as ``Aa,``.

    Shape features also encode whether a token repeats the previous one. Each value is the square
    root of the feature's relative frequency in its text, so rows have unit L2 norm.
    """
    words = texts.lower().words(ALPHANUMERIC)
    tokens = texts.words(NOT_SPACE)
    char_classes = texts.translate(_SHAPE_TRANSLATION_TABLE)
    shapes = char_classes.keep(
        (char_classes.data != np.roll(char_classes.data, 1)) | texts.first_bytes()
    )
    is_repeat = np.ones(len(tokens) + 1, np.uint64)
    is_repeat[run_offsets(tokens.hashes(), offsets_to_row_indices(tokens.offsets))] = 0
    stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    shape_hashes = ~shapes.words(NOT_SPACE).hashes() + is_repeat[:-1]
    hashes = np.concatenate(
        [words.hashes(), stems.hashes() >> FEATURE_BITS, shape_hashes]
    )
    row_ids = np.concatenate(
        [offsets_to_row_indices(terms.offsets) for terms in (words, stems, tokens)]
    )
    flat_indices = np.sort(
        row_ids << FEATURE_BITS | hashes.view(np.int64) & (2**FEATURE_BITS - 1)
    )
    runs = run_offsets(flat_indices)
    rows, columns = np.divmod(flat_indices[runs[:-1]], 2**FEATURE_BITS)
    frequencies = np.diff(runs) / np.bincount(row_ids)[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(
        columns.astype(np.int32), np.sqrt(frequencies, dtype=np.float32), offsets
    )
