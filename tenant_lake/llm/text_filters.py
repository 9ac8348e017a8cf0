"""Five common heuristic quality filters for corpus cleaning, each producing a per-document flag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    char_length,
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    size,
    split,
    unhex,
)

from tenant_lake.llm.runtime import (
    configure_session,
    temp_column_name,
    materialize_to_storage,
)
from tenant_lake.operators.joins import join_on

FLAG_COLUMNS = ["is_short", "is_repetitive", "is_shouting", "has_markup", "is_copy"]


@dataclass(frozen=True)
class TextFilters:
    """Configurable quality filters. Words are split on ASCII whitespace and are case-sensitive."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 2
    markup_pattern: str = "[#$%&*|]"

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``FLAG_COLUMNS`` on documents (doc_id, text) and drop ``text``.

        Texts are not truncated, and null is treated as empty. ``is_copy`` is set if a document with
        a smaller id has the same text, regardless of that document's flags. Rows that share an id
        or have a null id are therefore not duplicates of each other. Empty input gives empty output.
        """
        configure_session(docs.sparkSession)
        text = coalesce("text", lit(""))
        words_col = temp_column_name()
        digest_col = temp_column_name()
        n_words = size(words_col).cast("bigint")
        n_distinct = size(array_distinct(words_col))
        n_chars = char_length(text)
        n_uppercase = regexp_count(text, lit("[A-Z]"))
        hundred = lit(100).cast("bigint")
        column_exprs = {
            "is_short": n_words < self.min_words,
            "is_repetitive": hundred * n_distinct < self.min_distinct_percent * n_words,
            "is_shouting": hundred * n_uppercase
            > self.max_capitals_percent * n_chars.cast("long"),
            "has_markup": text.rlike(self.markup_pattern),
            digest_col: unhex(sha2(text, 256)),
        }
        tokenized = docs.withColumn(
            words_col, array_remove(split(text, r"[\x20\x09-\x0D]"), "")
        )
        return _flag_duplicates(
            materialize_to_storage(
                tokenized.withColumns(column_exprs).drop("text", words_col)
            ),
            digest_col,
        )


def _flag_duplicates(df: DataFrame, digest_col: str) -> DataFrame:
    """Flag exact duplicates, joining on both digest and id to avoid skew from large groups."""
    marker_col = temp_column_name()
    originals = df.groupBy(digest_col).agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias(marker_col)
    )
    joined = join_on(df, originals, ["doc_id", digest_col], "left")
    is_duplicate = col(marker_col).isNull() & col("doc_id").isNotNull()
    return joined.withColumn("is_copy", is_duplicate).drop(marker_col, digest_col)
