"""Compute exact word counts for a corpus and collect its most frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from tenant_lake.llm.runtime import split_batches
from tenant_lake.llm.texts import Texts, Words

MAX_PENDING_WORDS = 2**19
MAX_FREQUENT_WORD_BYTES = 32


def word_counts(docs: DataFrame, tokenize: Callable[[Texts], Words]) -> DataFrame:
    """Return each distinct ``word`` (binary) in the documents with its count ``n``.

    Each task pre-aggregates its counts, so frequent words do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for chunk in split_batches(batches):
            counts = tokenize(Texts.of(chunk["text"])).strings().value_counts()
            pending.append(pa.table(counts.flatten(), names=["word", "n"]))
            if sum(map(len, pending[1:])) > MAX_PENDING_WORDS:
                pending = [_merge_word_counts(pending)]
            if len(pending[0]) > MAX_PENDING_WORDS:
                yield from pending.pop(0).to_batches(2**16)
        if pending:
            yield from _merge_word_counts(pending).to_batches(2**16)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` words of at most ``MAX_FREQUENT_WORD_BYTES``, most frequent first.

    Words with equal counts are included or excluded together. The cutoff comes from a histogram
    of the counts, so tasks do not each have to return ``limit`` words.
    """
    short_words = counts.filter(length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = (
        short_words.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).toArrow()
    )
    exceeds_limit = histogram["count"].to_numpy().cumsum() > limit
    cutoff = int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))
    frequent_words = short_words.filter(col("n") > cutoff).toArrow()
    return frequent_words.sort_by([("n", "descending"), ("word", "ascending")])


def _merge_word_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"word": sums["word"], "n": sums["n_sum"]})
