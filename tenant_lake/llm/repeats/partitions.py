"""Find repeated substrings by building and scanning a small suffix array per suffix partition.

Segments are first shuffled as hashes, and singleton partitions (nearly all of them) are dropped.
Identical segments are deduplicated into one variant with a count before any bytes are fetched and
sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    struct,
)
from xxhash import xxh3_128_digest

from tenant_lake.llm.arrays import list_parts, offsets_to_row_indices
from tenant_lake.llm.repeats.segments import (
    SEGMENTS_SCHEMA,
    WORD_RUNS_SCHEMA,
    Segmenter,
    short_word_runs,
    slices,
)
from tenant_lake.llm.repeats.suffix_array import Segment, maximal_repeats
from tenant_lake.llm.runtime import split_batches, map_rows, materialize_to_storage
from tenant_lake.llm.texts import Texts
from tenant_lake.operators.joins import broadcast_if_small, join_on
from tenant_lake.operators.ranking import first_row_per_group

TEXT_KEY = ["id", "digest"]
VARIANT_KEY = ["core", "variant"]
# Location of one example occurrence of a variant: the text key and the segment's start offset.
EXAMPLE_COLUMNS = {"example_id": "id", "example_digest": "digest", "base": "start"}

Spans = Iterator[tuple[int, int, int, bytes | None]]
SpanReporter = Callable[[Sequence[Segment], int], Spans]


def each_occurrence(segments: Sequence[Segment], min_length: int) -> Spans:
    """Yield (segment index, start, end, repeat hash) for every occurrence of every repeat.

    Repeats are maximal only within the segments, so a longer passage yields overlapping spans.
    """
    for text, occurrences in maximal_repeats(segments, min_length):
        repeat_hash = xxh3_128_digest(text)
        for segment_idx, start in occurrences:
            yield segment_idx, start, start + len(text), repeat_hash


def covered_bytes(segments: Sequence[Segment], min_length: int) -> Spans:
    """Yield at most one merged span per segment, covering all its repeats, with no repeat hash.

    All occurrences in a segment contain its anchor, so their union is contiguous.
    """
    extents: dict[int, tuple[int, int]] = {}
    for segment_idx, start, end, _ in each_occurrence(segments, min_length):
        min_start, max_end = extents.get(segment_idx, (start, end))
        extents[segment_idx] = min(min_start, start), max(max_end, end)
    return ((segment_idx, *extent, None) for segment_idx, extent in extents.items())


def scan_corpus(
    texts: DataFrame, min_length: int, max_variants: int, merge: bool
) -> DataFrame:
    """Return the repeated spans (id, digest, start, end, repeat) in texts (id, digest, text).

    Spans come from :func:`each_occurrence`, or from :func:`covered_bytes` if ``merge`` is set.
    Each suffix array is limited to ``max_variants`` segments.
    """
    if min(min_length, max_variants) < 1:
        raise ValueError("min_length and max_variants must be positive.")
    segmenter = Segmenter(min_length)
    reporter = covered_bytes if merge else each_occurrence

    def scan(
        texts: DataFrame, segment_func: Callable, steps: Sequence[int]
    ) -> DataFrame:
        all_segments = texts.mapInArrow(
            lambda batches: map(segment_func, slices(batches, min_length - 1)),
            SEGMENTS_SCHEMA,
        )
        segments = _drop_singleton_segments(all_segments)
        variants = _fetch_variants(texts, segments)
        is_oversized = col("n_variants") > max_variants
        spans = _scan_partitions(variants.filter(~is_oversized), min_length, reporter)
        oversized = variants.filter(is_oversized).withColumnsRenamed(
            dict(zip(VARIANT_KEY, TEXT_KEY))
        )
        if not oversized.isEmpty():
            sub_spans = scan(
                oversized, partial(segmenter.recut, step=steps[0]), steps[1:]
            )
            spans = spans.union(_merge_segment_spans(sub_spans) if merge else sub_spans)
        if merge:
            return _trim_segments_to_spans(segments, variants, spans)
        return _expand_variant_spans(segments, spans, min_length)

    texts = texts.withColumn("copies", lit(1).cast("bigint"))
    return scan(texts, segmenter.cut, segmenter.finer_steps())


def scan_word_runs(texts: DataFrame, min_words: int, min_length: int) -> DataFrame:
    """Return the spans of repeated ``min_words``-word n-grams shorter than ``min_length`` bytes."""
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    extract_ngrams = partial(short_word_runs, n_words=min_words, length=min_length)
    ngrams = texts.mapInArrow(
        lambda batches: map(extract_ngrams, split_batches(batches)), WORD_RUNS_SCHEMA
    )
    repeated = _drop_singleton_segments(ngrams.withColumn("copies", lit(1)))
    return repeated.select(*TEXT_KEY, "start", "end", _null_repeat_column())


def _merge_segment_spans(spans: DataFrame) -> DataFrame:
    """Merge sub-segment spans into one span per segment. They all overlap at its anchor."""
    return spans.groupBy(*TEXT_KEY).agg(
        F.min("start"), F.max("end"), _null_repeat_column()
    )


def _expand_variant_spans(
    segments: DataFrame, spans: DataFrame, min_length: int
) -> DataFrame:
    """Join each segment to the spans of its variant."""
    start, length = col("start"), col("length")
    base_offsets = sequence(
        start, start + col("extent") - length, length - min_length + 1
    )
    occurrences = segments.select(
        *TEXT_KEY, *VARIANT_KEY, explode(base_offsets).alias("base")
    )
    return join_on(occurrences, spans, VARIANT_KEY).select(
        *TEXT_KEY, *_absolute_span_bounds(), "repeat"
    )


def _trim_segments_to_spans(
    segments: DataFrame, variants: DataFrame, spans: DataFrame
) -> DataFrame:
    """Trim segments to their variant's span (at most one) without shuffling them by variant.

    A variant with multiple copies is repeated in full, so one that is not fully covered occurs only
    at its example location, and only that segment needs trimming. This avoids data skew from
    heavily duplicated passages.
    """
    partial_spans = (
        variants.join(spans, VARIANT_KEY, "left")
        .fillna(0, ["start", "end"])
        .filter(col("end") - col("start") < col("length"))
        .select(*EXAMPLE_COLUMNS, "start", "end")
    )
    full_spans = segments.select(*TEXT_KEY, "start", lit(0), "extent")
    return (
        full_spans.toDF(*TEXT_KEY, "base", "start", "end")
        .union(partial_spans)
        .repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY, "base")
        .agg(F.max("start").alias("start"), F.min("end").alias("end"))
        .filter(col("start") < col("end"))
        .select(*TEXT_KEY, *_absolute_span_bounds(), _null_repeat_column())
    )


def _absolute_span_bounds() -> list[Column]:
    return [(col("base") + col(bound)).alias(bound) for bound in ("start", "end")]


def _null_repeat_column() -> Column:
    return lit(None).cast("binary").alias("repeat")


def _drop_singleton_segments(segments: DataFrame) -> DataFrame:
    """Drop segments whose partition key occurs only once, and materialize the result."""
    segments = materialize_to_storage(segments)
    repeated_cores = (
        segments.groupBy("core").agg(F.sum("copies").alias("n")).filter(col("n") > 1)
    )
    return materialize_to_storage(
        join_on(segments, repeated_cores.select("core"), ["core"], "left_semi")
    )


def _fetch_variants(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Materialize each variant with its bytes, copy count, example location and partition size."""
    copy_counts = segments.groupBy(*VARIANT_KEY).agg(F.sum("copies").alias("copies"))
    partition_sizes = copy_counts.groupBy("core").agg(
        count("copies").alias("n_variants")
    )
    examples = first_row_per_group(
        segments.drop("copies"), VARIANT_KEY, [*TEXT_KEY, "start"]
    )
    fields = [*VARIANT_KEY, *EXAMPLE_COLUMNS, "copies", "n_variants", "lead", "length"]
    variants_by_text = materialize_to_storage(
        join_on(examples.join(copy_counts, VARIANT_KEY), partition_sizes, ["core"])
        .withColumns({name: col(source) for name, source in EXAMPLE_COLUMNS.items()})
        .groupBy(*TEXT_KEY)
        .agg(collect_list(struct(*fields)).alias("wanted"))
    )

    def extract_variant_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            chunk_texts, (spans, offsets) = Texts.of(chunk["text"]), list_parts(
                chunk["wanted"]
            )
            starts = (
                spans.field("base").to_numpy()
                + chunk_texts.offsets[offsets_to_row_indices(offsets)]
            )
            bounds = np.column_stack(
                [starts, starts + spans.field("length").to_numpy()]
            )
            data = chunk_texts.data.tobytes()
            variant_bytes = pa.array(
                [data[start:end] for start, end in bounds.tolist()], pa.binary()
            )
            yield pa.record_batch(
                {name: spans.field(name) for name in fields} | {"text": variant_bytes}
            )

    example_texts = join_on(
        texts,
        broadcast_if_small(variants_by_text.select(*TEXT_KEY)),
        TEXT_KEY,
        "left_semi",
    )
    schema = ", ".join([*(f"{name} bigint" for name in fields), "text binary"])
    requests = join_on(example_texts, variants_by_text, TEXT_KEY).select(
        "text", "wanted"
    )
    return materialize_to_storage(requests.mapInArrow(extract_variant_bytes, schema))


def _scan_partitions(
    variants: DataFrame, min_length: int, reporter: SpanReporter
) -> DataFrame:
    def find_occurrences(rows: Iterator[dict]) -> Iterator[dict]:
        for core, group in groupby(rows, itemgetter("core")):
            partition = list(group)
            segments = [
                Segment(row["text"], row["lead"], row["copies"]) for row in partition
            ]
            for segment_idx, start, end, repeat_hash in reporter(segments, min_length):
                variant = partition[segment_idx]["variant"]
                yield dict(
                    core=core, variant=variant, start=start, end=end, repeat=repeat_hash
                )

    variants = variants.select(*VARIANT_KEY, *Segment._fields)
    sorted_variants = variants.repartition("core").sortWithinPartitions("core")
    schema = "core bigint, variant bigint, start bigint, end bigint, repeat binary"
    return map_rows(sorted_variants, find_occurrences, schema)
