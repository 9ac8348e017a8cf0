"""Find and remove every passage of at least ``min_length`` bytes that occurs more than once.

All functions take ``docs`` (doc_id, text) and process the full texts as UTF-8 bytes. A repeat never
crosses a document boundary, but may occur twice in one document and overlap itself. Null text is
treated as empty. Every row is a document, even with a null ID, so duplicate rows count as repeats
of each other. All occurrences are treated equally: the first is not preserved. Empty input produces
an empty result. ``max_variants`` limits the suffix array size per task and never affects results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    greatest,
    lead,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tenant_lake.llm.repeats.partitions import TEXT_KEY, scan_corpus, scan_word_runs
from tenant_lake.llm.repeats.suffix_array import DIVERSE
from tenant_lake.llm.runtime import (
    configure_session,
    temp_column_name,
    materialize_to_storage,
)
from tenant_lake.llm.spans import empty_spans, text_outside_spans
from tenant_lake.operators.joins import broadcast_if_small, join_on, hint_shuffle_join
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.ranking import first_row_per_group

MIN_LENGTH = 400
MAX_VARIANTS = 1024

# A repeat counts as a passage if it has over 50 words, or at least as many bytes as 50 short words.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250

_MODEL_KEY = ["model_id", "model_digest"]
_MATCH_LENGTHS_SCHEMA = (
    "id bigint, digest bigint, copies bigint, repeat binary, start bigint, length bigint, "
    "preceding bigint, following bigint"
)


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_variants: int = MAX_VARIANTS,
    name: str = "repeated_spans",
    min_words: int | None = None,
) -> DataFrame:
    """Add a column of the merged byte spans (start, end) covered by repeats.

    If ``min_words`` is set, repeats of at least that many whitespace-delimited words are included
    regardless of their byte length.
    """
    return with_repeated_spans_by_rule(
        docs, {name: (min_length, min_words)}, max_variants
    )


def with_repeated_spans_by_rule(
    docs: DataFrame,
    rules: Mapping[str, tuple[int, int | None]],
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Add one column of repeated spans per rule, as in :func:`with_repeated_spans`.

    ``rules`` maps each output column name to a ``(min_length, min_words)`` pair.
    """
    texts = _select_keyed_texts(docs)
    for name, (min_length, min_words) in rules.items():
        raw_spans = scan_corpus(texts, min_length, max_variants, merge=True)
        if min_words is not None:
            raw_spans = raw_spans.union(scan_word_runs(texts, min_words, min_length))
        temp_col = temp_column_name()
        spans = _merge_spans_by_text(raw_spans).select(
            struct(*TEXT_KEY, "spans").alias(temp_col)
        )
        join_condition = [
            col(temp_col)[field] == key for field, key in zip(TEXT_KEY, _text_key())
        ]
        joined = docs.join(broadcast_if_small(spans), join_condition, "left")
        docs = joined.withColumn(
            name, coalesce(col(temp_col)["spans"], empty_spans())
        ).drop(temp_col)
    return docs


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_variants: int = MAX_VARIANTS,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeats from ``text``, preserving all rows, columns and null texts.

    A multi-byte character is kept or removed with its first byte, so the texts remain valid UTF-8.
    """
    spans_col = temp_column_name()
    docs_with_spans = with_repeated_spans(
        docs, min_length, max_variants, spans_col, min_words
    )
    return docs_with_spans.withColumn(
        "text", text_outside_spans("text", spans_col)
    ).drop(spans_col)


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Return one row (group_id, length, doc_id, start) per occurrence of each maximal repeat.

    No group can be extended by a byte on either side without losing an occurrence. Groups nest, so
    a cluster of near-duplicates can produce many more rows than it has documents. Exact duplicate
    rows are listed once.

    Every maximal repeat begins with a section found by the scan. Each pass compares a section's
    occurrences with a reference occurrence; those that diverge from it in the same way are compared
    with each other in the next pass. A group reachable from several sections is taken from the one
    with the most occurrences, which contains them all. This way the result, by far the largest
    table here, is built last and never shuffled.
    """
    texts = _select_keyed_texts(docs)
    sections = scan_corpus(texts, min_length, max_variants, merge=False)
    texts = materialize_to_storage(
        texts.groupBy(*TEXT_KEY, "text").agg(count("*").alias("copies"))
    )
    passes = [
        _compute_match_lengths(
            materialize_to_storage(
                sections.select(*TEXT_KEY, "repeat", "start").distinct()
            ),
            texts,
        )
    ]
    while not (
        branches := materialize_to_storage(_split_diverging_occurrences(passes[-1]))
    ).isEmpty():
        passes.append(_compute_match_lengths(branches, texts))
    matches = materialize_to_storage(union_by_name(passes))
    groups = materialize_to_storage(
        first_row_per_group(
            _maximal_depths(matches), ["group_id"], [desc("n"), "repeat"]
        )
    )
    doc_matches = matches.join(docs.select(*_text_key(), "doc_id").distinct(), TEXT_KEY)
    occurrences = materialize_to_storage(
        doc_matches.select("repeat", "length", "doc_id", "start")
    )
    is_member = col("length") >= col("depth")
    members = join_on(
        groups.drop("n"), hint_shuffle_join(occurrences), ["repeat"], "inner", is_member
    )
    return members.select("group_id", col("depth").alias("length"), "doc_id", "start")


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``spans`` array.

    Merging uses a window over sorted rows, so only the merged boundaries are collected into a list.
    """
    window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    start = col("start")
    end = greatest("end", prev_max_end)
    boundaries = spans.select(
        *TEXT_KEY,
        when(coalesce(start > prev_max_end, lit(True)), start).alias("start"),
        when(coalesce(lead(start).over(window) > end, lit(True)), end).alias("end"),
    )
    boundary_lists = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    by_text = boundaries.groupBy(*TEXT_KEY).agg(*boundary_lists)
    return by_text.select(*TEXT_KEY, arrays_zip("start", "end").alias("spans"))


def _text_key() -> list[Column]:
    """Return a composite key (id, digest) shared only by rows with the same ID and text."""
    numeric_id = coalesce(col("doc_id").cast("bigint"), lit(0))
    return [numeric_id.alias("id"), xxhash64("doc_id", "text").alias("digest")]


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    configure_session(docs.sparkSession)
    return docs.select(*_text_key(), "text")


def _compute_match_lengths(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each occurrence with its repeat's reference (``model``) and materialize the result.

    Each row has the match ``length`` and the bytes ``preceding`` and ``following`` the match.
    The reference occurrence is chosen by hash, which keeps the number of passes low.
    """
    hashed = occurrences.withColumn("draw", xxhash64(*occurrences.columns))
    refs = first_row_per_group(hashed, ["repeat"], ["draw", *TEXT_KEY, "start"])
    refs = refs.select(*TEXT_KEY, "start", "repeat").toDF(
        *_MODEL_KEY, "model_start", "repeat"
    )
    sections = collect_list(struct("repeat", "start", "model_start")).alias("sections")
    pairs = (
        join_on(occurrences, materialize_to_storage(refs), ["repeat"])
        .groupBy(*TEXT_KEY, *_MODEL_KEY)
        .agg(sections)
    )
    ref_texts = texts.drop("copies").toDF(*_MODEL_KEY, "model")
    text_pairs = join_on(join_on(pairs, texts, TEXT_KEY), ref_texts, _MODEL_KEY)
    text_pairs = text_pairs.select(*TEXT_KEY, "copies", "text", "model", "sections")
    return materialize_to_storage(
        text_pairs.mapInArrow(_compare_with_models, _MATCH_LENGTHS_SCHEMA)
    )


def _split_diverging_occurrences(matches: DataFrame) -> DataFrame:
    """Regroup occurrences into new repeats by the offset and byte of their first mismatch."""
    branch_id = unhex(md5(concat_ws(" ", F.hex("repeat"), "length", "following")))
    diverging = matches.filter(col("following") != DIVERSE).withColumn(
        "repeat", branch_id
    )
    left_maximal = (
        diverging.groupBy("repeat")
        .agg(*_occurrence_aggregates())
        .filter(_is_left_maximal())
        .select("repeat")
    )
    return join_on(diverging, left_maximal, ["repeat"], "left_semi").select(
        *TEXT_KEY, "repeat", "start"
    )


def _maximal_depths(matches: DataFrame) -> DataFrame:
    """Return each ``depth`` at which the matches of at least that length form a maximal repeat.

    ``group_id`` is derived from the first occurrence, so it is consistent across sections.
    """
    depth_window = Window.partitionBy("repeat").orderBy(desc("depth"))
    running_aggs = {"n": F.sum, "lowest": F.min, "highest": F.max, "first": F.min}
    group_id = md5(concat_ws(" ", "first.id", "first.digest", "first.start", "depth"))
    return (
        matches.groupBy("repeat", col("length").alias("depth"))
        .agg(
            *_occurrence_aggregates(), F.min(struct(*TEXT_KEY, "start")).alias("first")
        )
        .withColumns(
            {name: agg(name).over(depth_window) for name, agg in running_aggs.items()}
        )
        .filter(_is_left_maximal())
        .select("repeat", "depth", "n", group_id.alias("group_id"))
    )


def _occurrence_aggregates() -> list[Column]:
    lowest = F.min("preceding").alias("lowest")
    highest = F.max("preceding").alias("highest")
    return [F.sum("copies").alias("n"), lowest, highest]


def _is_left_maximal() -> Column:
    """Check that a group has multiple occurrences that are not all preceded by the same byte.

    Expects the columns produced by :func:`_occurrence_aggregates`.
    """
    lowest = col("lowest")
    return (col("n") > 1) & ((lowest == DIVERSE) | (lowest < col("highest")))


def _compare_with_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the first mismatch between a text and its reference from each start offset.

    The two texts are aligned and compared once per distinct shift.
    """
    for *key, text, ref_text, sections in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        text_bytes, ref_bytes = (
            np.frombuffer(scalar.as_buffer(), np.uint8) for scalar in (text, ref_text)
        )
        repeats, *start_columns = sections.values.flatten()
        starts, ref_starts = (column.to_numpy() for column in start_columns)
        ends = np.empty_like(starts)
        for shift in np.unique(ref_starts - starts):
            low = max(0, -shift)
            high = min(len(text_bytes), len(ref_bytes) - shift)
            is_mismatch = text_bytes[low:high] != ref_bytes[low + shift : high + shift]
            match_ends = np.append(np.flatnonzero(is_mismatch) + low, high)
            shift_mask = ref_starts - starts == shift
            ends[shift_mask] = match_ends[
                np.searchsorted(match_ends, starts[shift_mask])
            ]
        preceding, following = (
            text_bytes.take(idx, mode="clip").astype(np.int64)
            for idx in (starts - 1, ends)
        )
        constants = zip([*TEXT_KEY, "copies"], key)
        yield pa.record_batch(
            {
                **{name: pa.repeat(value, len(starts)) for name, value in constants},
                "repeat": repeats,
                "start": starts,
                "length": ends - starts,
                "preceding": np.where(starts > 0, preceding, DIVERSE),
                "following": np.where(ends < len(text_bytes), following, DIVERSE),
            }
        )
