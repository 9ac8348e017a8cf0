"""Detect and remove benchmark contamination in training texts by word n-gram overlap.

ASCII letters are lowercased; a word is a run of ASCII letters, digits and non-ASCII characters.
An item's n-grams are its sequences of ``width`` words, or all its words if it has fewer. Their
hashes are broadcast, every document n-gram is looked up, and each hit is verified against the words.

Null or empty documents and items have no words, and long texts are never truncated. Matching uses
only the text, so ids may be null or duplicated. Items that share an id count as one; an item with a
null id still marks words but is not listed in ``items``. An empty benchmark marks nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    zeroifnull,
)

from tenant_lake.llm.arrays import (
    list_array,
    list_parts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    struct_array,
)
from tenant_lake.llm.runtime import (
    split_batches,
    configure_session,
    temp_column_name,
    materialize_to_storage,
    text_udf,
    with_struct_fields,
)
from tenant_lake.llm.spans import (
    SPANS_TYPE,
    cut_characters,
    merge_spans,
    empty_spans,
    flatten_spans,
)
from tenant_lake.llm.texts import ALPHANUMERIC, Texts, Words, rolling_hashes
from tenant_lake.operators.joins import broadcast_if_small, join_on

ENTRY_OVERHEAD_BYTES = 48
HASH_BYTES = 8

_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, items array<string>"
)


class Decontaminator:
    """Matches documents against the n-grams of a ``benchmark`` (item_id, text).

    The index size is estimated before collecting it. Up to ``max_index_bytes``, the full index is
    broadcast and hits are verified map-side. For larger benchmarks only the hashes are broadcast:
    the texts are scanned once, a join verifies the few candidates, and the results are joined back.
    If the hashes alone exceed the limit, they are sharded, with one scan per shard. All strategies
    produce the same result.
    """

    def __init__(
        self, benchmark: DataFrame, width: int = 10, max_index_bytes: int = 64 * 2**20
    ) -> None:
        configure_session(benchmark.sparkSession)
        items = benchmark.select(col("item_id").cast("string"), "text")
        schema = "hash bigint, width bigint, ngram binary, item_id string"
        self._windows = materialize_to_storage(
            items.mapInArrow(lambda batches: _windows(batches, width), schema)
        )
        entry_bytes = (
            length("ngram") + zeroifnull(octet_length("item_id")) + ENTRY_OVERHEAD_BYTES
        )
        total_bytes, n_ngrams = self._windows.agg(
            zeroifnull(F.sum(entry_bytes)), count("*")
        ).first()
        self._fits_whole = total_bytes <= max_index_bytes
        self._shards = math.ceil(n_ngrams * HASH_BYTES / max_index_bytes)

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``hit_spans`` (byte
        offsets) and ``items`` (matched item ids as sorted strings). Existing columns with these
        names are overwritten.
        """
        overlap_col = temp_column_name()
        return with_struct_fields(
            self._scan(docs, overlap_col, _compute_overlap), col(overlap_col)
        ).drop(overlap_col)

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop rows that contain any benchmark n-gram."""
        overlap_col = temp_column_name()
        return (
            self._scan(docs, overlap_col, _compute_overlap)
            .where(col(overlap_col)["n_hit"] == 0)
            .drop(overlap_col)
        )

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matching spans from ``text``, keeping all rows. Null text stays null."""
        return self._scan(docs, "text", _remove_overlap)

    def _scan(
        self, docs: DataFrame, output_col: str, build_expr: Callable[..., Column]
    ) -> DataFrame:
        """Add ``output_col`` with ``build_expr``, using hits from the broadcast index or a join."""
        broadcast = docs.sparkSession.sparkContext.broadcast
        if self._fits_whole:
            return docs.withColumn(
                output_col, build_expr(broadcast(_NgramIndex.of(self._windows)))
            )
        hits_col = temp_column_name()
        empty_index = broadcast(_NgramIndex.of(self._windows.limit(0)))
        hits = broadcast_if_small(
            self._verified_hits(docs).select(struct("*").alias(hits_col))
        )
        joined = docs.join(hits, col(hits_col)["digest"] == sha2("text", 256), "left")
        return joined.withColumn(
            output_col, build_expr(empty_index, col(hits_col))
        ).drop(hits_col)

    def _verified_hits(self, docs: DataFrame) -> DataFrame:
        """Return ``hit_spans`` and ``items`` per distinct matching text, keyed by ``digest``."""
        texts = docs.select(sha2("text", 256).alias("digest"), "text")
        candidates = reduce(
            DataFrame.union,
            (self._suspects(texts, shard) for shard in range(self._shards)),
        )
        entries = self._windows.groupBy("ngram").agg(
            collect_set("item_id").alias("items")
        )
        verified = join_on(candidates, entries, ["ngram"])
        return verified.groupBy("digest").agg(
            collect_set(struct("start", "end")).alias("hit_spans"),
            array_distinct(flatten(collect_set("items"))).alias("items"),
        )

    def _suspects(self, texts: DataFrame, shard: int) -> DataFrame:
        """Materialize the deduplicated candidate spans whose n-gram hash is in ``shard``."""
        shard_ngrams = self._windows.where(pmod("hash", lit(self._shards)) == shard)
        keys = shard_ngrams.select("hash", "width").distinct().toArrow()
        hash_set = _NgramHashSet(
            pd.Index(keys["hash"].unique()), keys["width"].unique().to_pylist()
        )
        hash_set_bc = texts.sparkSession.sparkContext.broadcast(hash_set)

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                yield from _find_candidate_spans(chunk, hash_set_bc.value)

        schema = "digest string, ngram binary, start bigint, end bigint"
        candidates = materialize_to_storage(
            texts.mapInArrow(find_candidates, schema).distinct()
        )
        hash_set_bc.destroy()
        return candidates


@dataclass(frozen=True)
class _NgramHashSet:
    """Distinct n-gram hashes and the widths, in words, of those n-grams."""

    hashes: pd.Index
    widths: list[int]

    def find(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.BinaryArray]]:
        """Yield each width with the start word indices, hashes and n-grams of its hash matches."""
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = rolling_hashes(word_hashes, width).view(np.int64)
            starts = np.flatnonzero(self.hashes.get_indexer(hashes) >= 0)
            text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
            starts = starts[starts + width <= text_ends]
            yield width, starts, hashes[starts], _build_ngrams(
                words, starts, np.full(len(starts), width)
            )


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index from distinct n-grams to benchmark item ids, sorted by hash."""

    hashes: np.ndarray
    widths: list[int]
    ngrams: pa.BinaryArray
    items: pa.ListArray

    @classmethod
    def of(cls, ngrams: DataFrame) -> _NgramIndex:
        items = collect_set("item_id").alias("items")
        entries = (
            ngrams.groupBy("hash", "width", "ngram")
            .agg(items)
            .toArrow()
            .sort_by("hash")
        )
        return cls(
            entries["hash"].to_numpy(),
            entries["width"].unique().to_pylist(),
            entries["ngram"].combine_chunks(),
            entries["items"].combine_chunks(),
        )

    @cached_property
    def _hash_set(self) -> _NgramHashSet:
        return _NgramHashSet(pd.Index(np.unique(self.hashes)), self.widths)

    def scan(
        self, column: pa.Array, known_spans: pa.Array, known_items: pa.Array
    ) -> pa.Array:
        texts = Texts.of(column)
        words = _tokenize_words(texts)
        starts, ends, entries = self._occurrences(words)
        known_starts, known_ends = flatten_spans(known_spans, texts.offsets)
        spans = merge_spans(
            np.concatenate([words.starts[starts], known_starts]),
            np.concatenate([words.ends[ends - 1], known_ends]),
            texts.offsets,
        )
        start_words, end_words = np.searchsorted(
            words.starts, flatten_spans(spans, texts.offsets)
        )
        n_hit = row_sums(end_words - start_words, spans.offsets.to_numpy())
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        items = self._items(rows, entries, known_items)
        return struct_array(
            n_words=words.counts(), n_hit=n_hit, hit_spans=spans, items=items
        )

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return a (3, n) array of matches: start word, exclusive end word and index entry."""
        matches = [np.zeros((3, 0), np.int64)]
        for width, starts, hashes, ngrams in self._hash_set.find(words):
            entries = self._verify(hashes, ngrams)
            matches.append(np.stack([starts, starts + width, entries])[:, entries >= 0])
        return np.concatenate(matches, axis=1)

    def _verify(self, hashes: np.ndarray, ngrams: pa.Array) -> np.ndarray:
        """Return the entry that exactly matches each candidate, or -1 for a hash collision."""
        unique_hashes = np.unique(hashes)
        low, high = (
            np.searchsorted(self.hashes, unique_hashes, side)
            for side in ("left", "right")
        )
        entries = concat_ranges(low, high - low)
        matches = pc.index_in(ngrams, value_set=self.ngrams.take(entries))
        return pa.array(entries).take(matches).fill_null(-1).to_numpy()

    def _items(
        self, rows: np.ndarray, entries: np.ndarray, known: pa.ListArray
    ) -> pa.ListArray:
        """Return the sorted union of newly matched and ``known`` item ids for each text."""
        rows, entries = np.unique(np.stack([rows, entries]), axis=1)
        (new_ids, new_offsets), (known_ids, known_offsets) = map(
            list_parts, (self.items.take(entries), known)
        )
        row_indices = np.concatenate(
            [
                rows[offsets_to_row_indices(new_offsets)],
                offsets_to_row_indices(known_offsets),
            ]
        )
        pairs = pa.table(
            {"row": row_indices, "item": pa.concat_arrays([new_ids, known_ids])}
        )
        pairs = pairs.group_by(["row", "item"], use_threads=False).aggregate([])
        pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
        offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(known) + 1))
        return list_array(pairs["item"].combine_chunks(), offsets)


def _find_candidate_spans(
    chunk: pa.RecordBatch, known: _NgramHashSet
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams whose hash is in ``known``, with their byte spans. Overlapping occurrences
    of the same n-gram are merged, so periodic text produces few rows regardless of its length.
    """
    texts = Texts.of(chunk["text"])
    words = _tokenize_words(texts)
    for width, starts, _, ngrams in known.find(words):
        codes = ngrams.dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (np.diff(codes[order]) != 0) | (
            np.diff(starts[order]) >= width
        )
        first_hits = order[is_boundary[:-1]]
        last_hits = order[is_boundary[1:]]
        rows = np.searchsorted(words.offsets, starts[first_hits], "right") - 1
        yield pa.record_batch(
            {
                "digest": chunk["digest"].take(rows),
                "ngram": ngrams.take(first_hits),
                "start": words.starts[starts[first_hits]] - texts.offsets[rows],
                "end": words.ends[starts[last_hits] + width - 1] - texts.offsets[rows],
            }
        )


def _compute_overlap(index: Broadcast, known: Column | None = None) -> Column:
    scan_udf = text_udf(lambda *columns: index.value.scan(*columns), _OVERLAP_SCHEMA)
    return scan_udf("text", *_spans_and_items(known))


def _remove_overlap(index: Broadcast, known: Column | None = None) -> Column:
    """Find and remove matches in a single UDF, so each text is serialized to Python only once."""

    def remove_spans(texts: pa.Array, *known_hits: pa.Array) -> pa.Array:
        return cut_characters(
            texts, index.value.scan(texts, *known_hits).field("hit_spans")
        )

    return text_udf(remove_spans, "string")("text", *_spans_and_items(known))


def _spans_and_items(known: Column | None) -> tuple[Column, Column]:
    if known is None:
        return empty_spans(), array().cast("array<string>")
    return known["hit_spans"], known["items"]


def _tokenize_words(texts: Texts) -> Words:
    return texts.lower().words(ALPHANUMERIC)


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = _tokenize_words(Texts.of(chunk["text"]))
        windows = words.windows(width)
        yield pa.record_batch(
            {
                "hash": windows.hashes.view(np.int64),
                "width": windows.widths,
                "ngram": _build_ngrams(words, windows.firsts, windows.widths),
                "item_id": chunk["item_id"].take(
                    offsets_to_row_indices(windows.offsets)
                ),
            }
        )


def _build_ngrams(
    words: Words, starts: np.ndarray, widths: np.ndarray
) -> pa.BinaryArray:
    """Build space-separated n-grams from start word indices and widths."""
    word_indices, inverse = np.unique(
        concat_ranges(starts, widths), return_inverse=True
    )
    offsets = np.searchsorted(word_indices, words.offsets)
    strings = Words(
        words.data, words.starts[word_indices], words.ends[word_indices], offsets
    ).strings()
    return pc.binary_join(
        list_array(strings.take(inverse), lengths_to_offsets(widths)), b" "
    )
