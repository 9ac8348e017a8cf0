from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenant_lake.llm.decontamination import (
    Decontaminator,
    _NgramHashSet,
    _NgramIndex,
    _find_candidate_spans,
)
from tenant_lake.llm.texts import ALPHANUMERIC, Texts
from tests.llm import brute_force
from tests.llm.samples import (
    multiset,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

RNG = random.Random(1)
QUESTION = random_text(RNG, 25)
OTHER = random_text(RNG, 12)
ITEMS = [
    *[(2, QUESTION), (10, f"{QUESTION[:90]} {OTHER}"), (10, OTHER), (10, OTHER)],
    *[(3, "Two, words!"), (None, "nameless item"), (4, None), (5, "?!")],
]


def make_benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id bigint, text string"))


@pytest.mark.parametrize("max_index_bytes", [2**20, 1500, 100])
def test_hits_match_brute_force_for_any_shard_count(spark, max_index_bytes):
    texts = [
        f"{random_text(RNG, 5)} {QUESTION.replace('a', 'A').replace(' ', ' -- ')} {random_text(RNG, 5)}",
        *(" ".join(QUESTION.split()[3 : 3 + n_words]) for n_words in (9, 10, 11)),
        f"{random_text(RNG, 50_000)} {OTHER} {OTHER} two words",
        *[
            "ends with two",
            "words begin here",
            "a nameless item",
            "twowords",
            None,
            "",
            "...",
        ],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[2])]
    decontaminator = Decontaminator(
        make_benchmark(spark, ITEMS), max_index_bytes=max_index_bytes
    )
    marked_rows = decontaminator.mark(make_documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, *row["items"]) for row in marked_rows
    )
    expected = ((doc_id, *brute_force.overlap(text, ITEMS)) for doc_id, text in rows)
    assert actual == Counter((*counts, *items) for *counts, items in expected)


def test_removes_contaminated_documents_or_spans(spark):
    docs = make_documents(
        spark, [(1, f"Before: {QUESTION}. After"), (2, "clean"), (3, None)]
    )
    decontaminator = Decontaminator(make_benchmark(spark, ITEMS))
    filtered_df = decontaminator.drop_documents(docs)
    cleaned_df = decontaminator.cut_spans(docs)
    assert filtered_df.columns == cleaned_df.columns == docs.columns
    assert multiset(filtered_df, "doc_id") == Counter([(2,), (3,)])
    assert multiset(cleaned_df, "text") == Counter(
        [("Before: . After",), ("clean",), (None,)]
    )


@pytest.mark.parametrize("max_index_bytes", [2**20, 1500])
def test_cut_spans_uses_one_arrow_eval_node_for_all_shards(
    spark, capsys, max_index_bytes
):
    docs = make_documents(
        spark, [(1, f"é {QUESTION}; é {OTHER}; two words"), (2, ""), (3, None)]
    )
    cleaned_df = Decontaminator(
        make_benchmark(spark, ITEMS), max_index_bytes=max_index_bytes
    ).cut_spans(docs)
    cleaned_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert cleaned_df.columns == docs.columns
    assert multiset(cleaned_df, "text") == Counter([("é ; é ; ",), ("",), (None,)])


def test_index_scan_ignores_hash_collisions():
    text = pa.array(["two words"])
    hashes = Texts.of(text).words(ALPHANUMERIC).windows(2).hashes.view(np.int64)
    index = _NgramIndex(hashes, [2], pa.array([b"other words"]), pa.array([["1"]]))
    spans = pa.array(
        [[]], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    result = index.scan(text, spans, pa.array([[]], pa.list_(pa.string())))
    assert result.to_pylist() == [
        {"n_words": 2, "n_hit": 0, "hit_spans": [], "items": []}
    ]


def test_empty_inputs_return_no_hits(spark):
    docs = make_documents(spark, [(1, QUESTION)])
    assert multiset(
        Decontaminator(make_benchmark(spark, [])).mark(docs), "n_hit"
    ) == Counter([(0,)])
    assert (
        Decontaminator(make_benchmark(spark, ITEMS))
        .mark(make_documents(spark, []))
        .collect()
        == []
    )


def test_benchmark_ten_times_index_limit_needs_only_two_corpus_scans(spark):
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, random_text(rng, 29)) for n in range(50)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = table(spark, [(1, items[7][1]), (2, "clean")], "doc_id bigint, text string")
    decontaminator = Decontaminator(
        make_benchmark(spark, items), max_index_bytes=10_000
    )
    marked_df = decontaminator.mark(docs.mapInArrow(count_rows, docs.schema))
    assert multiset(marked_df, "doc_id", "n_hit") == Counter([(1, 29), (2, 0)])
    assert rows_read.value == 2 * docs.count()


def test_join_ignores_hash_collisions(spark):
    decontaminator = Decontaminator(make_benchmark(spark, ITEMS), max_index_bytes=1500)
    decontaminator._windows = decontaminator._windows.withColumn(
        "ngram", lit(b"other words")
    )
    assert multiset(
        decontaminator.mark(make_documents(spark, [(1, QUESTION)])), "n_hit"
    ) == Counter([(0,)])


def test_periodic_text_yields_one_candidate_span():
    batch = pa.record_batch(
        {"digest": ["first", "second"], "text": ["a " * 100_000, "a a"]}
    )
    hashes = (
        Texts.of(pa.array(["a a"])).words(ALPHANUMERIC).windows(2).hashes.view(np.int64)
    )
    (spans,) = _find_candidate_spans(batch, _NgramHashSet(pd.Index(hashes), [2]))
    rows = [tuple(row.values()) for row in spans.to_pylist()]
    assert rows == [("first", b"a a", 0, 199_999), ("second", b"a a", 0, 3)]
