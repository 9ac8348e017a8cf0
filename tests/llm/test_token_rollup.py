from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tenant_lake.llm.bpe.tokenizer import BpeTokenizer
from tenant_lake.llm.corpus import tokenizer_path
from tenant_lake.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.llm.samples import multiset, table, with_conflicting_columns

TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
ENGLISH = ("web", "en", "v1", 10, 40)
GERMAN = ("web", "de", "v1", 7, 30)


def counts(spark, *rows):
    return with_conflicting_columns(table(spark, rows, TOKEN_COUNT_SCHEMA))


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "rollup"))


def test_totals_reflect_inserts_deletes_and_updates(spark, rollup):
    row_with_nulls = (None, None, "v1", None, 5)
    rollup.commit(
        insert_deltas(counts(spark, ENGLISH, ENGLISH, GERMAN, row_with_nulls)), "first"
    )
    updates = update_deltas(
        counts(spark, ENGLISH), counts(spark, ("web", "en", "v2", 8, 40))
    )
    rollup.commit(updates.union(delete_deltas(counts(spark, GERMAN))), "second")
    assert set(multiset(rollup.totals())) == {
        ("web", "en", "v1", 1, 10, 40),
        ("web", "en", "v2", 1, 8, 40),
        (None, None, "v1", 1, 0, 5),
    }


def test_batch_is_committed_exactly_once_despite_failures_and_replays(
    spark, rollup, tmp_path
):
    batch = insert_deltas(counts(spark, ENGLISH))
    with pytest.raises(PySparkException):
        rollup.commit(
            batch.withColumn("n_docs", raise_error("lang").cast("bigint")), "day 1/a"
        )
    assert rollup.totals().collect() == []
    assert rollup.commit(batch, "day 1/a")
    assert not TokenRollup(spark, str(tmp_path / "rollup")).commit(batch, "day 1/a")
    assert rollup.commit(insert_deltas(counts(spark)), 7)
    assert rollup.batch_ids() == ["day 1/a", "7"]
    assert multiset(rollup.totals()) == Counter([("web", "en", "v1", 1, 10, 40)])


def test_commit_works_as_foreach_batch_sink(spark, rollup, tmp_path):
    table(spark, [ENGLISH, ENGLISH], TOKEN_COUNT_SCHEMA).write.parquet(
        str(tmp_path / "arrivals")
    )
    stream_df = spark.readStream.schema(TOKEN_COUNT_SCHEMA).parquet(
        str(tmp_path / "arrivals")
    )
    writer = (
        insert_deltas(stream_df)
        .writeStream.foreachBatch(rollup.commit)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert multiset(rollup.totals()) == Counter([("web", "en", "v1", 2, 20, 80)])


def test_full_text_token_counts_match_library_tokenizer(
    spark, rollup, library_tokenizer
):
    texts = ["Größe matters", "Größe matters", "word " * 100_000, "", None]
    rows = [("web", None, text) for text in texts]
    docs = with_conflicting_columns(
        table(spark, rows, "source string, lang string, text string")
    )
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_path())
    rollup.commit(insert_deltas(count_tokens(docs, tokenizer)), 0)
    n_tokens = sum(len(library_tokenizer.encode(text or "")) for text in texts)
    n_bytes = sum(len((text or "").encode()) for text in texts)
    assert multiset(rollup.totals()) == Counter(
        [("web", None, tokenizer.version, 5, n_tokens, n_bytes)]
    )


def test_count_tokens_handles_text_ending_in_prefix_of_frequent_word(
    spark, library_tokenizer
):
    corpus = table(spark, [("qxzjkvwq",)], "text string")
    tokenizer = BpeTokenizer.for_corpus(corpus, tokenizer_path())
    [row] = count_tokens(table(spark, [("1q",)], "text string"), tokenizer).collect()
    assert row.n_tokens == len(
        library_tokenizer.encode("1q", add_special_tokens=False).ids
    )


def test_count_tokens_handles_invalid_utf8(spark, library_tokenizer):
    # Deliberately invalid UTF-8: a truncated character and an unexpected continuation byte.
    raw_texts = ["Größe".encode()[:3], b"\x80 left over", b"sound"]
    docs = table(spark, zip(raw_texts), "raw binary").withColumn(
        "text", col("raw").cast("string")
    )
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_path())
    result_df = count_tokens(docs, tokenizer).select(
        "raw", "n_tokens", tokenizer.round_trip("text")
    )
    actual = {
        bytes(text): (n, *round_trip) for text, n, round_trip in result_df.collect()
    }
    for text in raw_texts:
        decoded = text.decode(errors="replace")
        ids = library_tokenizer.encode(decoded, add_special_tokens=False).ids
        assert actual[text] == (len(ids), ids, decoded)
