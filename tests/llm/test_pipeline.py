from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.samples import (
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, corpus_dir, texts, labels, benchmark_items) -> str:
    docs = [(doc_id, text, None, None, None) for doc_id, text in texts]
    tables = {
        "documents": with_conflicting_columns(table(spark, docs, DOCUMENT_SCHEMA)),
        "labels": table(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    passage = random_text(rng, 60)
    question = random_text(rng, 15)
    clean = {n: random_text(rng, 120) for n in range(40)} | {
        40: random_text(rng, 50_000),
        41: base_text,
    }
    low_quality = {
        n: " | ".join(random_text(rng, 60).upper().split()) for n in range(100, 112)
    }
    # "Zorblat" is a synthetic stand-in for a toxic term.
    toxic = {n: f"{random_text(rng, 60)}{' zorblat' * 6}" for n in range(200, 212)}
    duplicates = {300: base_text, 301: apply_random_edits(rng, base_text, 2)}
    contexts = {
        400: (f"{random_text(rng, 80)}1", "2"),
        401: (f"{random_text(rng, 80)}3", "4"),
    }
    contaminated = {500: f"{random_text(rng, 80)} {question}"}
    texts = (
        clean
        | low_quality
        | toxic
        | duplicates
        | contaminated
        | {n: passage.join(contexts[n]) for n in contexts}
    )
    labels = [
        *((n, 1, 0) for n in range(30)),
        (35, None, None),
        (None, 0, 1),
        (600, 1, 0),
    ]
    labels += [
        *((n, 0, 0) for n in range(100, 110)),
        *((n, 1, 1) for n in range(200, 210)),
    ]
    null_id_text = random_text(rng, 90)
    edge_case_rows = [(0, clean[0]), (600, None), (601, ""), (None, null_id_text)]
    benchmark_items = [(1, question), (2, None)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), *edge_case_rows], labels, benchmark_items
    )

    rows = corpus_pipeline.run(spark, corpus_dir).collect()

    expected = (
        clean | {n: "".join(contexts[n]) for n in contexts} | dict(edge_case_rows)
    )
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    for row in rows:
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert row.round_trip and row.n_tokens == len(row.token_ids)
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.keep == row["odd.name"] == "extra"


def test_removes_repeated_passages_over_fifty_words_regardless_of_character_length(
    spark,
):
    rng = random.Random(2)
    # Synthetic one-letter words give the shortest possible passage for each word count.
    over_limit, at_limit, unique = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 50, 80)
    )
    unchanged = {
        3: f"p {at_limit} q",
        4: f"r {at_limit} s",
        5: unique,
        6: None,
        7: over_limit[:49],
        8: over_limit[50:],
    }
    texts = {1: f"é {over_limit} u", 2: over_limit} | unchanged
    docs = table(spark, texts.items(), "doc_id bigint, text string")
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {row.doc_id: row.text for row in rows} == {1: "é  u", 2: ""} | unchanged


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows_and_preserves_columns(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = stage(spark, docs, corpus_dir)
    assert (
        result_df.columns[: len(docs.columns)] == docs.columns
        and result_df.collect() == []
    )
