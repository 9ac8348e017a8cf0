"""Validate queries on the sample tables against SQL, brute-force results or held-out rows."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import combinations
from os.path import commonprefix

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tenant_lake.llm import queries
from tenant_lake.sql_specs import sql_for
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))


def assert_matches_sql(result_df, query_name: str, folder: str) -> None:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "benchmark", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        relation = connection.sql(sql_for(query_name))
        columns = relation.columns
        expected = sorted(relation.fetchall())
    assert result_df.columns[: len(columns)] == columns
    actual = sorted(map(tuple, result_df.select(*columns).collect()))
    assert expected and actual == [tuple(map(approx_if_float, row)) for row in expected]


def approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "benchmark_overlap",
        "nearest_vectors",
        "filter_interactions",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(getattr(queries, name)(spark, folder), name, folder)


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, folder
):
    scores = queries.language_model_scores(spark, folder)
    assert_matches_sql(scores, "unigram_scores", folder)
    base_score, model_score = (
        scores.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < model_score < 0


def test_language_identification_is_accurate_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.01"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    held_out = (
        queries.language_mixtures(spark, str(folder))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )


def test_every_document_is_graded(spark, folder, texts):
    grades = queries.quality_grades(spark, folder).collect()
    assert sorted(row.doc_id for row in grades) == sorted(texts)
    assert all(row.keep == (row.tail_probability >= 0.5) for row in grades)
    assert len(grades) / 2 < sum(row.keep for row in grades) < len(grades)


def test_token_digests_match_library_tokenizer(spark, folder, texts, library_tokenizer):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = sorted(map(tuple, queries.bpe_round_trip(spark, folder).collect()))
    assert actual == sorted(build_expected_row(*document) for document in texts.items())


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = []
    for doc_id, spans in zip(
        texts, brute_force.repeated_spans(list(texts.values()), 400)
    ):
        original = texts[doc_id].encode()
        offsets = [0, *(offset for span in spans for offset in span), len(original)]
        cleaned = b"".join(
            original[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        stats = len(original), len(original) - len(cleaned), len(spans)
        expected.append((doc_id, *stats, sha256(cleaned).hexdigest()))
    actual = queries.repeated_passages(spark, folder).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for row in actual:
        assert row.n_passage_bytes >= row.n_removed
        assert (row.cleaned_text == texts[row.doc_id]) == (row.n_passage_bytes == 0)
    passage_spans = brute_force.repeated_spans(list(texts.values()), 250)
    ids_with_passages = {row.doc_id for row in actual if row.n_passage_bytes}
    assert {
        doc_id for doc_id, spans in zip(texts, passage_spans) if spans
    } <= ids_with_passages


def test_maximal_repeat_groups_match_brute_force(spark, folder, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    windows = defaultdict(list)
    for doc_id, text in encoded.items():
        for start in range(len(text) - 399):
            windows[memoryview(text)[start : start + 400]].append((doc_id, start))
    expected = {}
    for positions in windows.values():
        for (doc_a, a), (doc_b, b) in combinations(positions, 2):
            if not a or not b or encoded[doc_a][a - 1] != encoded[doc_b][b - 1]:
                repeat = commonprefix([encoded[doc_a][a:], encoded[doc_b][b:]])
                expected[repeat] = [
                    (n, i) for n, i in positions if encoded[n].startswith(repeat, i)
                ]
    groups = defaultdict(list)
    for row in queries.maximal_repeat_groups(spark, folder).collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    actual = sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )
    assert actual and actual == sorted(
        (len(text), sorted(matches)) for text, matches in expected.items()
    )
