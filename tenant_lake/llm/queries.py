"""Queries that run each operator on a corpus folder with its standard settings.

Each has the signature ``query(spark, folder)``. Long outputs are reported as SHA-256 digests to
keep results small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    zeroifnull,
)

from tenant_lake.llm.bpe.tokenizer import BpeTokenizer
from tenant_lake.llm.corpus import CLEAN, read_ratings, read_table, tokenizer_path
from tenant_lake.llm.decontamination import Decontaminator
from tenant_lake.llm.filter_audit import audit_filters
from tenant_lake.llm.jaccard.join import JaccardJoin
from tenant_lake.llm.language_id import fit_language_model
from tenant_lake.llm.lm.scoring import fit_corpus_model
from tenant_lake.llm.quality import fit_quality_model
from tenant_lake.llm.repeats.dedup import (
    MIN_LENGTH,
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    repeat_groups,
    with_repeated_spans_by_rule,
)
from tenant_lake.llm.runtime import with_struct_fields
from tenant_lake.llm.spans import bytes_outside_spans, text_outside_spans
from tenant_lake.llm.text_filters import FLAG_COLUMNS, TextFilters
from tenant_lake.llm.top_k import is_finite, top_k_search


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely clean (not junk or toxic)."""
    docs = read_table(spark, folder, "documents")
    scored = fit_quality_model(docs, read_ratings(spark, folder)).score(docs, CLEAN)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_path())
    return with_struct_fields(docs, tokenizer.round_trip("text")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _hash_string_list(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = fit_language_model(docs.filter(~col("held_out"))).identify(docs)
    n_languages = size("mixture").alias("n_languages")
    mixture = to_json(map_from_entries("mixture")).alias("mixture")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", n_languages, mixture
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    decontaminator = Decontaminator(read_table(spark, folder, "benchmark"))
    return decontaminator.mark(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        _hash_string_list(col("items")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by quantised inner product."""
    quantised = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return top_k_search(
        vectors.filter(col("vec_id") % 20 == 0), vectors, 20, exclude_own_id=True
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability, holding out one of seven folds from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(7) == 2
    model = fit_corpus_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining bytes.

    Many passages of over 50 words fall below that threshold. ``n_passage_bytes`` counts those too,
    and they are removed from ``cleaned_text``.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            spans_col, zero, lambda total, span: total + span.end - span.start
        )

    rules = {"spans": (MIN_LENGTH, None), "passages": (PASSAGE_BYTES, PASSAGE_WORDS)}
    return with_repeated_spans_by_rule(
        read_table(spark, folder, "documents"), rules
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_bytes"),
        text_outside_spans("text", "passages").alias("cleaned_text"),
    )


def maximal_repeat_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least 400 bytes."""
    return repeat_groups(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the five text filters (A to E) remove from each source in each filter order."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    labels = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    ratings = read_table(spark, folder, "labels").groupBy("doc_id")
    ratings = ratings.agg(
        *(bool_or(condition).alias(name) for name, condition in labels.items())
    )
    flagged = TextFilters().flag(docs).join(ratings, "doc_id", "left")
    failures = {letter: col(flag) for letter, flag in zip("ABCDE", FLAG_COLUMNS)}
    return audit_filters(
        flagged, failures, col("source"), {name: col(name) for name in labels}
    )


def _assign_fold(count: int) -> Column:
    return crc32(col("doc_id").cast("string")) % count


def _hash_string_list(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)
