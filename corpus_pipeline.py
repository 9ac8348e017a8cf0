"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

A corpus folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). Each stage processes the full
output of the previous one, and all but the last preserve the input columns, including extra ones.
All columns are nullable, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size

from tenant_lake import get_session
from tenant_lake.llm.bpe.tokenizer import BpeTokenizer
from tenant_lake.llm.corpus import CLEAN, read_ratings, read_table, tokenizer_path
from tenant_lake.llm.decontamination import Decontaminator
from tenant_lake.llm.jaccard.join import drop_near_duplicates
from tenant_lake.llm.quality import fit_quality_model
from tenant_lake.llm.repeats.dedup import PASSAGE_BYTES, PASSAGE_WORDS, remove_repeats
from tenant_lake.llm.runtime import temp_column_name, materialize_to_storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop any over 50% likely to be low quality or toxic.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If there
    are no labels, all rows are kept.
    """
    return fit_quality_model(docs, read_ratings(spark, sf_dir)).select(docs, CLEAN)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Documents with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and recompute ``n_chars``.

    No rows are dropped: fully repeated text, as in duplicate rows, becomes an empty string.
    Null text stays null.
    """
    deduplicated = remove_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    return deduplicated.withColumn("n_chars", char_length("text").cast("bigint"))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Existing columns with those names are overwritten. Null text is encoded as an empty string.
    """
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_path())
    temp_col = temp_column_name()
    ids = col(temp_col)["ids"]
    decoded = col(temp_col)["decoded"]
    token_cols = {
        "token_ids": ids,
        "n_tokens": size(ids).cast("bigint"),
        "round_trip": decoded == coalesce("text", lit("")),
    }
    return (
        docs.withColumn(temp_col, tokenizer.round_trip("text"))
        .withColumns(token_cols)
        .drop(temp_col)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus_folder).write.parquet(arguments.output_folder)
