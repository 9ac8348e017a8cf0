"""Read corpus tables and locate the tokenizer file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tenant_lake.llm.runtime import configure_session

TOKENIZER_FILE = "byte_bpe_50k.json"

TOXIC, JUNK, CLEAN = range(3)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or conversations."""
    return configure_session(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_ratings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels (doc_id, quality, toxic) as an ordinal ``grade``, null if undetermined."""
    is_non_toxic = col("toxic") == 0
    grade = (
        when(~is_non_toxic, TOXIC)
        .when(is_non_toxic & (col("quality") == 0), JUNK)
        .when(is_non_toxic & (col("quality") > 0), CLEAN)
    )
    return read_table(spark, corpus_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
