"""Builders for small test tables. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id digest start end count row rank score keep grade label hub items spans n_tokens n_hit "
    "component_id section mixture"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def words(rng: random.Random, num_words: int, alphabet: str = "abcdefghé") -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefghé") -> str:
    return " ".join(words(rng, num_words, alphabet))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)
