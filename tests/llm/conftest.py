from __future__ import annotations

from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from tenant_lake.llm.corpus import tokenizer_path


@pytest.fixture(scope="package", autouse=True)
def narrow_shuffles(spark) -> Iterator[None]:
    """Use three shuffle partitions: enough to distribute rows while keeping small stages fast."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())
