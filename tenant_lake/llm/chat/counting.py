"""Exact, batched token counting. Special tokens in the input are counted as ordinary text."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenant_lake.llm.arrays import row_sums
from tenant_lake.llm.bpe.merges import Vocabulary
from tenant_lake.llm.bpe.splitting import split_words
from tenant_lake.llm.texts import Texts

TokenCounter = Callable[[list[str]], np.ndarray]


def load_counter(path: str) -> TokenCounter:
    """Load any Hugging Face tokenizer file as a token counter that can be serialized to executors.

    Plain byte-level BPE never merges across words, so in that case each distinct word is encoded once.
    """
    try:
        return partial(_count_by_word, Vocabulary.load(path))
    except ValueError:
        return partial(_count_by_text, Path(path).read_text("utf-8"))


def _count_by_word(vocabulary: Vocabulary, texts: list[str]) -> np.ndarray:
    words = split_words(Texts.of(pa.array(texts, pa.string())))
    dict_encoded = words.strings().dictionary_encode()
    token_counts = (
        vocabulary.merge(dict_encoded.dictionary).value_lengths().cast(pa.int64())
    )
    return row_sums(token_counts.take(dict_encoded.indices).to_numpy(), words.offsets)


def _count_by_text(content: str, texts: list[str]) -> np.ndarray:
    tokenizer = _parse_tokenizer(content)
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    return np.array(counts, np.int64)


@lru_cache(maxsize=1)
def _parse_tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer
