"""Encode and decode text columns, producing the same token ids as Hugging Face ``tokenizers``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from tenant_lake.llm.arrays import list_array, list_parts, struct_array
from tenant_lake.llm.bpe.lexicon import Lexicon, compile_lexicon
from tenant_lake.llm.bpe.merges import Vocabulary
from tenant_lake.llm.bpe.splitting import split_words
from tenant_lake.llm.runtime import (
    configure_session,
    distribute_file,
    materialize_to_storage,
    text_udf,
)
from tenant_lake.llm.texts import Texts
from tenant_lake.llm.vocabulary import collect_most_frequent, word_counts

MAX_LEXICON_WORDS = 150_000

# Words are deduplicated within chunks of this size, so each is looked up or merged once per chunk.
ENCODE_CHUNK_BYTES = 2**21


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> bytes:
    """Count the words in ``docs`` (text) and compile up to ``max_words`` of the most frequent.

    The lexicon is only an optimization: any lexicon built from the same vocabulary yields the same
    ids, so it can be saved and reused for other corpora.
    """
    configure_session(docs.sparkSession)
    docs = docs.select(make_valid_utf8("text").alias("text"))
    split = partial(split_words, special_tokens=list(vocabulary.special_ids))
    words = collect_most_frequent(
        materialize_to_storage(word_counts(docs, split)), max_words
    )["word"].combine_chunks()
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    entries |= {token: [token_id] for token, token_id in vocabulary.special_ids.items()}
    return compile_lexicon(entries.items())


class BpeTokenizer:
    """BPE column functions that process each row independently, on whole texts of any length."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, lexicon: bytes
    ) -> None:
        self.version = vocabulary.version
        codec = _Codec(
            vocabulary, distribute_file(configure_session(spark), ".lexicon", lexicon)
        )
        self._codec = spark.sparkContext.broadcast(codec)

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, path: str, max_words: int = MAX_LEXICON_WORDS
    ) -> BpeTokenizer:
        """Load the tokenizer at ``path`` and build its lexicon from ``docs``."""
        vocabulary = Vocabulary.load(path)
        return cls(
            docs.sparkSession, vocabulary, build_lexicon(docs, vocabulary, max_words)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array.

        Special tokens are not added, but any that appear literally in the text map to their ids.
        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        codec, text = self._codec, make_valid_utf8(text)
        return text_udf(
            lambda texts: codec.value.encode(texts), "array<int>", ENCODE_CHUNK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        codec = self._codec
        return text_udf(lambda id_lists: codec.value.decode(id_lists), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        codec, text = self._codec, make_valid_utf8(text)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return struct_array(ids=ids, decoded=codec.value.decode(ids))

        return text_udf(
            encode_and_decode, "ids array<int>, decoded string", ENCODE_CHUNK_BYTES
        )(text)


@dataclass(frozen=True)
class _Codec:
    vocabulary: Vocabulary
    lexicon_file: str

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon.open(SparkFiles.get(self.lexicon_file))

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(Texts.of(texts), list(self.vocabulary.special_ids))
        dict_encoded = words.strings().dictionary_encode()
        is_known, lexicon_ids = self._lexicon.look_up(dict_encoded.dictionary)
        merged_ids = self.vocabulary.merge(dict_encoded.dictionary.filter(~is_known))
        positions = (
            np.where(
                is_known, is_known.cumsum(), len(lexicon_ids) + (~is_known).cumsum()
            )
            - 1
        )
        ids_by_word = pa.concat_arrays([lexicon_ids, merged_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )
        ids, offsets = list_parts(ids_by_word)
        return list_array(ids, offsets[words.offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        (ids, offsets), tokens = list_parts(id_lists), self.vocabulary.tokens
        raw_ids = ids.fill_null(-1).to_numpy()
        valid_ids = pa.array(raw_ids, mask=(raw_ids < 0) | (raw_ids >= len(tokens)))
        token_bytes = Texts.of(tokens.take(valid_ids))
        data = token_bytes.data.tobytes()
        boundaries = token_bytes.offsets[offsets].tolist()
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return pa.array(texts, pa.string())
