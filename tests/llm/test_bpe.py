from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenant_lake.llm.bpe.lexicon import Lexicon, compile_lexicon
from tenant_lake.llm.bpe.merges import Vocabulary
from tenant_lake.llm.bpe.splitting import split_words
from tenant_lake.llm.bpe.tokenizer import BpeTokenizer
from tenant_lake.llm.corpus import tokenizer_path
from tenant_lake.llm.texts import Texts
from tests.llm.samples import make_documents, random_text, table

EDGE_CASE_FRAGMENTS = [
    *" \n\t'stdmlrve1!é\u00a0\u0085\x1c\x00²中😀",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path())


def open_lexicon(path, entries) -> Lexicon:
    path.write_bytes(compile_lexicon(entries))
    return Lexicon.open(str(path))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_split_and_merge_match_library_token_ids(vocabulary, library_tokenizer, texts):
    words = split_words(
        Texts.of(pa.array(texts, pa.string())), list(vocabulary.special_ids)
    )
    pairs = zip(
        words.strings().to_pylist(), vocabulary.merge(words.strings()).to_pylist()
    )
    special_ids = {
        token: [token_id] for token, token_id in vocabulary.special_ids.items()
    }
    ids_per_word = [special_ids.get(word, ids) for word, ids in pairs]
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        expected = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert sum(ids_per_word[start:end], []) == expected


def test_lexicon_lookup_returns_only_exact_matches(tmp_path):
    entries = {
        b"walk": [1],
        b"walked": [1, 9],
        b"wall": [2, 3],
        b"talk": [4],
        b"t": [5],
    }
    lexicon = open_lexicon(tmp_path / "lexicon", entries.items())
    queries = [
        b"wal",
        b"walked",
        b"",
        b"walks",
        b"t",
        b"talked",
        b"walk",
        b"wall",
        b"x",
        b"talk",
    ]
    is_known, ids = lexicon.look_up(pa.array(queries))
    assert is_known.tolist() == [word in entries for word in queries]
    assert ids.to_pylist() == [entries[word] for word in queries if word in entries]
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable


def test_lexicon_shares_common_suffixes(tmp_path):
    suffixes = {b"": [], b"ed": [100], b"ing": [101]}
    entries = [
        (bytes([n]) + suffix, [n, *ids])
        for n in b"ABCD"
        for suffix, ids in suffixes.items()
    ]
    n_arcs = len(open_lexicon(tmp_path / "lexicon", entries).keys) - 1
    assert n_arcs == len("ABCD") + len("ed") + len("ing") + 2


@pytest.mark.parametrize("max_words", [0, 500])
def test_encode_matches_library_and_round_trips(spark, library_tokenizer, max_words):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(random_text(rng, 300).split(), k=60_000)),
        random_text(rng, 3000).replace(" ", ""),
        *[
            "a" * 20_001,
            " " * 500,
            "It's <|endoftext|>'s  end.\r\n",
            "".join(EDGE_CASE_FRAGMENTS),
            "",
            None,
        ],
    ]
    docs = make_documents(spark, [*enumerate(texts), (None, texts[4]), (4, texts[4])])
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_path(), max_words)
    encoded_df = docs.withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_library_with_empty_corpus(
    spark, library_tokenizer
):
    rng = random.Random(2)
    id_lists = [[rng.randrange(300) for _ in range(40)], [50256, 99_999, 15], []]
    tokenizer = BpeTokenizer.for_corpus(make_documents(spark, []), tokenizer_path())
    ids_df = table(spark, zip([*id_lists, None, [None, -1, 15]]), "ids array<int>")
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        *expected,
        "",
        "0",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("asked", [[b"it", b"q"], [b"q", b"it", b"it", b"it"]])
def test_prefix_of_multi_token_word_does_not_corrupt_other_lookups(tmp_path, asked):
    entries = {b"it": [1], b"qxzjkvw": [2, 3, 4, 5, 6, 7]}
    is_known, ids = open_lexicon(tmp_path / "lexicon", entries.items()).look_up(
        pa.array(asked)
    )
    assert is_known.tolist() == [word in entries for word in asked]
    assert ids.to_pylist() == [entries[word] for word in asked if word in entries]
