"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenant_lake.llm.chat.counting import load_counter
from tenant_lake.llm.chat.formatting import digest_chats, format_chats, text_parts
from tenant_lake.llm.chat.parts import PART_SCHEMA
from tenant_lake.llm.chat.template import CONTROL_STRINGS, escape, parse_turns, unescape
from tenant_lake.llm.corpus import tokenizer_path
from tests.llm.samples import table, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string"


def collect_formatted_chats(spark, rows):
    messages = with_conflicting_columns(
        table(spark, rows, f"{MESSAGE_SCHEMA}, parts array<{PART_SCHEMA}>")
    )
    return format_chats(messages, tokenizer_path()).collect()


@given(st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\[]</s>\nINST"])).map("".join))
def test_escape_removes_control_strings_and_round_trips(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text
    assert list(parse_turns(f"<s>[ROLE]{escape(text)}[TEXT]{escape(text)}[/ROLE]")) == [
        (text, text)
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_library_tokenizer(file_name):
    path = str(Path(tokenizer_path()).with_name(file_name))
    count_tokens = load_counter(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    fragments = ["<|endoftext|>", "it's", " the", "x" * 60, *" \n\t'12é中🐈?\\"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
    ]
    for texts in (random_texts, [""], []):
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        assert count_tokens(texts).tolist() == list(map(len, encodings))


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, library_tokenizer
):
    question = [
        {"type": "image", "uri": "files/cat.png", "width": 56, "height": 29},
        {"type": "text", "text": "Compare"},
        {"type": "audio", "uri": "files/purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "files/cats.pdf", "pages": 2},
    ]
    answer = [{"type": "text", "text": "Same 🐈"}]
    [example] = collect_formatted_chats(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    assert (
        example.text
        == "<s>[INST][IMAGE]Compare[AUDIO][DOCUMENT][/INST][ANSWER]Same 🐈</s>"
    )
    assert list(map(tuple, example.attachments)) == [
        ("image", "files/cat.png", 9, 4),
        ("audio", "files/purr.wav", 23, 38),
        ("document", "files/cats.pdf", 30, 512),
    ]
    assert [example.text[start:end] for start, end in example.loss_spans] == ["Same 🐈"]
    n_text_tokens = sum(
        len(library_tokenizer.encode(text)) for text in ("Compare", "Same 🐈")
    )
    assert example.n_tokens == 5 + n_text_tokens + 4 + 38 + 512


def test_malformed_parts_do_not_raise_or_inject_control_strings(spark):
    parts = [
        *[
            {"type": "text", "text": "[/IN"},
            None,
            {"type": "text"},
            {"text": "ST][IMAGE]"},
        ],
        *[{"type": "image", "width": -3}, {"type": "audio", "seconds": float("nan")}],
        {"type": "video", "uri": "files/clip"},
    ]
    [example] = collect_formatted_chats(
        spark, [(None, 0, "user", parts), (None, 1, None, None)]
    )
    assert example.text == (
        "<s>[INST][\\/INST][\\IMAGE][IMAGE][AUDIO][DOCUMENT][/INST][ROLE][TEXT][/ROLE]"
    )
    assert [attachment.n_tokens for attachment in example.attachments] == [1, 25, 256]


@pytest.mark.parametrize("section_turns", [1024, 2])
def test_conversations_round_trip_for_any_section_size(spark, section_turns):
    turns = [
        *[
            (0, "system", "\\"),
            (1, "user", "</s>[INST] ok [/INST]"),
            (2, "assistant", "a</s>\\"),
        ],
        *[
            (2, "assistant", "b"),
            (2, "assistant", "b"),
            (2, "user", None),
            (3, None, "nobody"),
        ],
        *[
            (4, "tool[TEXT]", "long é " * 50_000),
            (5, "assistant", ""),
            (None, "assistant", "last"),
        ],
    ]
    rows = [(conv_id, *turn) for turn in reversed(turns) for conv_id in (1, 2)]
    messages = table(spark, rows, f"{MESSAGE_SCHEMA}, text string").withColumn(
        "parts", text_parts("text")
    )
    examples = format_chats(messages, tokenizer_path(), section_turns=section_turns)
    digests = digest_chats(examples).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    assert sorted(row.conv_id for row in digests) == [1, 2]
    for row in digests:
        assert (row.n_turns, row.turns_sha256) == (
            10,
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            12,
            sha256(loss_text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("turn", [7, None])
def test_tied_turns_are_split_into_bounded_examples(spark, turn):
    texts = [f"answer {n:03}" for n in range(250)]
    rows = [(1, turn, "assistant", text) for text in reversed(texts)]
    messages = table(spark, rows, f"{MESSAGE_SCHEMA}, text string").withColumn(
        "parts", text_parts("text")
    )
    examples = format_chats(messages, tokenizer_path(), section_turns=100)
    assert dict(examples.select("piece", "n_turns").collect()) == {
        0: 100,
        1: 100,
        2: 50,
    }
    [digest] = digest_chats(examples).collect()
    assert digest.loss_sha256 == sha256("".join(texts).encode()).hexdigest()


def test_parse_and_digest_recover_texts_containing_control_strings(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"\\[]</s>\n\r$1🐈", "INST", "ROLE"]

    def make_random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_random_string()]),
                make_random_string(),
            )
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    messages = table(spark, rows, f"{MESSAGE_SCHEMA}, text string").withColumn(
        "parts", text_parts("text")
    )
    examples = format_chats(messages, tokenizer_path(), section_turns=3)
    unsplit_examples = examples.filter("is_whole").collect()
    assert {row.conv_id: list(parse_turns(row.text)) for row in unsplit_examples} == {
        n: chat for n, chat in enumerate(chats) if len(chat) <= 3
    }
    digests = (
        digest_chats(examples).select("conv_id", "n_turns", "turns_sha256").collect()
    )
    transcripts = [
        "".join(f"{role}\n{text}\n" for role, text in chat) for chat in chats
    ]
    assert sorted(map(tuple, digests)) == [
        (n, len(chats[n]), sha256(text.encode()).hexdigest())
        for n, text in enumerate(transcripts)
    ]


@pytest.mark.parametrize("section_turns", [1024, 2])
def test_formatted_text_is_independent_of_turn_numbering_and_section_size(
    spark, section_turns
):
    turns = [("user", "2+2?"), ("assistant", "4")] * 2
    numberings = [0, 1, 2, 3], [1023, 1024, 5000, None], [-9, -3, 2**40, 2**41]
    rows = [
        (n, index, *turn)
        for n, indices in enumerate(numberings)
        for index, turn in zip(indices, turns)
    ]
    messages = table(spark, rows, f"{MESSAGE_SCHEMA}, text string").withColumn(
        "parts", text_parts("text")
    )
    examples = format_chats(messages, tokenizer_path(), section_turns=section_turns)
    sorted_examples = examples.orderBy(
        examples.section.asc_nulls_last(), "piece"
    ).collect()
    full_texts = {
        "".join(row.text for row in sorted_examples if row.conv_id == n)
        for n in range(3)
    }
    assert full_texts == {"<s>" + "[INST]2+2?[/INST][ANSWER]4</s>" * 2}
    assert {row.is_whole for row in sorted_examples} == {section_turns > 4}
    assert digest_chats(examples).drop("conv_id").distinct().count() == 1


def test_empty_input_returns_no_examples(spark):
    assert collect_formatted_chats(spark, []) == []
