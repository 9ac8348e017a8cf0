"""Format message tables as training examples, and parse the examples back for auditing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    char_length,
    col,
    count,
    floor,
    lit,
    named_struct,
    sha2,
    transform,
    when,
)

from tenant_lake.llm.chat import template
from tenant_lake.llm.chat.counting import TokenCounter, load_counter
from tenant_lake.llm.chat.parts import Flattener, MediaTokenCosts, Text, parse_parts
from tenant_lake.llm.runtime import CHUNK_BYTES, map_rows, configure_session
from tenant_lake.llm.spans import SPANS_TYPE
from tenant_lake.operators.joins import broadcast_if_small, join_on

TRAINED_ROLE = "assistant"

_EXAMPLE_SCHEMA = (
    "conv_id bigint, section bigint, piece bigint, n_turns bigint, text string, "
    f"loss_spans {SPANS_TYPE}, "
    "attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>, "
    "n_tokens bigint"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)
_COUNT_COLUMNS = [
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_attachments",
]
_HASH_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only message."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def format_chats(
    messages: DataFrame,
    tokenizer_path: str,
    costs: MediaTokenCosts = MediaTokenCosts(),
    section_turns: int = 1024,
) -> DataFrame:
    """Format ``messages`` (conv_id, turn, role, parts), whose parts follow ``parts.PART_SCHEMA``.

    A conversation of up to ``section_turns`` messages becomes one example with ``is_whole`` set,
    regardless of turn numbering. A longer one is split across tasks, with one ``section`` per range
    of that many turn numbers; duplicate turn numbers may split a section into more than one
    ``piece``. Concatenated in order, these reproduce the text of the unsplit conversation exactly.

    Each example has its ``text``, the ``loss_spans`` covering assistant content, the ``attachments``
    in placeholder order, and ``n_tokens`` after placeholder expansion. Offsets are in code points.
    Text tokens are counted with the given tokenizer, and each marker counts as one token.

    Null roles, text and parts are treated as empty. Null ids form one conversation. Null turns sort
    last, and ties are broken by role, then parts. Duplicate rows are kept as repeated turns, text is
    never truncated, other columns are ignored, and empty input yields empty output.
    """
    spark = configure_session(messages.sparkSession)
    counter = spark.sparkContext.broadcast(load_counter(tokenizer_path))

    def format_sections(rows: Iterator[dict]) -> Iterator[dict]:
        for batch in _batches(flatten_sections(rows)):
            yield from _add_text_tokens(batch, counter.value)

    def flatten_sections(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), turns in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for piece, turn_batch in enumerate(_batch_turns(turns, section_turns)):
                example = _format_turns(
                    turn_batch, Flattener(costs), section == piece == 0
                )
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "piece": piece,
                    **example,
                }

    def build_examples(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), "role", "parts"
        )
        formatted_df = map_rows(sorted_df, format_sections, _EXAMPLE_SCHEMA)
        return formatted_df.withColumn("is_whole", lit(is_whole))

    turns_df = messages.select(col("conv_id").cast("bigint"), "turn", "role", "parts")
    split_convs_df = broadcast_if_small(
        _find_split_conversations(turns_df, section_turns)
    )
    # Use two branches so that a filter on ``is_whole`` lets Spark prune the other one entirely.
    whole_df, split_df = (
        join_on(turns_df, split_convs_df, ["conv_id"], how)
        for how in ("left_anti", "inner")
    )
    first_turn = col("first_turn").cast("double")
    section = when(first_turn.isNull(), 0).otherwise(
        floor((col("turn") - first_turn) / section_turns)
    )
    whole_df = whole_df.withColumn("section", lit(0))
    split_df = split_df.withColumn("section", section)
    return build_examples(whole_df, is_whole=True).union(
        build_examples(split_df, is_whole=False)
    )


def digest_chats(examples: DataFrame) -> DataFrame:
    """Parse each conversation from its formatted text and compute its hashes and counts.

    ``turns_sha256`` covers each turn's role, newline, content and newline; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Whole examples are hashed without a
    shuffle. Only split conversations are shuffled: hashing is order-dependent, so their examples
    stream through a single task, which holds one batch in memory at a time.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_digest_pieces(pieces)}

    configure_session(examples.sparkSession)
    parsed_df = _parse_examples(examples)
    is_whole = col("is_whole")
    sorted_df = (
        parsed_df.filter(~is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "piece")
    )
    split_digests_df = map_rows(sorted_df, digest_partition, _DIGEST_SCHEMA)
    hashes = {
        name: sha2(source_col, 256) for name, source_col in _HASH_SOURCE_COLUMNS.items()
    }
    return split_digests_df.union(
        parsed_df.filter(is_whole).withColumns(hashes).select(*split_digests_df.columns)
    )


def _find_split_conversations(messages: DataFrame, section_turns: int) -> DataFrame:
    """Return the conversations that span multiple examples, with their ``first_turn``.

    Message content is not scanned.
    """
    aggregations = F.min("turn").alias("first_turn"), count("*").alias("n")
    return (
        messages.groupBy("conv_id")
        .agg(*aggregations)
        .filter(col("n") > section_turns)
        .drop("n")
    )


def _parse_examples(examples: DataFrame) -> DataFrame:
    text = col("text")

    def extract_span(span: Column) -> Column:
        return text.substr(
            (span.start + 1).cast("int"), (span.end - span.start).cast("int")
        )

    return examples.select(
        *["conv_id", "section", "piece", "is_whole", "n_tokens"],
        template.turn_count(text).alias("n_turns"),
        template.transcript(text).alias("transcript"),
        template.unescape_column(
            array_join(transform("loss_spans", extract_span), "")
        ).alias("trained"),
        char_length(text).alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
    ).withColumn("loss_chars", char_length("trained"))


def _batches(examples: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for example in examples:
        batch.append(example)
        size += len(example["text"])
        if size >= CHUNK_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _add_text_tokens(examples: list[dict], count_tokens: TokenCounter) -> list[dict]:
    counts = iter(
        count_tokens(
            [text for example in examples for text in example["texts"]]
        ).tolist()
    )
    for example in examples:
        example["n_tokens"] += sum(islice(counts, len(example.pop("texts"))))
    return examples


def _batch_turns(turns: Iterator[dict], batch_size: int) -> Iterator[list[dict]]:
    while batch := list(islice(turns, batch_size)):
        yield batch


def _format_turns(turns: Iterable[dict], flattener: Flattener, is_first: bool) -> dict:
    loss_spans, n_turns = [], 0
    if is_first:
        flattener.mark(template.BEGIN)
    for n_turns, turn in enumerate(turns, 1):
        start_marker, end_marker = template.TURN_MARKERS.get(
            turn["role"], template.OTHER_TURN_MARKERS
        )
        if turn["role"] not in template.TURN_MARKERS:
            flattener.mark(template.OTHER_ROLE)
            flattener.visit(Text(turn["role"]))
        flattener.mark(start_marker)
        start = flattener.length
        for part in parse_parts(turn["parts"]):
            flattener.visit(part)
        if turn["role"] == TRAINED_ROLE:
            loss_spans.append({"start": start, "end": flattener.length})
        flattener.mark(end_marker)
    return {
        "n_turns": n_turns,
        "text": "".join(flattener.pieces),
        "loss_spans": loss_spans,
        "attachments": flattener.attachments,
        "n_tokens": flattener.n_tokens,
        "texts": flattener.texts,
    }


def _digest_pieces(pieces: Iterable[dict]) -> dict:
    hashers = {name: hashlib.sha256() for name in _HASH_SOURCE_COLUMNS}
    totals = dict.fromkeys(_COUNT_COLUMNS, 0)
    for piece in pieces:
        for name, source_col in _HASH_SOURCE_COLUMNS.items():
            hashers[name].update(piece[source_col].encode())
        for name in _COUNT_COLUMNS:
            totals[name] += piece[name]
    return totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}
