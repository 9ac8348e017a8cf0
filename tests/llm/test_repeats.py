from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenant_lake.llm.repeats.dedup import (
    remove_repeats,
    repeat_groups,
    with_repeated_spans,
)
from tenant_lake.llm.repeats.partitions import scan_corpus
from tenant_lake.llm.repeats.segments import SLICE_BYTES
from tenant_lake.llm.repeats.suffix_array import (
    DIVERSE,
    Segment,
    lcp_intervals,
    maximal_repeats,
)
from tests.llm import brute_force
from tests.llm.samples import (
    multiset,
    make_documents,
    apply_random_edits,
    random_text,
    table,
)


def edge_case_corpus() -> list[str | None]:
    rng = random.Random(1)
    passage, base, self_repeat, long_text = (
        random_text(rng, count) for count in (80, 300, 90, 30_000)
    )
    boundary = random_text(rng, 100, "xyz")
    return [
        *(
            f"{random_text(rng, rng.randint(0, 40))} {passage} {random_text(rng, 30)}"
            for _ in range(25)
        ),
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(8)),
        *[
            f"<{boundary[:400]}>",
            f"({boundary[:400]})",
            f"<{boundary[::-1][:399]}>",
            boundary[::-1][:399],
        ],
        *[
            f"{self_repeat} between {self_repeat}",
            "a" * 401,
            "b" * 400,
            "xy" * 600,
            long_text,
            long_text[70_000:72_000],
        ],
        *[None, "", "short", self_repeat[:200], self_repeat[200:]],
    ]


@given(st.binary(max_size=30).map(lambda text: bytes(byte % 3 for byte in text)))
def test_lcp_intervals_and_left_diversity_match_brute_force(text):
    starts = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start:] for start in starts]
    preceding = [text[start - 1] if start else DIVERSE for start in starts]
    expected = set()
    for prefix in {commonprefix(pair) for pair in zip(suffixes, suffixes[1:])}:
        ranks = [
            rank for rank, suffix in enumerate(suffixes) if suffix.startswith(prefix)
        ]
        is_diverse = len({preceding[rank] for rank in ranks}) > 1
        expected.add((len(prefix), ranks[0], ranks[-1] + 1, is_diverse))
    assert sorted(lcp_intervals(suffixes, preceding)) == sorted(expected)


def test_maximal_repeats_lists_all_occurrences_and_excludes_left_extensible_repeats():
    segments = [Segment(b"xab#cd1", 3), Segment(b"yab#cd2", 3), Segment(b"zb#ce", 2)]
    assert dict(maximal_repeats(segments, 3)) == {
        b"ab#cd": {(0, 1), (1, 1)},
        b"b#c": {(0, 2), (1, 2), (2, 1)},
    }


@pytest.mark.parametrize("min_length, max_variants", [(400, 1024), (400, 2), (37, 5)])
def test_spans_match_brute_force_regardless_of_partitioning(
    spark, min_length, max_variants
):
    duplicate = random_text(random.Random(2), 100)
    rows = [
        *enumerate(edge_case_corpus()),
        (-1, duplicate),
        (-1, duplicate),
        (-1, "other"),
        (None, "c" * 500),
    ]
    expected = brute_force.repeated_spans([text for _, text in rows], min_length)
    docs = make_documents(spark, rows)
    annotated = with_repeated_spans(docs, min_length, max_variants, "spans").collect()
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.spans)) for row in annotated
    )
    assert actual == Counter((*row, *spans) for row, spans in zip(rows, expected))


def test_splitting_skewed_partition_does_not_duplicate_spans(spark):
    rng = random.Random(5)
    passage = random_text(rng, 40)
    docs = make_documents(
        spark,
        [
            (n, f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}")
            for n in range(9)
        ],
    )
    texts = docs.selectExpr("doc_id AS id", "doc_id AS digest", "text")
    unsplit, split = (scan_corpus(texts, 100, limit, merge=True) for limit in (1024, 2))
    assert (
        multiset(split, "id", "start", "end")
        == multiset(unsplit, "id", "start", "end")
        != Counter()
    )


def test_groups_are_maximal_repeats_with_all_their_occurrences(spark):
    rng, min_length = random.Random(3), 40
    passage = random_text(rng, 30)
    base = random_text(rng, 120)
    texts = [f"{random_text(rng, 5)} {passage} {random_text(rng, 5)}" for _ in range(6)]
    texts += [
        base,
        base,
        apply_random_edits(rng, base, 3),
        f"{base} {passage}",
        "ab" * 40,
    ]
    encoded = [text.encode() for text in texts]

    def find_occurrences(substring: bytes) -> set[tuple[int, int]]:
        positions = (
            (n, start) for n, text in enumerate(encoded) for start in range(len(text))
        )
        return {
            (n, start)
            for n, start in positions
            if encoded[n].startswith(substring, start)
        }

    groups, covered = defaultdict(set), set()
    for row in repeat_groups(
        make_documents(spark, enumerate(texts)), min_length
    ).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
        covered.update((row.doc_id, row.start + offset) for offset in range(row.length))
    for (_, size), positions in groups.items():
        doc_id, start = min(positions)
        assert size >= min_length and positions == find_occurrences(
            encoded[doc_id][start : start + size]
        )
        preceding = {
            encoded[n][start - 1 : start] or (n, start) for n, start in positions
        }
        following = {
            encoded[n][start + size : start + size + 1] or (n, start)
            for n, start in positions
        }
        assert len(preceding) > 1 and len(following) > 1
    spans = enumerate(brute_force.repeated_spans(texts, min_length))
    assert covered == {
        (n, pos) for n, doc_spans in spans for span in doc_spans for pos in range(*span)
    }


def test_every_maximal_repeat_is_listed_even_if_fully_covered_by_other_repeats(spark):
    rng, min_length = random.Random(6), 30
    base = random_text(rng, 50, "abcdefgh")
    duplicate = random_text(rng, 10, "xyz")
    texts = [f"<{base}>", f"({base})", f"<{base[:100]}", f"({base[:110]}"]
    texts += [base[start : start + 120] for start in range(0, len(base), 40)]
    rows = [*enumerate([*texts, "ab" * 20]), (-1, duplicate), (-1, duplicate)]
    windows = defaultdict(list)
    for doc_id, text in rows:
        for start in range(len(text) - min_length + 1):
            windows[text[start : start + min_length]].append((doc_id, start, text))
    expected = set()
    for positions in windows.values():
        for (_, a, text_a), (_, b, text_b) in combinations(positions, 2):
            if not a or not b or text_a[a - 1] != text_b[b - 1]:
                repeat = commonprefix([text_a[a:], text_b[b:]])
                matches = frozenset(
                    (n, pos)
                    for n, pos, text in positions
                    if text.startswith(repeat, pos)
                )
                expected.add((len(repeat), *sorted(matches)))
    groups = defaultdict(list)
    for row in repeat_groups(make_documents(spark, rows), min_length).collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    actual = [(size, *sorted(positions)) for (_, size), positions in groups.items()]
    assert sorted(actual) == sorted(expected) and (len(base), (0, 1), (1, 1)) in actual


def test_remove_repeats_preserves_utf8_boundaries_nulls_and_other_columns(spark):
    passage = random_text(random.Random(4), 20, "abc")
    docs = make_documents(
        spark, [(1, f"1ä{passage}ä1"), (2, f"2Ĥ{passage}ö2"), (3, None), (4, "")]
    )
    cleaned = remove_repeats(docs, 40)
    assert cleaned.columns == docs.columns
    assert multiset(cleaned, "doc_id", "text") == Counter(
        [(1, "1ä1"), (2, "2Ĥ2"), (3, None), (4, "")]
    )


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None), (2, "")]])
def test_empty_or_null_input_produces_no_groups(spark, rows):
    assert repeat_groups(make_documents(spark, rows)).isEmpty()


def test_long_periodic_text_produces_single_span(spark):
    size, periods = 8_000_004, ["a", "-=", "0, "]
    docs = table(spark, enumerate(periods), "doc_id bigint, period string")
    docs = docs.selectExpr(
        "doc_id", f"'<' || repeat(period, {size} div len(period)) || '>' text"
    )
    annotated = with_repeated_spans(
        docs.repartition(3), 250, name="spans", min_words=51
    )
    actual = annotated.selectExpr("doc_id", "inline(spans)")
    assert multiset(actual) == Counter((doc_id, 1, size + 1) for doc_id in range(3))


def test_repeats_are_detected_across_slice_boundaries(spark):
    long_text = random_text(random.Random(7), SLICE_BYTES // 3, "abcdefgh")
    starts = [SLICE_BYTES - 399, 2 * SLICE_BYTES]
    rows = enumerate([long_text, *(long_text[start : start + 400] for start in starts)])
    annotated = with_repeated_spans(make_documents(spark, rows), name="spans").filter(
        "doc_id = 0"
    )
    assert multiset(annotated.selectExpr("inline(spans)")) == Counter(
        (pos, pos + 400) for pos in starts
    )
