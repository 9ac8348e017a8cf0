from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tenant_lake.llm.filter_audit import audit_filters, positional_popcount
from tenant_lake.llm.text_filters import FLAG_COLUMNS, TextFilters
from tests.llm.samples import multiset, make_documents, table, with_conflicting_columns


def brute_force_audit(rows: list[tuple], filter_names: str) -> Counter:
    """Audit (group, failed filters, label) rows by applying the filters in every permutation."""
    steps, totals = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                dropped = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                failures = [
                    failed_filters
                    for failed_filters, _ in group_rows
                    if name in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failures) - len(dropped),
                    failures.count({name}),
                )
                n_labeled_dropped = sum(bool(label) for _, label in dropped)
                steps.append(
                    (group, "".join(order), step, *counts, n_labeled_dropped, name)
                )
                totals[group, name] += len(dropped)
    return Counter((*row[:-1], totals[row[0], row[-1]], row[-1]) for row in steps)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 17, 1000, 65_537])
def test_positional_popcount_matches_naive_bit_counts(count):
    words = np.random.default_rng(count).integers(
        2**32, size=(count, 2), dtype=np.uint32
    )
    words[:, 1] = 2**32 - 1
    expected = [
        [int((column >> bit & 1).sum()) for bit in range(32)] for column in words.T
    ]
    assert positional_popcount(words).tolist() == expected


@pytest.mark.parametrize("names", ["p", "pqr", "pqrst"])
def test_audit_matches_brute_force_for_every_filter_order(spark, names):
    rng = random.Random(1)
    choices = [True, False, False, None]
    groups = rng.choices(["hot", "cold", "", None], [20, 2, 1, 1], k=500) + ["single"]
    rows = [(group, *rng.choices(choices, k=len(names) + 1)) for group in groups] * 2
    schema = ", ".join(
        ["part string", "step boolean", *(f"{name} boolean" for name in names)]
    )
    audit_df = audit_filters(
        with_conflicting_columns(table(spark, rows, schema)),
        {name: col(name) for name in names},
        col("part"),
        {"marked": col("step")},
    )
    reference_rows = [
        (group or "", {name for name, failed in zip(names, flags) if failed}, label)
        for group, label, *flags in rows
    ]
    assert audit_df.columns[7] == "marked_lost"
    assert multiset(audit_df) == brute_force_audit(reference_rows, names)


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    flagged_df = TextFilters().flag(make_documents(spark, []))
    assert audit_filters(
        flagged_df, {flag: col(flag) for flag in FLAG_COLUMNS}, lit("all")
    ).isEmpty()
    with pytest.raises(ValueError):
        audit_filters(flagged_df, dict.fromkeys("abcdef", lit(True)), lit("all"))


def test_text_filters_at_boundary_values(spark):
    # These texts are synthetic.
    cases = [
        (1, "a\tb\x0bc\r\n d ", set()),
        (2, "a b c d", {"is_short"}),
        (3, "a a b b", set()),
        (4, "a a a b b", {"is_repetitive"}),
        (5, "A b c " + "É" * 44, set()),
        (6, "A b c " + "😀" * 43, {"is_shouting"}),
        (7, "a b c |", {"has_markup"}),
        (8, "a b c |", {"has_markup", "is_copy"}),
        (9, None, {"is_short"}),
        (9, None, {"is_short"}),
        (10, "", {"is_short", "is_copy"}),
        (None, "a a b b", set()),
        (11, " ".join(map(str, range(400_000))) + " #", {"has_markup"}),
    ]
    docs = make_documents(spark, [case[:2] for case in cases]).withColumn(
        "is_copy", lit("extra")
    )
    flagged_df = TextFilters(min_words=4).flag(docs)
    assert set(flagged_df.columns) == {*docs.columns, *FLAG_COLUMNS} - {"text"}
    assert multiset(flagged_df, "doc_id", *FLAG_COLUMNS) == Counter(
        (doc_id, *(flag in flags for flag in FLAG_COLUMNS))
        for doc_id, _, flags in cases
    )
