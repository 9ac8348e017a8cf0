"""Nested repeat groups have far more rows than the corpus, so they must not be shuffled."""

from __future__ import annotations

import random

from tenant_lake.llm.repeats.dedup import repeat_groups
from tests.llm.samples import make_documents, random_text
from tests.plans import explain_plan


def test_occurrences_are_expanded_after_last_shuffle(spark):
    text = random_text(random.Random(1), 400, "abcdefgh")
    groups = repeat_groups(
        make_documents(spark, [(n, text[: 600 + 100 * n]) for n in range(4)])
    )
    plan = explain_plan(groups)
    assert plan.count("Join") == 1 and "Exchange" not in plan[: plan.index("Join")]
    expected = [
        (600 + 100 * first_id, n) for first_id in range(3) for n in range(first_id, 4)
    ]
    assert sorted((row.length, row.doc_id) for row in groups.collect()) == expected
