from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tenant_lake.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from tenant_lake.llm.jaccard.partenum import PartEnum
from tenant_lake.llm.jaccard.tiles import Tiling
from tenant_lake.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.samples import (
    multiset,
    make_documents,
    apply_random_edits,
    random_text,
    words,
)


def edge_case_corpus() -> list[str | None]:
    rng = random.Random(1)
    base_text, boilerplate, long_text, chain_text = (
        random_text(rng, n_words) for n_words in (90, 25, 40_000, 300)
    )
    threshold_words = words(rng, 14)
    return [
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(60)),
        *(f"{random_text(rng, rng.randint(0, 30))} {boilerplate}" for _ in range(40)),
        *(
            " ".join(chain_text.split()[start : start + 60])
            for start in range(0, 240, 6)
        ),
        *(" ".join(threshold_words[:n_words]) for n_words in (14, 12, 8, 7)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 200),
            apply_random_edits(rng, long_text, 3000),
        ],
        *[
            None,
            None,
            "",
            " \n\t",
            "one",
            "ONE\n",
            "É",
            "é",
            "a b c",
            "a\tb  c",
            "a\u00a0b c",
        ],
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(0.8, 1),
        PartEnum(0.9, 1, cells_per_group=4, omitted_cells=2),
        PartEnum(0.7, 1, cells_per_group=1, omitted_cells=0),
        PartEnum(0.5, 1),
        PartEnum(1, 1),
    ],
)
def test_shared_signatures_of_similar_sets_exceed_spare_counts(scheme):
    rng, texts = random.Random(2), []
    for n_shared in [*range(1, 60), 200, 1000] * 12:
        n_different = int(n_shared / scheme.threshold + 1e-9) - n_shared
        n_left_only = rng.choice([0, n_different, rng.randint(0, n_different)])
        tokens = [
            str(number) for number in rng.sample(range(10**9), n_shared + n_different)
        ]
        texts += [
            " ".join(tokens[: n_shared + n_left_only]),
            " ".join(tokens[n_left_only:]),
        ]
    signatures = scheme.sign(scheme.shingle(Texts.of(pa.array(texts))))
    signatures_by_set = [set() for _ in texts]
    for set_index, value in zip(signatures.owners.tolist(), signatures.values.tolist()):
        signatures_by_set[set_index].add(value)
    for i in range(0, len(texts), 2):
        shared_counts = Counter(
            value & 1 for value in signatures_by_set[i] & signatures_by_set[i + 1]
        )
        assert any(
            count > signatures.spare[bit, i : i + 2].max()
            for bit, count in shared_counts.items()
        )


def test_unrelated_sets_share_no_signature():
    rng, scheme = random.Random(3), PartEnum()
    texts = pa.array([random_text(rng, rng.randint(5, 300)) for _ in range(300)])
    signatures = scheme.sign(scheme.shingle(Texts.of(texts))).values
    assert len(set(signatures.tolist())) == len(signatures)


@pytest.mark.parametrize("limits", [{}, {"block_sets": 8, "crowd_size": 8}])
def test_components_and_pairs_match_brute_force_regardless_of_skew_splitting(
    spark, limits
):
    texts = edge_case_corpus()
    ids = random.Random(4).sample(range(-50, 1000), len(texts))
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in zip(ids, texts)
    }
    pairs = brute_force.similar_pairs(shingle_sets)
    component_ids = brute_force.components(ids, pairs)
    rows = [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0])]

    join = JaccardJoin(make_documents(spark, rows), **limits)

    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in [*ids, ids[0]]
    ]
    assert multiset(join.classes()) == Counter(
        [*expected, (None, len(shingle_sets[ids[0]]), None)]
    )
    canonical_ids = set(
        {shingle_sets[doc_id]: doc_id for doc_id in sorted(ids, reverse=True)}.values()
    )
    assert multiset(join.pairs()) == Counter(
        pair for pair in pairs if canonical_ids.issuperset(pair)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(5)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, other_text),
        (5, None),
        (6, ""),
    ]
    docs = make_documents(spark, [*rows, (None, text)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert multiset(deduplicated_df, "doc_id") == Counter(
        [(2,), (4,), (5,), (6,), (None,)]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_partenum_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        PartEnum(threshold=0)
    with pytest.raises(ValueError):
        PartEnum(cells_per_group=2, omitted_cells=2)


def test_tile_rows_scale_linearly_with_templated_documents(spark, monkeypatch):
    rng = random.Random(6)
    tile_rows = Counter()
    original_compare = Tiling.compare
    template = random_text(rng, 200)

    def count_and_compare(tiling, tiles, links):
        tile_rows[n_docs] += tiles.count()
        return original_compare(tiling, tiles, links)

    monkeypatch.setattr(Tiling, "compare", count_and_compare)
    for n_docs in (2000, 4000):
        docs = make_documents(
            spark, [(n, f"{template} {random_text(rng, 30)}") for n in range(n_docs)]
        )
        assert (
            JaccardJoin(docs).classes().filter("doc_id = component_id").count()
            == n_docs
        )
    assert tile_rows[4000] <= 2.2 * tile_rows[2000] and tile_rows[4000] <= 2 * 4000


def test_pairs_among_templated_documents_match_brute_force(spark):
    rng = random.Random(7)
    template = random_text(rng, 204)
    # Two documents match if they have at most 50 non-template words combined.
    suffix_lengths = [20, 25, 25, 26, 30, *rng.choices(range(31, 60), k=150)]
    texts = [f"{template} {random_text(rng, n_words)}" for n_words in suffix_lengths]
    texts += [f"{text} and more" for text in texts[-10:]]
    shingle_sets = {n: brute_force.shingles(text) for n, text in enumerate(texts)}
    pairs = brute_force.similar_pairs(shingle_sets)
    component_ids = brute_force.components(list(shingle_sets), pairs)
    assert {(1, 2), (0, 4)} <= set(pairs) and (2, 3) not in pairs

    join = JaccardJoin(make_documents(spark, enumerate(texts)), block_sets=4)

    assert multiset(join.pairs()) == Counter(pairs)
    assert multiset(join.classes(), "doc_id", "component_id") == Counter(
        (n, component_ids[n]) for n in shingle_sets
    )
