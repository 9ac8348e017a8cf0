"""Jaccard similarity self-join: find, cluster and drop near-duplicate documents.

Two documents match when the Jaccard similarity of their word shingle sets reaches a threshold.
There are no false negatives, and every match is verified on the full sets. Shingles are compared
by their 64-bit hashes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    length,
    lit,
)

from tenant_lake.llm.arrays import binary_array
from tenant_lake.llm.jaccard.candidates import summarize_sets, build_candidate_groups
from tenant_lake.llm.jaccard.partenum import PartEnum
from tenant_lake.llm.jaccard.templates import select_candidate_tiles
from tenant_lake.llm.jaccard.tiles import Tiling, all_links, spanning_links
from tenant_lake.llm.runtime import (
    configure_session,
    temp_column_name,
    materialize_to_storage,
    text_udf,
)
from tenant_lake.llm.texts import Texts
from tenant_lake.operators.graph import connected_components
from tenant_lake.operators.joins import broadcast_if_small, join_on
from tenant_lake.operators.ranking import first_row_per_group, top_n_per_group

_FINGERPRINT_COLUMNS = ["set_key", "checksum"]


class JaccardJoin:
    """Similarity self-join of ``docs`` (doc_id, text). The constructor materializes the candidates.

    Documents with identical shingle sets are exact duplicates, and only their representative (the
    smallest id) is compared with other documents. ``block_sets`` and ``crowd_size`` limit how much
    one task receives of a near-duplicate cluster and of the documents sharing a signature,
    respectively. Neither affects the result.

    A text shorter than the shingle length forms a single shingle. Null or blank texts have no
    shingles and never match, and rows with a null id never match either. Texts are not truncated.
    Repeated rows count as exact duplicates and each gets a result. Different texts with the same id
    are evaluated separately, and components that would get the same id are merged. Other columns
    are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        scheme: PartEnum = PartEnum(),
        block_sets: int = 256,
        crowd_size: int = 8192,
    ) -> None:
        configure_session(docs.sparkSession)
        docs = docs.select(col("doc_id").cast("bigint"), "text")
        has_id = col("doc_id").isNotNull()
        self._described = summarize_sets(docs, scheme, crowd_size)
        self._originals = materialize_to_storage(
            self._described.filter(has_id & (col("n_shingles") > 0))
            .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles", "spare_even", "spare_odd")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        self._members = build_candidate_groups(
            docs.filter(has_id), self._described, self._originals, scheme
        )
        self._tiling = Tiling(
            _pack_shingle_sets(docs, self._members, scheme), scheme, block_sets
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``original_id`` (its representative in pairs)."""
        duplicated_sets = self._originals.filter(col("copies") > 1)
        representatives = duplicated_sets.select(
            *_FINGERPRINT_COLUMNS, col("doc_id").alias("original_id")
        )
        joined = join_on(
            self._described,
            representatives,
            _FINGERPRINT_COLUMNS,
            "left",
            isnotnull("doc_id"),
        )
        original_id = coalesce("original_id", "doc_id").alias("original_id")
        return joined.select("doc_id", "n_shingles", original_id)

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, with ``doc_id`` < ``other_id``.

        A cluster of n near-duplicates has up to n * n / 2 pairs; :meth:`classes` avoids that cost.
        """
        members = self._members.withColumns(
            {"label": col("doc_id"), "is_open": lit(True)}
        )
        edges = self._tiling.compare(
            select_candidate_tiles(members, self._tiling), all_links
        )
        return edges.distinct().toDF("doc_id", "other_id")

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component. A first pass over
        overlapping tiles connects most of each near-duplicate cluster. Only members left outside
        the largest component of their candidate group are then compared with all other members.
        Those with too many unique shingles, such as templated pages, are pruned beforehand.
        """
        tiling = self._tiling
        members = self._members.withColumn("label", col("doc_id"))
        components = _find_components(
            tiling.compare(tiling.overlapping_tiles(members), spanning_links)
        )
        large_groups = self._large_neighbourhoods(components)
        if not large_groups.isEmpty():
            component_sizes = large_groups.groupBy(
                "hub", col("label").alias("largest")
            ).count()
            largest_components = first_row_per_group(
                component_sizes, ["hub"], [desc("count"), "largest"]
            )
            is_outside_largest = col("label") != col("largest")
            flagged = join_on(large_groups, largest_components, ["hub"]).withColumn(
                "is_open", is_outside_largest
            )
            tiles = select_candidate_tiles(
                materialize_to_storage(flagged.drop("largest")), tiling
            )
            new_edges = materialize_to_storage(tiling.compare(tiles, spanning_links))
            if not new_edges.isEmpty():
                components = _find_components(new_edges.union(components))
        joined = self.copies().join(
            components, col("original_id") == col("node"), "left"
        )
        component_id = coalesce("root", "original_id").alias("component_id")
        return joined.select("doc_id", "n_shingles", component_id)

    def _large_neighbourhoods(self, components: DataFrame) -> DataFrame:
        """Return the members of multi-block candidate groups, labelled with their current component."""
        block_counts = self._members.groupBy("hub").agg(
            self._tiling.block_count().alias("blocks")
        )
        members = join_on(
            self._members, block_counts.filter(col("blocks") > 1), ["hub"], "left_semi"
        )
        labelled = members.join(components, col("doc_id") == col("node"), "left")
        return materialize_to_storage(
            labelled.select(*members.columns, coalesce("root", "doc_id").alias("label"))
        )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep one row per :class:`JaccardJoin` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by text sort order. Rows with a null id
    are all kept, and rows with no words are deduplicated by id only.
    """
    id_stats = (
        JaccardJoin(docs, scheme)
        .classes()
        .groupBy("doc_id")
        .agg(bool_or(col("doc_id") == col("component_id")).alias("stays"), count("*"))
        .toDF("doc_id", "stays", "n_rows")
    )
    duplicate_ids = materialize_to_storage(
        id_stats.filter(~col("stays") | (col("n_rows") > 1))
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = duplicate_ids.filter("stays").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(broadcast_if_small(tied_ids), "doc_id", "semi")
    rank_col = temp_column_name()
    return unique_docs.union(
        top_n_per_group(tied_docs, ["doc_id"], ["text"], 1, rank_col).drop(rank_col)
    )


def _pack_shingle_sets(
    docs: DataFrame, members: DataFrame, scheme: PartEnum
) -> DataFrame:
    def pack_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = scheme.shingle(Texts.of(column))
        return binary_array(shingle_sets.hashes, shingle_sets.offsets)

    member_ids = broadcast_if_small(members.select("doc_id"))
    member_docs = docs.join(member_ids, "doc_id", "left_semi").distinct()
    packed_sets = member_docs.select(
        "doc_id", text_udf(pack_shingles, "binary")("text").alias("shingles")
    )
    return materialize_to_storage(packed_sets.filter(length("shingles") > 0))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.withColumn("client", lit(0))).select(
        "node", "root"
    )
