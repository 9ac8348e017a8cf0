"""Prune candidates to avoid all-pairs comparison of pages generated from the same template.

Templated pages share most of their shingles, and therefore signatures, but not enough to match. A
shingle is *private* if it occurs in no other component. Private shingles count toward every union
but no intersection, which gives two exact pruning rules for matches across components:

- A set has no matches if it is not even similar to its own subset of shared shingles.
- In a matching pair, the set with fewer private shingles is *close*: it would match a hypothetical
  set with the same shared shingles and an equal number of private ones. Pairs in which neither set
  is close can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from tenant_lake.llm.arrays import unpack_binary, offsets_to_row_indices
from tenant_lake.llm.jaccard.tiles import Tiling
from tenant_lake.llm.runtime import split_batches, materialize_to_storage
from tenant_lake.operators.joins import join_on

# Comparing a set against this many blocks costs about as much as counting its shared shingles.
SMALL_GROUP_BLOCKS = 4


def select_candidate_tiles(members: DataFrame, tiling: Tiling) -> DataFrame:
    """Return tiles that cover every matching pair of members with different labels.

    ``members`` must be materialized rows (hub, doc_id, n_shingles, label, is_open), with ``is_open``
    set on at least one side of every such pair. In groups with many open members, the close members
    are marked open instead if there are fewer of them.
    """
    is_open = col("is_open")
    block_counts = members.groupBy("hub").agg(
        tiling.block_count(is_open).alias("blocks")
    )
    large_hubs = block_counts.filter(col("blocks") > SMALL_GROUP_BLOCKS).select("hub")
    if not large_hubs.isEmpty():
        large_groups, small_groups = (
            join_on(members, large_hubs, ["hub"], how) for how in ("semi", "anti")
        )
        linkable = materialize_to_storage(
            large_groups.join(_find_linkable_docs(large_groups, tiling), "doc_id")
        )
        fewer_close_than_open = (count_if("is_close") < count_if(is_open)).alias(
            "few_are_close"
        )
        linkable = join_on(
            linkable, linkable.groupBy("hub").agg(fewer_close_than_open), ["hub"]
        )
        new_is_open = when(col("few_are_close"), col("is_close")).otherwise(is_open)
        members = materialize_to_storage(
            linkable.withColumn("is_open", new_is_open)
            .select(*small_groups.columns)
            .union(small_groups)
        )
    return tiling.covering_tiles(members, is_open)


def _find_linkable_docs(members: DataFrame, tiling: Tiling) -> DataFrame:
    """Return (doc_id, is_close) for documents sharing enough shingles to match another component.

    Counts for sets with the same id and size are summed, which can only loosen the bounds.
    """
    labelled_sets = tiling.shingles.join(
        members.select("doc_id", "label").distinct(), "doc_id"
    )
    exploded = labelled_sets.mapInArrow(
        _explode_shingles, "doc_id bigint, label bigint, size bigint, shingle bigint"
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_shingles = join_on(
        exploded, shingle_flags.filter("is_shared"), ["shingle"], "semi"
    )
    shared_counts = shared_shingles.groupBy("doc_id", "size").count()
    is_similar = tiling.scheme.is_similar
    n_shared, size = col("count"), col("size")
    is_close = bool_or(is_similar(n_shared, 2 * size - n_shared)).alias("is_close")
    return (
        shared_counts.filter(is_similar(n_shared, size)).groupBy("doc_id").agg(is_close)
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "shingles"):
        shingles, offsets = unpack_binary(chunk["shingles"], np.int64)
        row_indices = offsets_to_row_indices(offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "label": chunk["label"].take(row_indices),
                "size": np.diff(offsets)[row_indices],
                "shingle": shingles,
            }
        )
