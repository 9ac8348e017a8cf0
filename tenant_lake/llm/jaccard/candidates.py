"""Build candidate groups from signatures so that every similar pair shares a group.

There is nearly one signature per word, and almost all are unique. They are shuffled as packed binary
arrays, one per text chunk and signature bucket; only shared signatures are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, pmod, when, xxhash64

from tenant_lake.llm.arrays import (
    binary_array,
    unpack_binary,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from tenant_lake.llm.jaccard.partenum import PartEnum
from tenant_lake.llm.runtime import (
    split_batches,
    materialize_to_storage,
    text_udf,
    with_struct_fields,
)
from tenant_lake.llm.texts import Texts
from tenant_lake.operators.joins import join_on
from tenant_lake.session import get_shuffle_partitions

SIGNATURES_PER_BUCKET = 2**19
BUCKETS_PER_TASK = 16

# A signature is hot if at least this many sampled documents have it. Only the hottest are
# broadcast; the rest stay in their regular bucket, which does not affect correctness.
HOT_SIGNATURE_SAMPLE = 8
MAX_HOT_SIGNATURES = 2**20

_SET_SUMMARY_SCHEMA = (
    "n_shingles bigint, set_key bigint, checksum bigint, n_signatures bigint, "
    "spare_even bigint, spare_odd bigint, sampled array<bigint>"
)


def summarize_sets(docs: DataFrame, scheme: PartEnum, hot_threshold: int) -> DataFrame:
    """Return one narrow row per document with its set size, fingerprint and signature statistics.

    A sample of the documents also includes the signatures themselves, enough to detect hot
    signatures shared by roughly ``hot_threshold`` or more documents.
    """

    def summarize_batch(column: pa.Array, is_sampled: pa.Array) -> pa.Array:
        sets = scheme.shingle(Texts.of(column))
        signatures = scheme.sign(sets)
        counts = np.bincount(signatures.owners, minlength=len(column))
        in_sample = is_sampled.to_numpy(zero_copy_only=False)
        sample_indices = np.flatnonzero(in_sample[signatures.owners])
        sample_indices = sample_indices[np.argsort(signatures.owners[sample_indices])]
        return struct_array(
            n_shingles=sets.sizes(),
            set_key=sets.keys(),
            checksum=sets.checksums(),
            n_signatures=counts,
            spare_even=signatures.spare[0],
            spare_odd=signatures.spare[1],
            sampled=list_array(
                signatures.values[sample_indices],
                lengths_to_offsets(counts * in_sample),
            ),
        )

    is_sampled = pmod(xxhash64("doc_id"), lit(hot_threshold)) < HOT_SIGNATURE_SAMPLE
    summaries = with_struct_fields(
        docs, text_udf(summarize_batch, _SET_SUMMARY_SCHEMA)("text", is_sampled)
    )
    return materialize_to_storage(summaries.drop("text"))


def build_candidate_groups(
    docs: DataFrame, summaries: DataFrame, distinct_sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return (hub, doc_id, n_shingles) rows where any two similar ``distinct_sets`` share a hub.

    A clique is the group of sets that share a signature. Prefix filtering keeps each set only in as
    many of its rarest cliques as required; two similar sets both retain their rarest shared clique.
    Cliques of related texts overlap heavily, so they are merged under one hub.
    """
    memberships = _get_clique_memberships(docs, summaries, scheme)
    frequency_window = Window.partitionBy("set_key", "is_odd").orderBy(
        desc("holders"), "clique"
    )
    prune_budget = when(col("is_odd"), col("spare_odd")).otherwise(col("spare_even"))
    prefix_members = materialize_to_storage(
        memberships.join(distinct_sets, "set_key")
        .withColumn("passed", F.sum("n_shared").over(frequency_window))
        .where(col("passed") > prune_budget)
        .select("clique", "doc_id", "n_shingles")
    )
    id_bounds = F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    clique_hubs = prefix_members.groupBy("clique").agg(*id_bounds)
    hub_members = materialize_to_storage(
        join_on(prefix_members, clique_hubs.where(col("hub") < col("last")), ["clique"])
    )
    hub_mapping = hub_members.groupBy(col("doc_id").alias("hub")).agg(
        F.min("hub").alias("pool")
    )
    merged = join_on(hub_members, hub_mapping, ["hub"]).select(
        col("pool").alias("hub"), "doc_id", "n_shingles"
    )
    return materialize_to_storage(merged.distinct())


def _get_clique_memberships(
    docs: DataFrame, summaries: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the clique size (``holders``) and signature count per set, band and clique."""
    spark = docs.sparkSession
    n_signatures = summaries.agg(F.sum("n_signatures")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_signatures / SIGNATURES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    hot_signatures_bc = spark.sparkContext.broadcast(_find_hot_signatures(summaries))

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield _partition_signatures(
                chunk, scheme, n_buckets, hot_signatures_bc.value
            )

    def find_cliques(packed_rows: pa.Table) -> pa.Table:
        return _find_bucket_cliques(packed_rows, hot_signatures_bc.value)

    memberships = materialize_to_storage(
        docs.mapInArrow(
            pack_signatures, "bucket bigint, signatures binary, set_keys binary"
        )
        .repartition(
            max(get_shuffle_partitions(spark), n_buckets // BUCKETS_PER_TASK), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(
            find_cliques,
            "set_key bigint, is_odd boolean, holders bigint, clique bigint, n_shared bigint",
        )
    )
    hot_memberships = memberships.where(col("holders") == 0).drop("holders").distinct()
    hot_clique_sizes = hot_memberships.groupBy("clique").agg(
        count("*").alias("holders")
    )
    regular_memberships = memberships.where(col("holders") > 0)
    if hot_signatures_bc.value.empty:
        return regular_memberships
    return regular_memberships.unionByName(
        join_on(hot_memberships, hot_clique_sizes, ["clique"])
    )


def _find_hot_signatures(summaries: DataFrame) -> pd.Index:
    counts = (
        summaries.select(explode("sampled").alias("signature"))
        .groupBy("signature")
        .count()
    )
    hot_signatures = counts.where(col("count") >= HOT_SIGNATURE_SAMPLE).orderBy(
        desc("count")
    )
    return pd.Index(
        hot_signatures.limit(MAX_HOT_SIGNATURES).toArrow()["signature"].to_numpy()
    )


def _partition_signatures(
    chunk: pa.RecordBatch, scheme: PartEnum, n_buckets: int, hot_signatures: pd.Index
) -> pa.RecordBatch:
    """Hash-partition signatures by value, using ``doc_id`` for hot signatures to avoid skew."""
    sets = scheme.shingle(Texts.of(chunk["text"]))
    signatures = scheme.sign(sets)
    partition_keys = signatures.values.copy()
    is_hot = hot_signatures.get_indexer(partition_keys) >= 0
    partition_keys[is_hot] = chunk["doc_id"].to_numpy()[signatures.owners[is_hot]]
    bucket_ids = (mix64(partition_keys.view(np.uint64)) % n_buckets).view(np.int64)
    order = np.argsort(bucket_ids * len(chunk) + signatures.owners)
    offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "signatures": binary_array(signatures.values[order], offsets),
            "set_keys": binary_array(sets.keys()[signatures.owners[order]], offsets),
        }
    )


def _find_bucket_cliques(packed_rows: pa.Table, hot_signatures: pd.Index) -> pa.Table:
    """Find one bucket's cliques, keyed by the XOR of their set keys so identical cliques merge.

    Hot signatures span buckets and cannot be counted here. They use the signature itself as the
    clique id, with ``holders`` set to 0.
    """
    signatures, _ = unpack_binary(packed_rows["signatures"], np.int64)
    keys, _ = unpack_binary(packed_rows["set_keys"], np.int64)
    order = np.argsort(signatures)
    offsets = run_offsets(signatures[order])
    run_lengths = np.diff(offsets)
    is_shared_or_hot = (run_lengths > 1) | (
        hot_signatures.get_indexer(signatures[order[offsets[:-1]]]) >= 0
    )
    order = order[np.repeat(is_shared_or_hot, run_lengths)]
    (signatures, keys), _ = _count_distinct_rows(signatures[order], keys[order])

    offsets = run_offsets(signatures)
    run_ids = offsets_to_row_indices(offsets)
    is_hot = hot_signatures.get_indexer(signatures) >= 0
    clique_sizes = np.where(is_hot, 0, np.diff(offsets)[run_ids])
    clique_ids = np.where(
        is_hot, signatures, np.bitwise_xor.reduceat(keys, offsets[:-1])[run_ids]
    )
    columns = (
        column[clique_sizes != 1]
        for column in (keys, signatures & 1, clique_sizes, clique_ids)
    )
    (keys, parities, clique_sizes, clique_ids), counts = _count_distinct_rows(*columns)
    names = ["set_key", "is_odd", "holders", "clique", "n_shared"]
    return pa.table(
        [keys, parities == 1, clique_sizes, clique_ids, counts], names=names
    )


def _count_distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of parallel arrays in ascending order, with their counts."""
    order = np.lexsort(columns[::-1])
    offsets = run_offsets(*(column[order] for column in columns))
    return [column[order[offsets[:-1]]] for column in columns], np.diff(offsets)
