"""Graph algorithms over ``edges`` (client, source, target), run for all tenants at once.

There is no depth limit. Each algorithm shortcuts paths as it runs, so a chain of n edges takes
about log n iterations. Every iteration is staged to shared storage, so losing an executor costs at
most that iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tenant_lake.operators.joins import fan_out_join, join_on
from tenant_lake.session import stage

EDGE_COLUMNS = ["client", "source", "target"]


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each source to every other reachable node.

    Uses path doubling: once all paths of up to n hops are known, any longer path of up to 2n hops
    is a prefix of exactly n hops followed by a known path.
    """
    is_self_loop = col("source") == col("target")
    max_hops = 1
    direct_paths = (
        edges.filter(~is_self_loop)
        .select(*EDGE_COLUMNS, lit(1).alias("hops"))
        .distinct()
    )
    paths, has_frontier = _materialize_and_check(direct_paths, lit(True))
    while has_frontier:
        frontier = paths.filter(col("hops") == max_hops).select(
            "client", "source", col("target").alias("via")
        )
        new_paths = (
            fan_out_join(
                frontier, paths.withColumnRenamed("source", "via"), ["client", "via"]
            )
            .filter(~is_self_loop)
            .groupBy(*EDGE_COLUMNS)
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(paths, EDGE_COLUMNS, "left_anti")
        )
        max_hops *= 2
        new_paths, has_frontier = _materialize_and_check(
            new_paths, col("hops") == max_hops
        )
        paths = paths.unionByName(new_paths)
    return paths


def ancestors(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each of the ``targets`` (client, target) with every other ``source`` that reaches it.

    Edges are traversed in reverse, so the search never holds more pairs than it returns. Nodes with
    in-degree 1 also use pointer jumping: each has at most one shortcut, which doubles in length
    every iteration.
    """
    join_keys = ["client", "via"]
    source_to_via = {"source": "via"}
    reverse_edges = stage(
        edges.select("client", col("target").alias("via"), "source").distinct()
    )
    in_degrees = reverse_edges.groupBy(*join_keys).agg(
        F.max("source").alias("source"), count("*").alias("inputs")
    )
    shortcuts = in_degrees.filter(col("inputs") == 1).drop("inputs")
    parents = join_on(
        reverse_edges.withColumnRenamed("via", "target"),
        targets,
        targets.columns,
        "semi",
    )
    visited = frontier = stage(parents.select(*EDGE_COLUMNS))
    while not frontier.isEmpty():
        doubled = join_on(
            shortcuts.toDF("client", "start", "via"), shortcuts, join_keys
        )
        shortcuts = stage(doubled.select("client", col("start").alias("via"), "source"))
        via_edges = fan_out_join(
            frontier.withColumnsRenamed(source_to_via), reverse_edges, join_keys
        ).select(*EDGE_COLUMNS)
        via_shortcuts = join_on(
            visited.withColumnsRenamed(source_to_via), shortcuts, join_keys
        ).select(*EDGE_COLUMNS)
        frontier = stage(via_edges.union(via_shortcuts).subtract(visited))
        visited = visited.union(frontier)
    return visited.filter(col("source") != col("target"))


def longest_paths(edges: DataFrame) -> DataFrame:
    """Compute the longest path to each target as ``depth``; null if reachable from a cycle.

    Each row (source, target, length) is a lower bound: the target is at least ``length`` deeper
    than the source, or than depth 0 if the source is null. A source with at most one unresolved
    dependency is replaced by its own bounds, so the row count never grows. Once an iteration
    resolves no source, the remaining unresolved rows depend on a cycle.
    """
    source, length = col("source"), col("length")
    bounds = edges.select(*EDGE_COLUMNS, lit(1.0).alias("length")).distinct()
    bounds, made_progress = _materialize_and_check(bounds, lit(True))
    while made_progress:
        node_state = bounds.groupBy("client", col("target").alias("node")).agg(
            count("source").alias("awaited"),
            F.max("source").alias("only_source"),
            F.max(when(source.isNotNull(), length)).alias("only_length"),
            F.max(when(source.isNull(), length)).alias("floor"),
        )
        unresolved_count = coalesce("awaited", lit(0))
        absolute_bound = _path_length_bound(
            lit(None), coalesce("floor", lit(0)) + length
        )
        shortcut_bound = _path_length_bound(
            col("only_source"), col("only_length") + length
        )
        replacements = (
            when(unresolved_count == 0, array(absolute_bound))
            .when(unresolved_count == 1, array(absolute_bound, shortcut_bound))
            .otherwise(array(_path_length_bound(source, length)))
        )
        unresolved = bounds.filter(source.isNotNull())
        replaced = join_on(
            unresolved,
            node_state.withColumnRenamed("node", "source"),
            ["client", "source"],
            "left",
        ).select(
            "client",
            "target",
            inline(replacements),
            (unresolved_count == 0).alias("finished"),
        )
        resolved = bounds.filter(source.isNull()).withColumn("finished", lit(False))
        merged = (
            replaced.unionByName(resolved)
            .groupBy(*EDGE_COLUMNS)
            .agg(F.max("length").alias("length"), bool_or("finished").alias("finished"))
        )
        bounds, made_progress = _materialize_and_check(merged, col("finished"))
    depth = when(count("source") == 0, F.max("length")).cast("int")
    return bounds.groupBy("client", "target").agg(depth.alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014). It needs only
    a minimum per node rather than an adjacency list, so high-degree nodes are not a bottleneck.
    """

    def orient_edges(rows: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        endpoints = greatest(src_col, dst_col).alias("node"), least(
            src_col, dst_col
        ).alias("root")
        return (
            rows.filter(col(src_col) != col(dst_col))
            .select("client", *endpoints)
            .distinct()
        )

    def get_min_neighbours(rows: DataFrame) -> DataFrame:
        return rows.groupBy("client", "node").agg(F.min("root").alias("lowest"))

    links, changed = _materialize_and_check(
        orient_edges(edges, "source", "target"), lit(True)
    )
    while changed:
        root_min_neighbours = get_min_neighbours(links).withColumnRenamed(
            "node", "root"
        )
        large_star = join_on(
            links, root_min_neighbours, ["client", "root"], "left"
        ).select(
            "client",
            "node",
            coalesce("lowest", "root").alias("root"),
            col("lowest").isNotNull().alias("moved"),
        )
        is_min_neighbour = col("root") == col("lowest")
        small_star = (
            join_on(large_star, get_min_neighbours(large_star), ["client", "node"])
            .groupBy(
                "client",
                when(is_min_neighbour, col("node"))
                .otherwise(col("root"))
                .alias("node"),
                col("lowest").alias("root"),
            )
            .agg(bool_or(col("moved") | ~is_min_neighbour).alias("moved"))
        )
        links, changed = _materialize_and_check(small_star, col("moved"))
    return links.select("client", "node", "root")


def _path_length_bound(source: Column, length: Column) -> Column:
    """Build a (source, length) struct. Lengths are doubles as they grow exponentially in cycles."""
    return struct(source.cast("string").alias("source"), length.alias("length"))


def _materialize_and_check(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, bool]:
    """Stage an iteration's result and check whether any row meets the ``condition`` to continue."""
    staged = stage(rows)
    return staged, not staged.filter(condition).isEmpty()
