"""Iterative join-based graph algorithms that traverse a chain of n nodes in O(log n) iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits recomputation after
an executor failure to one iteration.
"""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from jobtrail.operators.joins import lookup_join, tiled_join
from jobtrail.sources.scratch import materialize

_MAX_JOIN_GROWTH_FACTOR = 4


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``. The input must be acyclic.

    Uses pointer jumping: each iteration replaces a node's pointer with its target's, doubling the distance covered.
    """
    pointers = edges.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    max_depth = 1
    while True:
        next_pointers = pointers.select(
            col("node").alias("root"),
            col("root").alias("next_root"),
            col("depth").alias("further"),
        )
        updated_pointers = lookup_join(pointers, next_pointers, "root").select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("further", lit(0))).alias("depth"),
        )
        max_depth *= 2
        pointers = materialize(updated_pointers)
        if pointers.filter(col("depth") == max_depth).isEmpty():
            return pointers


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node, ``least``, given edges between ``a`` and ``b``.

    The minimum node itself gets no row. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Adjacency lists are never collected: a high-degree node only takes
    part in a min aggregation and a skew join.
    """
    edges = undirected_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "least")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("node"), col("node").alias("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("other").alias("least")
    )
    joined = lookup_join(edges.withColumnRenamed("other", "via"), min_neighbours, "via")
    return joined.select("node", coalesce("least", "via").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return lookup_join(edges, min_neighbours, "node", "inner").select(
        new_source.alias("node"), col("least").alias("other")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other ``target`` reachable over directed edges.

    Once all distances up to d are known, any longer shortest path has a prefix of exactly d hops.
    Extending only these prefixes with known paths of up to k hops therefore gives all distances up to d + k.
    """
    not_self_loop = col("source") != col("target")
    new_paths = known_paths = materialize(
        edges.filter(not_self_loop)
        .select("source", "target", lit(1).alias("hops"))
        .distinct()
    )
    max_hops = 1
    while True:
        prefixes = new_paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        suffixes = known_paths.withColumnRenamed("source", "via")
        stride, n_pairs = _choose_stride(prefixes, suffixes)
        if not stride:
            return known_paths
        new_paths = materialize(
            tiled_join(prefixes, suffixes.filter(col("hops") <= stride), "via", n_pairs)
            .filter(not_self_loop)
            .groupBy("source", "target")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["source", "target"], "left_anti")
        )
        known_paths = known_paths.unionByName(new_paths)
        max_hops += stride


def _choose_stride(prefixes: DataFrame, suffixes: DataFrame) -> tuple[int, float]:
    """Return the hops to add in the next iteration (0 if no path can be extended) and its join's output row count.

    On chains, the path length doubles each iteration. In a dense graph, doubling would produce many redundant paths
    per pair, so the stride is capped to keep the join output within a small multiple of the known path count, with
    a minimum stride of one. Only one row per path length is collected to the driver.
    """
    prefix_counts = prefixes.groupBy("via").agg(
        count("*").cast("double").alias("n_arriving")
    )
    counts_by_hops = (
        suffixes.groupBy("via", "hops")
        .count()
        .join(prefix_counts, "via", "left")
        .groupBy("hops")
        .agg(
            F.sum("count").alias("n_known"),
            F.sum(col("count") * col("n_arriving")).alias("n_joined"),
        )
        .collect()
    )
    max_join_size = _MAX_JOIN_GROWTH_FACTOR * sum(row.n_known for row in counts_by_hops)
    join_sizes = list(
        accumulate(row.n_joined for row in sorted(counts_by_hops) if row.n_joined)
    )
    if not join_sizes:
        return 0, 0
    stride = max(1, bisect_right(join_sizes, max_join_size))
    return stride, join_sizes[stride - 1]
