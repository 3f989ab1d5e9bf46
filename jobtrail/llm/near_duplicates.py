"""Find groups of near-duplicate documents with a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node selects
MinHash functions based on its path and routes each document to child nodes keyed by the resulting MinHash tokens.
Similar documents tend to land in the same node, and independent trees recover the pairs that get separated.

1. Deduplicate identical shingle sets, keeping the smallest document id, and expand the first level of every tree.
2. Pool nodes that share their smallest document id, since they mostly contain the same documents. A pool that fits
   in one task gets an all-pairs comparison, which resolves its nodes. A larger pool is compared in overlapping
   blocks, which merges large clusters of near-duplicates at linear cost.
3. Keep splitting nodes that contain multiple groups until few documents remain outside the largest group. Only
   those are compared exhaustively, tile by tile, which avoids all-pairs comparison within a large group. A node
   stops early if its documents are so similar that splitting would add work.

Trees store only ids. Texts are shuffled only to the tasks that compare them, which emit spanning trees, not all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from jobtrail.llm.shingles import (
    N_MINHASHES,
    TOKEN_BYTES,
    build_shingle_sets,
    compute_sketches,
    find_component_edges,
)
from jobtrail.llm.texts import (
    with_computed_columns,
    iter_arrow_rows,
    chunk_by_size,
    whole_text,
)
from jobtrail.operators.graphs import connected_components
from jobtrail.operators.joins import lookup_join, size_aware_lookup_join, union_by_name
from jobtrail.sources.scratch import materialize

# Number of MinHash tokens in a child node's key.
TOKENS_PER_STEP = 3
# Nodes at this depth are compared in tiles regardless of size.
MAX_DEPTH = 8
# Total document weight per comparison tile. A document's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT, _OWN_WEIGHT = 1 << 19, 256
_MAX_TREES = 10_000
_N_PROBES = 8


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.999,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Texts are split on ASCII whitespace and only A-Z are lowercased. Two full texts match if the Jaccard similarity
    of their shingle sets is at least ``threshold``, and each component is identified by its smallest id. Every match
    is verified on the full sets. A pair at the threshold is found with probability ``recall`` even at the maximum
    depth; at shallower depths or higher similarities, false negatives are orders of magnitude rarer.

    Null or blank texts never match. Neither do rows with a null id, which are kept with a null component. Rows that
    share an id are treated as one document and compared using their minimum text. Other columns are ignored.
    """
    n_trees = get_required_tree_count(recall, threshold)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketch_schema = "n_shingles bigint, digest binary, tokens binary"
    sketches = materialize(
        with_computed_columns(
            texts,
            "text",
            sketch_schema,
            lambda chunk: compute_sketches(chunk, shingle_words),
        ).drop("text")
    )
    distinct_sets = materialize(
        sketches.dropna()
        .groupBy("digest", "tokens", (col("n_shingles") + _OWN_WEIGHT).alias("weight"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
    )
    similarity_join = _SimilarityJoin(
        distinct_sets,
        Fraction(threshold).limit_denominator(10_000),
        shingle_words,
        tile_weight,
    )

    canonical_ids = distinct_sets.filter(col("doc_id") < col("last_id")).select(
        "digest", col("doc_id").alias("original")
    )
    assignments = lookup_join(sketches.drop("tokens"), canonical_ids, "digest").select(
        "doc_id",
        "n_shingles",
        when(col("doc_id").isNotNull(), coalesce("original", "doc_id")).alias("group"),
    )
    for merges in similarity_join.merges(texts, n_trees):
        assignments = _apply_group_merges(assignments, merges)
    is_canonical = col("doc_id").eqNullSafe(col("group"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        col("group").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, one row per id, with their original columns."""
    duplicates = materialize(
        find_near_duplicate_groups(documents, **options)
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1))
    )
    unique_documents = size_aware_lookup_join(
        documents, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        size_aware_lookup_join(
            documents, repeated_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
    )


def get_required_tree_count(recall: float, threshold: float) -> int:
    """Return the minimum tree count for a pair at ``threshold`` to collide at `MAX_DEPTH` with probability ``recall``.

    All trees sample the same `N_MINHASHES` tokens, so the probability is averaged over the number of matching tokens.
    """
    match_counts = np.arange(N_MINHASHES + 1)
    binomial_coeffs = np.array(
        [math.comb(N_MINHASHES, count) for count in match_counts], float
    )
    match_count_probs = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (N_MINHASHES - match_counts)
    )
    collision_prob = (match_counts / N_MINHASHES) ** TOKENS_PER_STEP
    survival_prob = 1.0
    for _ in range(MAX_DEPTH - 1):
        survival_prob = 1 - (1 - collision_prob * survival_prob) ** _compute_fan_out(
            threshold
        )
    for n_trees in range(1, _MAX_TREES):
        if (
            match_count_probs @ (1 - collision_prob * survival_prob) ** n_trees
            <= 1 - recall
        ):
            return n_trees
    raise ValueError(
        f"a recall of {recall} is out of reach at a threshold of {threshold}"
    )


def _compute_fan_out(threshold: float) -> int:
    """Return the number of child nodes per document, chosen so that a pair at the threshold usually shares one.

    Few documents get past the first level, so extra children cost far less than extra trees over all documents.
    """
    return math.ceil(1.6 / threshold**TOKENS_PER_STEP)


def _get_minhash_token(tokens: Column, index: Column) -> Column:
    return substring(tokens, index * TOKEN_BYTES + 1, TOKEN_BYTES)


def _expand_to_children(members: DataFrame, n_children: int) -> DataFrame:
    """Explode rows with ``node`` and ``tokens`` columns into one row per child node."""
    path = col("path")
    token_indices = [
        pmod(xxhash64(path, lit(seed)), lit(N_MINHASHES)).cast("int")
        for seed in range(TOKENS_PER_STEP)
    ]
    sampled_tokens = [
        _get_minhash_token(col("tokens"), index) for index in token_indices
    ]
    return (
        members.withColumn("branch", explode(lit(list(range(n_children)))))
        .withColumn("path", xxhash64("node", "branch"))
        .withColumn("node", xxhash64(path, *sampled_tokens))
        .drop("branch", "path", "tokens")
    )


def _apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``group`` with its merge target ``into``, if it has one."""
    return (
        lookup_join(df, merges, "group")
        .withColumn("group", coalesce("into", "group"))
        .drop("into")
    )


def _assign_hash_block(n_blocks: Column, *salt: Column) -> Column:
    return pmod(xxhash64("doc_id", *salt), n_blocks)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join on ``sets``: one ``doc_id``, ``weight`` and MinHash ``tokens`` per distinct shingle set."""

    sets: DataFrame
    threshold: Fraction
    shingle_words: int
    tile_weight: int

    def merges(self, texts: DataFrame, n_trees: int) -> Iterator[DataFrame]:
        """Yield ``group`` -> ``into`` mappings that, applied in order, map each canonical document to its component."""
        roots = _expand_to_children(
            self.sets.select("doc_id", "weight", "tokens", lit(0).alias("node")),
            n_trees,
        )
        candidate_nodes = (
            roots.groupBy("node")
            .agg(F.min("doc_id").alias("pool"), F.max("doc_id").alias("last_id"))
            .filter(col("pool") < col("last_id"))
        )
        members = materialize(
            lookup_join(roots, candidate_nodes.drop("last_id"), "node", "inner")
        )
        pool_members = members.select("pool", "doc_id", "weight").distinct()
        block_counts = pool_members.groupBy("pool").agg(
            ceil(F.sum("weight") / self.tile_weight).alias("n_blocks")
        )
        pool_members = materialize(
            lookup_join(pool_members, block_counts, "pool", "inner")
        )
        candidate_texts = size_aware_lookup_join(
            texts, pool_members.select("doc_id"), "doc_id", "left_semi"
        )
        texts = materialize(
            candidate_texts.groupBy("doc_id").agg(F.min(whole_text()).alias("text"))
        )

        merges = self._compared(self._overlapping_blocks(pool_members), texts)
        yield merges
        oversized_pools = pool_members.filter(col("n_blocks") > 1).select("pool")
        if not oversized_pools.isEmpty():
            unresolved_members = lookup_join(
                members, oversized_pools.distinct(), "pool", "left_semi"
            ).drop("pool")
            leaves = union_by_name(
                *self._leaves(
                    _apply_group_merges(
                        unresolved_members.withColumn("group", col("doc_id")), merges
                    )
                )
            )
            yield self._compared(self._tiles(leaves), texts)

    @staticmethod
    def _overlapping_blocks(pool_members: DataFrame) -> DataFrame:
        """Hash each document to one block of its pool, and about a quarter of them to a second block as well."""
        pool, n_blocks = col("pool"), col("n_blocks")
        primary_block = _assign_hash_block(n_blocks, pool)
        secondary_block = when(
            _assign_hash_block(lit(4)) == 0,
            _assign_hash_block(n_blocks, pool, primary_block),
        ).otherwise(primary_block)
        blocks = pool_members.withColumn(
            "block", explode(array_distinct(array(primary_block, secondary_block)))
        )
        return blocks.select(
            xxhash64(pool, "block").alias("tile"),
            "doc_id",
            col("doc_id").alias("group"),
        )

    def _leaves(self, members: DataFrame) -> Iterator[DataFrame]:
        """Split nodes until the documents outside their ``largest`` group fit in a tile, dropping single-group nodes.

        Leaves that are expected to overlap and share their smallest document id get the same ``pool``.
        """
        largest_group = col("largest")
        outside_weight = col("outside")
        for depth in range(1, MAX_DEPTH + 1):
            node_stats = (
                members.groupBy("node", "group")
                .agg(F.sum("weight").alias("weight"), F.min("doc_id").alias("first_id"))
                .groupBy("node")
                .agg(
                    F.max(struct("weight", "group", "first_id")).alias("largest"),
                    F.sum("weight").alias("total"),
                )
                .select(
                    "node",
                    largest_group,
                    (col("total") - largest_group.weight).alias("outside"),
                )
            )
            members = materialize(
                lookup_join(
                    members, node_stats.filter(outside_weight > 0), "node", "inner"
                )
            )
            is_leaf = (outside_weight <= self.tile_weight) | lit(depth == MAX_DEPTH)
            pool = when(
                largest_group.weight > outside_weight, largest_group.first_id
            ).otherwise(col("node"))
            yield members.filter(is_leaf).withColumn("pool", pool)
            if members.filter(~is_leaf).isEmpty():
                return
            non_leaf_members = members.filter(~is_leaf).join(
                self.sets.select("doc_id", "tokens"), "doc_id"
            )
            dense_nodes = materialize(self._dense_nodes(non_leaf_members))
            yield lookup_join(members, dense_nodes, "node", "inner")
            sparse_members = lookup_join(
                non_leaf_members, dense_nodes, "node", "left_anti"
            ).drop("largest", "outside")
            members = _expand_to_children(
                sparse_members, _compute_fan_out(self.threshold)
            )

    def _dense_nodes(self, members: DataFrame) -> DataFrame:
        """Return nodes whose members are so similar that splitting would increase the number of candidate pairs.

        This is estimated from a few sampled pairs. It only affects the search strategy, as leaves are compared in full.
        """
        token_indices = sequence(lit(0), lit(N_MINHASHES - 1))

        def estimate_collision_prob(seed: int) -> Column:
            outside_sample_key = when(
                col("group") != col("largest.group"), xxhash64("doc_id", lit(seed))
            )
            left_tokens = min_by("tokens", outside_sample_key)
            right_tokens = min_by("tokens", xxhash64(lit(seed), "doc_id"))
            matching_indices = F.filter(
                token_indices,
                lambda index: _get_minhash_token(left_tokens, index)
                == _get_minhash_token(right_tokens, index),
            )
            return (size(matching_indices) / N_MINHASHES) ** TOKENS_PER_STEP

        growth_factor = (
            sum(map(estimate_collision_prob, range(_N_PROBES)))
            / _N_PROBES
            * _compute_fan_out(self.threshold)
        )
        node_stats = members.groupBy("node").agg(
            F.min("doc_id").alias("pool"), growth_factor.alias("growth")
        )
        return node_stats.filter(col("growth") >= 1).drop("growth")

    def _tiles(self, leaves: DataFrame) -> DataFrame:
        """Pair half-tile blocks so that each document outside a leaf's largest group is compared with all others."""
        in_largest_group = (col("group") == col("largest.group")).alias("is_inside")
        pool_members = leaves.select(
            "pool", "doc_id", "group", "weight", in_largest_group
        ).distinct()
        is_inside, block, n_outer, n_inner = map(
            col, ("is_inside", "block", "n_outer", "n_inner")
        )
        block_counts = pool_members.groupBy("pool").agg(
            ceil(2 * F.sum(when(~is_inside, col("weight"))) / self.tile_weight).alias(
                "n_outer"
            ),
            ceil(2 * F.sum(when(is_inside, col("weight"))) / self.tile_weight).alias(
                "n_inner"
            ),
        )
        n_paired_blocks = when(is_inside, n_outer).otherwise(n_outer + n_inner)
        tile_id = xxhash64("pool", least(block, "partner"), greatest(block, "partner"))
        return (
            lookup_join(pool_members, block_counts, "pool", "inner")
            .withColumn(
                "block",
                when(is_inside, n_outer + _assign_hash_block(n_inner)).otherwise(
                    _assign_hash_block(n_outer)
                ),
            )
            .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
            .filter(block != col("partner"))
            .select(tile_id.alias("tile"), "doc_id", "group")
        )

    def _compared(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare the documents within each ``tile`` and return the group merges implied by the matches."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        def shingle_rows(
            rows: Iterator[tuple],
        ) -> Iterator[tuple[int, int, np.ndarray]]:
            for chunk in chunk_by_size(rows, lambda row: len(row[2])):
                tile_ids, groups, chunk_texts = zip(*chunk)
                yield from zip(
                    tile_ids, groups, build_shingle_sets(chunk_texts, shingle_words)
                )

        def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
            non_empty_rows = (
                row for row in shingle_rows(iter_arrow_rows(batches)) if len(row[2])
            )
            for _, tile_rows in groupby(non_empty_rows, itemgetter(0)):
                _, groups, shingle_sets = zip(*tile_rows)
                yield from {
                    (groups[src], groups[dst])
                    for src, dst in find_component_edges(shingle_sets, threshold)
                }

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(zip(*chunk)), ["a", "b"])
                for chunk in chunk_by_size(iter_edges(batches))
            )

        edges = (
            size_aware_lookup_join(texts, materialize(tiles), "doc_id", "inner")
            .select("tile", "group", "text")
            .repartition("tile")
            .sortWithinPartitions("tile", "group")
            .mapInArrow(compare_partition, "a bigint, b bigint")
        )
        return connected_components(edges).withColumnsRenamed(
            {"node": "group", "least": "into"}
        )
