"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are treated as sparse: each non-zero component is a term with an integer weight. Corpus rows and queries are
hash-partitioned into blocks, and each pair of a row block and a query block (a tile) is handled by one task. The task
builds an inverted index of its rows, accumulates the weighted postings of each query term into a dense score array,
and selects the top k. The per-tile results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from jobtrail.llm.hashing import find_run_starts

# Target number of vector components per row or query block, which bounds task memory.
BLOCK_COMPONENTS = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the int64 range.

    Return null if the vector is null or has a null or non-finite component.
    """
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``weights`` array; other columns are ignored. A query never matches
    the row with its own id, and ties are broken by the smaller id. Rows with a null id or vector are dropped.
    Null and missing components count as zero, so vector lengths may differ. Duplicate ids keep the lexicographically
    smallest vector. Scores are clamped to the int64 range. Empty inputs produce no rows.

    Neither input is broadcast, so the query set can be as large as the corpus.
    """
    (queries, n_query_blocks), (corpus, n_row_blocks) = (
        _deduplicate_and_count_blocks(df, block_components) for df in (queries, corpus)
    )
    n_partitions = min(
        n_query_blocks * n_row_blocks,
        int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        block_columns = {block_col: pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")}
        return (
            df.withColumns(
                block_columns
                | {other_block_col: explode(sequence(lit(0), lit(n_other_blocks - 1)))}
            )
            .select("query_block", "row_block", "vec_id", "weights")
            .repartition(n_partitions, "query_block", "row_block")
            .groupBy("query_block", "row_block")
        )

    tile_results = (
        group_by_tile(queries, "query_block", n_query_blocks, "row_block", n_row_blocks)
        .cogroup(
            group_by_tile(
                corpus, "row_block", n_row_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = tile_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _deduplicate_and_count_blocks(
    vectors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Return the vectors deduplicated by id, and the number of blocks to partition them into."""
    weights = transform(
        "weights", lambda weight: coalesce(weight.cast("bigint"), lit(0))
    )
    valid_vectors = vectors.select(
        col("vec_id").cast("bigint"), weights.alias("weights")
    ).dropna()
    n_components = valid_vectors.agg(F.sum(size("weights") + 1)).first()[0] or 1
    return valid_vectors.groupBy("vec_id").agg(
        F.min("weights").alias("weights")
    ), math.ceil(n_components / block_components)


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero components as sparse COO arrays (row, term, weight), in row-major order."""
    lengths = pc.list_value_length(vectors["weights"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    nonzero_indices = np.flatnonzero(weights)
    rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_indices]
    return (
        rows,
        nonzero_indices - (np.cumsum(lengths) - lengths)[rows],
        weights[nonzero_indices],
    )


def _select_score_dtype(
    query_rows: np.ndarray, query_weights: np.ndarray, corpus_weights: np.ndarray
) -> type:
    """Return the narrowest dtype in which no score can overflow."""
    max_query_l1_norm = np.bincount(
        query_rows, np.abs(query_weights.astype(float))
    ).max(initial=1)
    score_bound = max_query_l1_norm * np.abs(corpus_weights.astype(float)).max(
        initial=1
    )
    return (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**62 else object
    )


def _build_inverted_index(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int
) -> dict[int, tuple]:
    """Map each term to its rows and weights. Frequent terms are stored densely to avoid a slower scatter-add."""
    term_order = np.argsort(terms, kind="stable")
    postings = {}
    for entries in np.split(term_order, find_run_starts(terms[term_order]))[1:]:
        posting_rows = rows[entries]
        posting_weights = weights[entries]
        if 8 * len(entries) > n_rows:
            posting_rows = slice(None)
            posting_weights = np.zeros(n_rows, weights.dtype)
            posting_weights[rows[entries]] = weights[entries]
        postings[int(terms[entries[0]])] = posting_rows, posting_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first, with ties broken by the lower index."""
    cutoff_index = max(0, len(scores) - k)
    cutoff = np.partition(scores, cutoff_index)[cutoff_index]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
    return top_indices[np.lexsort((-top_indices, scores[top_indices]))[::-1]]


def _search_tile(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus = corpus.sort_by("vec_id")
    corpus_ids = corpus["vec_id"].to_numpy()
    query_rows, query_terms, query_weights = _entries(queries)
    corpus_rows, corpus_terms, corpus_weights = _entries(corpus)
    score_dtype = _select_score_dtype(query_rows, query_weights, corpus_weights)
    postings = _build_inverted_index(
        corpus_rows, corpus_terms, corpus_weights.astype(score_dtype), len(corpus)
    )
    offsets = np.searchsorted(query_rows, np.arange(len(queries) + 1))

    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, start, end in zip(
        queries["vec_id"].to_pylist() if len(corpus) else (), offsets, offsets[1:]
    ):
        scores = np.zeros(len(corpus), score_dtype)
        for term, weight in zip(
            query_terms[start:end].tolist(), query_weights[start:end].tolist()
        ):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                scores[posting_rows] += weight * posting_weights
        if score_dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[corpus_ids[top_indices] != query_id][:k]
        results["query_id"] += [query_id] * len(top_indices)
        results["vec_id"] += corpus_ids[top_indices].tolist()
        results["score"] += scores[top_indices].tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )
