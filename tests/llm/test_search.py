"""Test top-k search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from jobtrail.llm import jobs, statements
from jobtrail.llm.search import search_top_k
from tests.compare import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)
from tests.llm.corpus import write_corpus

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


def test_nearest_vectors_matches_reference_sql(spark, sample_dir, tmp_path):
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, math.inf], [-math.inf]]
    valid_vectors = [
        [],
        [0.0],
        [-0.0001, 0.5],
        [1e6, -3.0, 2.0],
        [0.5, 0.5],
        [0.5, 0.5],
    ]
    edge_case_rows = [
        (100 * n - 300 + offset, vector)
        for n, vector in enumerate(valid_vectors + invalid_vectors)
        for offset in (0, 1)
    ]
    for folder in (sample_dir, write_corpus(tmp_path, embeddings=edge_case_rows)):
        assert_tables_equal(
            jobs.nearest_vectors(spark, folder),
            run_sql(folder, statements.NEAREST_VECTORS),
        )


@pytest.mark.parametrize("density", [0.04, 0.9], ids=["sparse", "dense"])
def test_top_k_is_exact_with_multiple_blocks_and_ties(spark, density):
    rng = random.Random(4)
    vectors = [
        (n, [rng.randint(-2, 2) * (rng.random() < density) for _ in range(40)])
        for n in range(200)
    ]
    expected = []
    for query_id, query in vectors[::3]:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:4], start=1)
        ]
    vectors_df = spark.createDataFrame(vectors * 2, VECTOR_SCHEMA).withColumns(
        {"score": lit("own"), "row_block": lit("own")}
    )
    result = search_top_k(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=4, block_components=3000
    )
    assert to_sorted_tuples(result) == expected
    assert "Join" not in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)


def test_scores_saturate_on_int64_overflow_and_null_ids_are_excluded(spark):
    vectors_df = spark.createDataFrame(
        [(0, [2**62, 1]), (1, [4, 0]), (2, [-4, 0]), (3, [1, 1]), (None, [9])],
        VECTOR_SCHEMA,
    )
    result = search_top_k(vectors_df.filter("vec_id = 0"), vectors_df)
    assert to_sorted_tuples(result) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 2**62 + 1),
        (0, 3, 2, -(2**63)),
    ]
