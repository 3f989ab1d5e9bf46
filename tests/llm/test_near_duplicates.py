"""Test the similarity join against brute-force pairwise comparison in SQL and Python."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtrail.llm import jobs, near_duplicates, statements
from jobtrail.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    get_required_tree_count,
)
from jobtrail.llm.shingles import (
    build_shingle_sets,
    compute_sketches,
    find_component_edges,
)
from jobtrail.llm.tables import read_table
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words, write_corpus

SIMILAR_WORDS = ["a", "\0", "a" * 8, "a" * 9, "a" * 16 + "b", "a" * 8 + "b" + "a" * 8]


def make_borderline_texts() -> list[str]:
    """Generate texts near the similarity threshold.

    Includes pairs at and just below the threshold, a transitive chain, a large cluster of noisy copies
    and texts that share a common passage.
    """
    rng, texts = random.Random(9), []
    for _ in range(30):
        base = words(rng, 44)
        texts += [base, base[:34], base[11:]]
    chain = words(rng, 200)
    original = words(rng, 80)
    passage = words(rng, 40)
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [
        [word if rng.random() > 0.025 else str(rng.random()) for word in original]
        for _ in range(120)
    ]
    texts += [passage + words(rng, rng.randint(5, 30)) for _ in range(120)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "One two",
        "one\vTWO",
        "one two three",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_near_duplicate_report_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        jobs.near_duplicate_report(spark, sample_dir),
        run_sql(sample_dir, statements.NEAR_DUPLICATE_REPORT),
    )


@pytest.mark.parametrize(
    "tile_weight",
    [near_duplicates.TILE_WEIGHT, 12_000],
    ids=["small nodes", "deep trees"],
)
def test_no_false_positives_or_negatives_near_threshold(spark, tmp_path, tile_weight):
    input_dir = write_corpus(tmp_path, documents=enumerate(make_borderline_texts()))
    groups = find_near_duplicate_groups(
        read_table(spark, input_dir, "documents"), tile_weight=tile_weight
    )
    assert_tables_equal(groups, run_sql(input_dir, statements.NEAR_DUPLICATE_REPORT))


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the size of every tile that the similarity join compares."""
    original_compare = near_duplicates._SimilarityJoin._compared
    tile_sizes = []

    def record_tile_sizes(join, members, texts):
        tile_sizes.extend(size for _, size in members.groupBy("tile").count().collect())
        return original_compare(join, members, texts)

    monkeypatch.setattr(near_duplicates._SimilarityJoin, "_compared", record_tile_sizes)
    return tile_sizes


def test_branching_fan_out_is_bounded_for_documents_just_below_threshold(spark, tiles):
    rng = random.Random(3)
    passage = words(rng, 54)
    documents = make_df(
        spark,
        "documents",
        [(n, " ".join([*passage, str(n), *words(rng, 9)])) for n in range(400)],
    )
    assert (
        find_near_duplicate_groups(documents, tile_weight=20_000)
        .filter("NOT kept")
        .isEmpty()
    )
    assert sum(tiles) < 100 * 400


def test_large_near_duplicate_cluster_uses_bounded_tiles_at_linear_cost(spark, tiles):
    text = " ".join(words(random.Random(1), 50))
    documents = make_df(spark, "documents", [(n, f"{text} {n}") for n in range(3000)])
    assert to_sorted_tuples(
        find_near_duplicate_groups(documents, tile_weight=30_000)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert max(tiles) < 200 and sum(tiles) < 5 * 3000


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_input_columns(
    spark,
):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (4, ""),
        (5, None),
        (None, "a b"),
        (6, "c"),
    ]
    documents = make_df(spark, "documents", rows).select(
        "doc_id", "text", lit("own").alias("kept")
    )
    expected = [(None, "a b"), (2, "a b"), (4, ""), (5, None), (6, "c")]
    assert to_sorted_tuples(drop_near_duplicates(documents)) == [
        (*row, "own") for row in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(SIMILAR_WORDS), min_size=1)))
def test_tile_connected_components_match_brute_force(texts):
    texts = [["a"], *texts]
    reference_sets = [
        {tuple(tokens[start : start + 2]) for start in range(max(1, len(tokens) - 1))}
        for tokens in texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 2 * len(reference_sets[a] & reference_sets[b]) >= len(
            reference_sets[a] | reference_sets[b]
        ):
            merged_ids = component_ids[a], component_ids[b]
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    shingle_sets = build_shingle_sets(list(map(" ".join, texts)), 2)
    assert list(map(len, shingle_sets)) == list(map(len, reference_sets))
    assert sorted(find_component_edges(shingle_sets, Fraction(1, 2))) == sorted(
        (a, b) for b, a in enumerate(component_ids) if a != b
    )


def test_minhash_collision_rate_and_independence_match_recall_assumptions():
    rng, collision_rates = random.Random(2), []
    for _ in range(400):
        base = words(rng, 44)
        signature_a, signature_b = (
            np.frombuffer(tokens, "<u2")
            for _, _, tokens in compute_sketches(
                [" ".join(base), " ".join(base[:34])], 5
            )
        )
        collision_rates.append(np.mean(signature_a == signature_b))
    assert np.mean(collision_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(collision_rates) == pytest.approx(
        (0.75 * 0.25 / len(signature_a)) ** 0.5, rel=0.15
    )


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert (
        get_required_tree_count(0.999, 1.0)
        == 1
        < get_required_tree_count(0.9, 0.75)
        < get_required_tree_count(0.999, 0.75)
        < get_required_tree_count(0.999, 0.6)
    )
    with pytest.raises(ValueError, match="out of reach"):
        get_required_tree_count(0.999, 0.05)
