"""Test bitmap-encoded integer sets against plain Python sets."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtrail.operators import joins, number_sets
from jobtrail.sources.catalog import from_rows
from tests.compare import to_sorted_tuples

PARTITION_AND_ORDER_KEYS = ["key"], "number"
NUMBERS = sorted(
    {*random.Random(5).sample(range(400), 250), *range(640, 704), 767, 2**40}
)


@pytest.fixture
def packed(spark):
    input_df = from_rows(
        spark, [("k", number) for number in NUMBERS * 2], "key string, number bigint"
    )
    return number_sets.pack_bitmaps(
        input_df, *PARTITION_AND_ORDER_KEYS, even=col("number") % 2 == 0
    )


@pytest.fixture
def candidates(spark):
    return spark.range(-3, 800).select(lit("k").alias("key"), col("id").alias("number"))


def test_duplicates_affect_row_count_but_not_cardinality(packed):
    counts = packed.agg(
        number_sets.cardinality(), number_sets.cardinality("even"), F.sum("n_rows")
    ).first()
    assert counts == (
        len(NUMBERS),
        sum(number % 2 == 0 for number in NUMBERS),
        2 * len(NUMBERS),
    )


def test_min_and_max_member_per_bitmap_word(packed):
    words = {
        word: list(numbers)
        for word, numbers in groupby(NUMBERS, lambda number: number // 64)
    }
    bounds_df = packed.groupBy("word").agg(
        number_sets.min_member(), number_sets.max_member()
    )
    assert to_sorted_tuples(bounds_df) == [
        (word, numbers[0], numbers[-1]) for word, numbers in words.items()
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_filter_members_removes_duplicates(
    packed, candidates, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    members_df = number_sets.filter_members(
        candidates.union(candidates), packed, *PARTITION_AND_ORDER_KEYS
    )
    assert to_sorted_tuples(members_df) == [("k", number) for number in NUMBERS[:-1]]


def test_filter_non_members_includes_numbers_in_missing_bitmap_words(
    packed, candidates
):
    non_members_df = number_sets.filter_non_members(
        candidates, packed, *PARTITION_AND_ORDER_KEYS
    )
    assert to_sorted_tuples(non_members_df) == [
        ("k", number) for number in range(-3, 800) if number not in NUMBERS
    ]


def test_unpacked_ranges_cover_exactly_the_input_numbers(packed):
    ranges = to_sorted_tuples(number_sets.unpack_ranges(packed).select("low", "high"))
    assert [
        number for low, high in ranges for number in range(low, high + 1)
    ] == NUMBERS


def test_deduplication_preserves_nulls_and_column_order(spark):
    rows = [(None, "a", -1), ("x", "a", 63), ("x", "a", 64), ("y", None, 64)]
    duplicated_df = from_rows(spark, rows * 3, "text string, key string, number bigint")
    assert to_sorted_tuples(
        number_sets.deduplicate_by_word(duplicated_df, *PARTITION_AND_ORDER_KEYS)
    ) == [(*row, row[2] // 64) for row in rows]
