"""Test block-partitioned operators against plain Python applied to whole groups."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from jobtrail.operators.ordered import (
    NUMBER_BLOCK_SIZE,
    Ordering,
    highest,
    nearest_non_null,
    scan,
    sort_with_row_numbers,
    total,
    with_first,
    with_run_start,
    with_trailing,
)
from jobtrail.sources.catalog import from_rows
from tests.compare import to_sorted_tuples

PARTITION_AND_ORDER_KEYS = ["key"], "number"


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple[int, int | None]]]:
    """Generate sorted (number, value) pairs per key, with positive and negative numbers spanning many blocks."""
    rng = random.Random(3)
    numbers = range(-3 * NUMBER_BLOCK_SIZE, 20 * NUMBER_BLOCK_SIZE)
    sizes = {"many": 300, "sparse": 12, "one": 1}
    return {
        key: [
            (number, rng.choice([None, rng.randint(-9, 9)]))
            for number in sorted(rng.sample(numbers, size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, number, value)
        for key, members in groups.items()
        for number, value in members
    ]
    return from_rows(
        spark, records, "key string, number bigint, value bigint"
    ).repartition(3)


@pytest.mark.parametrize(
    "is_sorted", [False, True], ids=["blocks by number", "blocks by sorting"]
)
def test_scan_aggregates_preceding_and_following_rows(
    rows, groups, set_conf, is_sorted
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ordering = (
        Ordering(["key"], ["number"])
        if is_sorted
        else Ordering.by_number(*PARTITION_AND_ORDER_KEYS)
    )
    value = col("value")
    preceding_aggs = {
        "sum": total(value),
        "max": highest(value),
        "lag": nearest_non_null(value),
    }
    result_df = scan(
        rows,
        ordering,
        preceding_aggs,
        after={"rest": total(value), "lead": nearest_non_null(value)},
    )
    expected = []
    for key, members in groups.items():
        for index, (number, current_value) in enumerate(members):
            preceding = [value for _, value in members[:index] if value is not None]
            following = [
                value for _, value in members[index + 1 :] if value is not None
            ]
            aggregates = (
                sum(preceding),
                max(preceding, default=None),
                (preceding or [None])[-1],
                sum(following),
                (following or [None])[0],
            )
            expected.append((key, number, current_value, *aggregates))
    assert to_sorted_tuples(result_df) == sorted(expected)


def test_scan_groups_null_keys_together(spark):
    input_df = from_rows(spark, [(None, 0), (None, 10**6)], "key string, number bigint")
    result_df = scan(
        input_df, Ordering.by_number(*PARTITION_AND_ORDER_KEYS), {"n": total(lit(1))}
    )
    assert to_sorted_tuples(result_df) == [(None, 0, 0), (None, 10**6, 1)]


def test_with_first_adds_first_value_per_key_to_every_row(rows, groups):
    result_df = with_first(
        rows, Ordering.by_number(*PARTITION_AND_ORDER_KEYS), "first", col("number")
    )
    assert result_df.count() == rows.count()
    assert dict(result_df.select("key", "first").distinct().collect()) == {
        key: groups[key][0][0] for key in groups
    }


def test_trailing_window_spans_block_boundaries(spark):
    size = 2 * NUMBER_BLOCK_SIZE + 10
    input_df = spark.range(size).select(
        lit("k").alias("key"), (col("id") * 3).alias("number"), "id"
    )
    result_df = with_trailing(
        input_df, Ordering.by_number(*PARTITION_AND_ORDER_KEYS), "recent", col("id"), 4
    )
    assert to_sorted_tuples(result_df.select("id", "recent")) == [
        (n, list(range(max(n - 4, 0), n))) for n in range(size)
    ]


def group_consecutive_numbers(numbers: list[int]) -> list[list[int]]:
    return [
        [number for _, number in run]
        for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    ]


def test_consecutive_runs_span_blocks_and_break_at_gaps(spark):
    gaps = {
        5,
        3 * NUMBER_BLOCK_SIZE - 1,
        4 * NUMBER_BLOCK_SIZE,
        *range(5 * NUMBER_BLOCK_SIZE, 6 * NUMBER_BLOCK_SIZE),
    }
    numbers = [
        number for number in range(7 * NUMBER_BLOCK_SIZE + 2) if number not in gaps
    ]
    input_df = from_rows(
        spark, [("k", number) for number in numbers], "key string, number bigint"
    )
    result_df = with_run_start(input_df, *PARTITION_AND_ORDER_KEYS, "start")
    assert to_sorted_tuples(result_df) == [
        ("k", number, run[0])
        for run in group_consecutive_numbers(numbers)
        for number in run
    ]


def test_row_numbers_follow_sort_order_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = sort_with_row_numbers(
        spark.range(1000).repartition(5), [desc("id")], "n", start=2
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (999 - n, n + 2) for n in range(1000)
    ]
