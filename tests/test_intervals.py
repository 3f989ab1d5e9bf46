"""Test interval overlaps against a brute-force reference and on input too large for pairwise comparison."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from jobtrail.functions.times import MICROS_PER_SECOND, timestamp_ntz_literal, seconds
from jobtrail.operators.intervals import find_overlapping_writers
from tests.compare import to_sorted_tuples

START_TIME = datetime(2025, 3, 9, 1, 58)
INTERVAL_SCHEMA = "resource string, id bigint, is_writer boolean, start timestamp_ntz, end timestamp_ntz"
RESULT_COLUMNS = ["resource", "id", "n_rivals", "lowest_rival", "exposed_us"]


def test_overlaps_match_pairwise_comparison(spark):
    rng, intervals = random.Random(3), []
    for interval_id in rng.sample(range(-200, 200), 400):
        start = rng.randrange(900)
        active_seconds = range(
            start, start + rng.choice([1, 2, 3, 5, 9] * 5 + [40, 40, 300])
        )
        intervals.append(
            (rng.choice("aab"), interval_id, rng.random() < 0.4, active_seconds)
        )

    expected = []
    for resource, interval_id, _, active_seconds in intervals:
        overlaps = {
            other_id: overlap
            for other_resource, other_id, is_writer, other_seconds in intervals
            if is_writer
            and other_resource == resource
            and other_id != interval_id
            and (overlap := {*active_seconds} & {*other_seconds})
        }
        if overlaps:
            overlap_us = len(set().union(*overlaps.values())) * MICROS_PER_SECOND
            expected.append(
                (resource, interval_id, len(overlaps), min(overlaps), overlap_us)
            )

    rows = [
        (
            *interval[:3],
            *(
                START_TIME + timedelta(seconds=s)
                for s in (interval[3].start, interval[3].stop)
            ),
        )
        for interval in intervals
    ]
    assert to_sorted_tuples(
        find_overlapping_writers(spark.createDataFrame(rows, INTERVAL_SCHEMA)).select(
            RESULT_COLUMNS
        )
    ) == sorted(expected)


def test_overlaps_scale_to_thirty_thousand_concurrent_writers(spark):
    interval_columns = {
        "resource": lit("a"),
        "is_writer": lit(True),
        "start": timestamp_ntz_literal(START_TIME),
    }
    writers_df = spark.range(30_000).withColumns(
        interval_columns | {"end": timestamp_ntz_literal(START_TIME) + seconds(1)}
    )
    assert to_sorted_tuples(
        find_overlapping_writers(writers_df).groupBy(RESULT_COLUMNS[2:]).count()
    ) == [
        (29_999, 0, MICROS_PER_SECOND, 29_999),
        (29_999, 1, MICROS_PER_SECOND, 1),
    ]
