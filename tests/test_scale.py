"""Query plan properties that matter for large, skewed tables where one key holds a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    localtimestamp,
    shiftright,
    spark_partition_id,
    when,
)

from jobtrail.operators import joins
from jobtrail.operators.joins import lookup_join, salted_lookup_join, tiled_join
from jobtrail.operators.log_records import assemble_log_records
from jobtrail.operators.number_sets import deduplicate_by_word
from jobtrail.operators.ordered import (
    Ordering,
    scan,
    total,
    with_first,
    with_run_start,
    with_trailing,
)
from jobtrail.plans.monitoring import jobs as monitoring
from jobtrail.plans.startup import jobs as startup
from jobtrail.plans.statements import jobs as statements
from tests.compare import get_physical_plan, to_sorted_tuples

N_ROWS = 600_000


@pytest.fixture
def skewed(spark, set_conf) -> DataFrame:
    """Return a DataFrame with a third of its rows on key 1, and disable auto-broadcast and partition coalescing."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key = when(col("id") % 3 == 0, 1).otherwise(2 + shiftright("id", 6))
    return spark.range(0, N_ROWS, 1, 16).select(
        key.alias("key"), col("id").alias("number")
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the final stage's largest partition, forcing evaluation of every column."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    row_counts = [row_count for _, row_count, _ in partition_stats]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, ordering: scan(df, ordering, {"n": total(lit(1))}),
        lambda df, ordering: with_first(df, ordering, "first", col("number")),
        lambda df, ordering: with_trailing(df, ordering, "recent", col("number"), 2),
        lambda df, ordering: with_run_start(df, ordering.keys, "number", "start"),
    ],
    ids=["scan", "with_first", "with_trailing", "with_run_start"],
)
def test_ordered_operators_distribute_hot_key(skewed, operator):
    assert (
        get_max_partition_fraction(
            operator(skewed, Ordering.by_number(["key"], "number"))
        )
        < 0.1
    )


def test_scan_distributes_identical_timestamps_and_preserves_order(skewed):
    same_timestamp_df = skewed.withColumn("at", lit("1970-01-01").cast("timestamp_ntz"))
    counts_df = scan(
        same_timestamp_df,
        Ordering.by_time(same_timestamp_df, ["key"], "at", "number"),
        {"n": total(lit(1))},
    )
    assert get_max_partition_fraction(counts_df) < 0.1
    assert counts_df.filter("key = 1 AND number = 3 * n").count() == N_ROWS / 3


def test_duplicates_are_removed_before_shuffle(skewed):
    duplicates_df = skewed.withColumn(
        "number", when(col("key") == 1, 0).otherwise(col("number"))
    )
    deduplicated_df = deduplicate_by_word(duplicates_df, ["key"], "number")
    assert deduplicated_df.count() == N_ROWS * 2 / 3 + 1
    assert get_max_partition_fraction(deduplicated_df) < 0.1
    assert "partial_collect_set" in get_physical_plan(deduplicated_df)


def test_log_record_assembly_distributes_hot_session(skewed):
    lines_df = skewed.toDF("session_id", "line_no").withColumns(
        {"logged_at": localtimestamp(), "line": lit("text")}
    )
    assert get_max_partition_fraction(assemble_log_records(lines_df)) < 0.1


def test_lookup_join_on_aggregate_splits_skewed_partition_unlike_plain_join(
    skewed, set_conf
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    set_conf({f"spark.sql.adaptive.{name}": "10k" for name in size_settings})
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_fraction(skewed.join(counts_df, "key", "left")) > 0.3
    assert get_max_partition_fraction(lookup_join(skewed, counts_df, "key")) < 0.1


def test_salted_lookup_join_distributes_hot_key_below_skew_threshold(skewed):
    joined_df = salted_lookup_join(
        skewed,
        skewed.groupBy("key").count().filter("key != 5"),
        "key",
        spread_by="number",
    )
    assert get_max_partition_fraction(joined_df) < 0.1
    assert joined_df.count() == N_ROWS
    assert joined_df.filter("count IS NULL").select("key").distinct().collect() == [
        (5,)
    ]


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 20)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 3000)
    join_key = (
        when(col("id") < 300, 0).when(col("id") < 390, col("id") % 40).alias("via")
    )
    left_df, right_df = (
        spark.range(size).select(join_key, col("id").alias(name))
        for name, size in [("a", 400), ("b", 330)]
    )
    expected_df = left_df.join(right_df, "via")
    tiled_df = tiled_join(left_df, right_df, "via", expected_df.count())
    assert to_sorted_tuples(tiled_df) == to_sorted_tuples(expected_df)
    assert get_max_partition_fraction(tiled_df) < 0.1


def get_scan_details(df: DataFrame, field_name: str) -> list[str]:
    return re.findall(rf"^{field_name}: (.*)", get_physical_plan(df), re.MULTILINE)


def test_gateway_error_rates_prunes_payload_column(spark, sample_dir):
    read_schemas = get_scan_details(
        monitoring.gateway_error_rates(spark, sample_dir), "ReadSchema"
    )
    assert len(read_schemas) == 5 and not any(
        "payload" in schema for schema in read_schemas
    )


def test_filters_are_pushed_down_to_file_scans(spark, sample_dir):
    startup_filters = get_scan_details(
        startup.startup_outcomes(spark, sample_dir), "PushedFilters"
    )
    assert startup_filters and all(
        "EqualTo(phase,wait)" in filters for filters in startup_filters
    )
    failure_rate_filters = get_scan_details(
        statements.script_failure_rates(spark, sample_dir), "PushedFilters"
    )
    assert any(
        "StringContains(payload,available)" in filters
        for filters in failure_rate_filters
    )


def test_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(statements.printed_tables_parse(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )
