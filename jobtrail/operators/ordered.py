"""Skew-resistant running aggregates over ordered groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails when one session or script
accounts for a third of a table. This module splits each key's ordered rows into blocks instead. Windows run
within each block, and state from the key's other blocks is passed in as one summary row per block.

For example, a running total takes three steps: sum each block, compute the running total of those sums
with a small window, and use the result as the starting offset for each block's own running total.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from jobtrail.functions.times import get_time_bucket
from jobtrail.operators.joins import union_by_name
from jobtrail.sources.scratch import materialize, get_shared_folder

NUMBER_BLOCK_BITS = 13
NUMBER_BLOCK_SIZE = 1 << NUMBER_BLOCK_BITS
TIME_BLOCK_S = 60

_BLOCK_COL = "_block"
_IS_ROW_COL = "_is_row"


def number_block(number: Column | str) -> Column:
    """Return the block index of ``number``, where each block covers 8192 consecutive integers."""
    return shiftright(number, NUMBER_BLOCK_BITS)


def is_block_start(number: Column) -> Column:
    """Return whether ``number`` is the first integer in its `number_block`."""
    return number % NUMBER_BLOCK_SIZE == 0


@dataclass(frozen=True)
class Ordering:
    """Specification for grouping rows by ``keys`` and sorting them by ``order``.

    ``block`` must be non-decreasing in that order. If omitted, blocks are assigned by a global sort.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    @classmethod
    def by_number(
        cls, keys: Sequence[str], number_col: str, *tie_breakers: str
    ) -> "Ordering":
        """Order by a number that occurs only once or twice per key, such as a line number."""
        return cls(keys, [number_col, *tie_breakers], number_block(number_col))

    @classmethod
    def by_instant(
        cls, keys: Sequence[str], time_col: str, *tie_breakers: str
    ) -> "Ordering":
        """Order by a timestamp that occurs only once or twice per key (e.g. after grouping), in one-minute blocks."""
        return cls(
            keys,
            [time_col, *tie_breakers],
            get_time_bucket(col(time_col), TIME_BLOCK_S),
        )

    @classmethod
    def by_time(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, *tie_breakers: str
    ) -> "Ordering":
        """Order by a timestamp that any number of rows may share. The tie-breakers must make the order unique.

        Eagerly counts ``df`` by key and minute. Uses one-minute blocks unless one exceeds both the average shuffle
        partition size and `NUMBER_BLOCK_SIZE`, as can happen after a bulk import or with a stuck clock.
        """
        by_minute = cls.by_instant(keys, time_col, *tie_breakers)
        avg_partition_size = F.sum("count") / int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        block_sizes = df.groupBy(*keys, by_minute.block).count()
        (is_skewed,) = block_sizes.agg(
            F.max("count") > greatest(avg_partition_size, lit(NUMBER_BLOCK_SIZE))
        ).first()
        return cls(keys, by_minute.order) if is_skewed else by_minute

    @property
    def needs_sort(self) -> bool:
        return self.block is None

    @property
    def place(self) -> Column:
        """The sort key within a group, as a single column."""
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the block column. Sort-based blocks are materialized because recomputing may change their boundaries."""
        if not self.needs_sort:
            return df.withColumn(_BLOCK_COL, self.block)
        sorted_df = df.orderBy(*self.keys, *self.order)
        return materialize(
            sorted_df.withColumn(
                _BLOCK_COL, number_block(monotonically_increasing_id())
            )
        )


@dataclass(frozen=True)
class WindowReducer:
    """A reduction over ``value`` that ignores nulls. Without ``aggregate``, it selects the nearest value."""

    value: Column
    aggregate: Callable[[Column], Column] | None = None
    if_none: int | None = None

    def of_block(self, values: Column, sort_key: Column, is_lookback: bool) -> Column:
        """Return an aggregate that summarizes a block for later rows if ``is_lookback``, or else for earlier rows."""
        if self.aggregate:
            return self.aggregate(values)
        select_by = max_by if is_lookback else min_by
        return select_by(values, when(values.isNotNull(), sort_key))

    def so_far(self, values: Column, window: WindowSpec) -> Column:
        """Reduce ``values`` over the rows that precede the current row in the window."""
        reduction = (
            self.aggregate(values) if self.aggregate else last(values, ignorenulls=True)
        )
        reduced = reduction.over(window.rowsBetween(Window.unboundedPreceding, -1))
        return reduced if self.if_none is None else coalesce(reduced, lit(self.if_none))


def total(value: Column) -> WindowReducer:
    """Return a sum reducer that yields 0 for an empty window."""
    return WindowReducer(value, F.sum, if_none=0)


def highest(value: Column) -> WindowReducer:
    """Return a max reducer that yields null for an empty window."""
    return WindowReducer(value, F.max)


def nearest_non_null(value: Column) -> WindowReducer:
    """Return a reducer for the nearest non-null value, usable as a lag, a lead or an as-of join over a union."""
    return WindowReducer(value)


def scan(
    df: DataFrame,
    ordering: Ordering,
    before: Mapping[str, WindowReducer] | None = None,
    after: Mapping[str, WindowReducer] | None = None,
) -> DataFrame:
    """Add a column per reducer, computed over rows with the same key strictly ``before`` or ``after`` each row.

    ``df`` is shuffled once, by key and block. It is read a second time for the block summaries,
    which are aggregated before their shuffle.
    """
    keys = list(ordering.keys)
    order = list(ordering.order)
    reducers = [(name, reducer, True) for name, reducer in (before or {}).items()]
    reducers += [(name, reducer, False) for name, reducer in (after or {}).items()]

    def apply_reducers(
        partition_cols: Sequence[str],
        order_prefix: Sequence[str],
        order_cols: Sequence[str],
    ) -> dict[str, Column]:
        asc_window = Window.partitionBy(*partition_cols).orderBy(
            *order_prefix, *order_cols
        )
        desc_window = Window.partitionBy(*partition_cols).orderBy(
            *order_prefix, *map(desc, order_cols)
        )
        return {
            name: reducer.so_far(col(name), asc_window if is_lookback else desc_window)
            for name, reducer, is_lookback in reducers
        }

    with_blocks = ordering.cut(df).withColumns(
        {name: reducer.value for name, reducer, _ in reducers}
    )
    summaries = with_blocks.groupBy(*keys, _BLOCK_COL).agg(
        *[
            reducer.of_block(col(name), ordering.place, is_lookback).alias(name)
            for name, reducer, is_lookback in reducers
        ]
    )
    # Add one seed row per block with the reductions over the key's preceding or following blocks. The seed
    # sorts first in both directions, so it provides the initial values for the windows within the block.
    seeds = summaries.withColumns(
        {**apply_reducers(keys, [], [_BLOCK_COL]), _IS_ROW_COL: lit(False)}
    )
    return (
        union_by_name(with_blocks.withColumn(_IS_ROW_COL, lit(True)), seeds)
        .withColumns(apply_reducers([*keys, _BLOCK_COL], [_IS_ROW_COL], order))
        .filter(_IS_ROW_COL)
        .drop(_BLOCK_COL, _IS_ROW_COL)
    )


def with_first(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column
) -> DataFrame:
    """Add each key's first ``value`` to all of its rows. Joins by key and block, so keys must be non-null."""
    keys = list(ordering.keys)
    with_blocks = ordering.cut(df)
    first_values = (
        with_blocks.groupBy(*keys, _BLOCK_COL)
        .agg(min_by(value, ordering.place).alias(output_col))
        .withColumn(
            output_col,
            first(output_col).over(Window.partitionBy(*keys).orderBy(_BLOCK_COL)),
        )
    )
    return with_blocks.join(first_values, [*keys, _BLOCK_COL]).drop(_BLOCK_COL)


def with_trailing(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column, count: int
) -> DataFrame:
    """Add an array of ``value`` from up to ``count`` immediately preceding rows with the same key.

    Rows are numbered and split into equal-sized blocks. The last ``count`` rows of each block are
    replicated into the next so that windows can span block boundaries.
    """
    if not 0 < count <= NUMBER_BLOCK_SIZE:
        raise ValueError(f"count must lie from 1 to {NUMBER_BLOCK_SIZE}")
    row_index = col("_place")
    blocks = sequence(number_block(row_index), number_block(row_index + count))
    trailing_window = (
        Window.partitionBy(*ordering.keys, _BLOCK_COL)
        .orderBy(row_index)
        .rowsBetween(-count, -1)
    )
    return (
        scan(df, ordering, before={"_place": total(lit(1))})
        .withColumn(_BLOCK_COL, explode(blocks))
        .withColumn(output_col, collect_list(value).over(trailing_window))
        .filter(col(_BLOCK_COL) == number_block(row_index))
        .drop("_place", _BLOCK_COL)
    )


def with_run_start(
    df: DataFrame, keys: Sequence[str], number_col: str, output_col: str
) -> DataFrame:
    """Add the start of each row's run of consecutive numbers. ``number_col`` must be unique within a key.

    Runs are detected within each block. Only a run that reaches the end of its block is carried over to the next.
    """

    def get_run_start(low: Column, high: Column, window: WindowSpec) -> Column:
        is_run_start = ~lag(high).over(window).eqNullSafe(low - 1)
        return F.max(when(is_run_start, low)).over(window)

    value = col(number_col)
    start = col(output_col)
    block_window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(value)
    key_window = Window.partitionBy(*keys).orderBy(value)
    block_runs = df.withColumn(_BLOCK_COL, number_block(value)).withColumn(
        output_col, get_run_start(value, value, block_window)
    )
    carried_starts = block_runs.filter(is_block_start(value + 1)).select(
        *keys,
        (col(_BLOCK_COL) + 1).alias(_BLOCK_COL),
        get_run_start(start, value, key_window).alias("_earlier_start"),
    )
    return (
        block_runs.join(carried_starts, [*keys, _BLOCK_COL], "left")
        .withColumn(
            output_col,
            coalesce(when(is_block_start(start), col("_earlier_start")), start),
        )
        .drop(_BLOCK_COL, "_earlier_start")
    )


def sort_with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort globally by a unique ``order`` and add row numbers, using a single range shuffle.

    The checkpoint keeps the partitioning stable. Only each partition's first id and row count are collected.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    sorted_df = (
        df.orderBy(*order)
        .withColumns(
            {
                _BLOCK_COL: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    partitions = (
        sorted_df.groupBy(_BLOCK_COL).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition[_BLOCK_COL] for partition in partitions), default=0)
    )
    for partition_id, first_id, size in sorted(partitions):
        offsets[partition_id] = start - first_id
        start += size
    return sorted_df.withColumn(
        output_col, col(output_col) + lit(offsets)[col(_BLOCK_COL)]
    ).drop(_BLOCK_COL)
