"""Detect overlapping time intervals without a pairwise self-join.

Thousands of statements may use one table concurrently, so the number of pairs would grow quadratically. Counts and
durations use a sweep line instead: running sums over start and end events. A running minimum cannot be reversed
when an interval ends, so minimums use a segment tree whose nodes are grouping keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    concat,
    flatten,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from jobtrail.functions.times import micros_between
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan, total
from jobtrail.sources.scratch import materialize


def find_overlapping_writers(spans: DataFrame) -> DataFrame:
    """Return overlap statistics for each span that overlaps another writer on the same resource.

    Each span has a ``resource``, an ``id`` unique within that resource, ``is_writer``, a ``start`` and a later,
    exclusive ``end``. The result has the first three columns plus ``n_rivals`` (the number of overlapping writers),
    ``lowest_rival`` (their minimum id) and ``exposed_us`` (how long at least one of them overlapped the span).
    """
    span_stats = materialize(_sweep_spans(spans))
    (max_range_size,) = span_stats.agg(
        F.max(col("end_place") - col("place") - 1)
    ).first()
    levels = sequence(lit(0), lit((max_range_size or 1).bit_length() - 1))

    # When two spans overlap, one starts inside the other, so an ancestor of its position is among the nodes covering
    # the other's range. A span's range excludes its own position, which prevents self-matches.
    def explode_tree_nodes(is_lookup_side: bool) -> Column:
        ancestors = _ancestor_nodes(col("place"), levels, rival_is_later=is_lookup_side)
        range_cover = _range_cover_nodes(
            col("place") + 1,
            col("end_place"),
            levels,
            rival_is_later=not is_lookup_side,
        )
        return inline(concat(ancestors, range_cover))

    node_key = ["resource", "rival_is_later", "level", "number"]
    writer_nodes = span_stats.filter("is_writer").select(
        "resource", "id", explode_tree_nodes(is_lookup_side=True)
    )
    min_writer_by_node = writer_nodes.groupBy(*node_key).agg(F.min("id").alias("rival"))
    overlapping = span_stats.filter(col("n_rivals") > 0)
    min_writer_by_span = (
        lookup_join(
            overlapping.select(
                "resource", "id", explode_tree_nodes(is_lookup_side=False)
            ),
            min_writer_by_node,
            node_key,
            "inner",
        )
        .groupBy("resource", "id")
        .agg(F.min("rival").alias("lowest_rival"))
    )
    return overlapping.drop("place", "end_place").join(
        min_writer_by_span, ["resource", "id"]
    )


def _sweep_spans(spans: DataFrame) -> DataFrame:
    """Compute each span's ``n_rivals``, ``exposed_us`` and ``place``, its position in its resource's start order.

    Positions strictly between ``place`` and ``end_place`` belong to the spans that start while it is active.
    """
    is_start = col("is_start")
    is_writer = col("is_writer")
    n_active = col("n_opened") - col("n_closed")

    def build_event(boundary: str) -> Column:
        return struct(
            col(boundary).alias("at"), lit(boundary == "start").alias("is_start")
        )

    events = materialize(
        spans.select(
            "resource",
            "id",
            is_writer,
            inline(array(build_event("start"), build_event("end"))),
        )
    )
    ordering = Ordering.by_time(events, ["resource"], "at", "is_start", "id")
    running_aggs = {
        "n_started": total(is_start.cast("int")),
        "n_opened": total((is_writer & is_start).cast("int")),
        "n_closed": total((is_writer & ~is_start).cast("int")),
        "previous_at": nearest_non_null(col("at")),
    }

    def get_active_micros(min_writers: int) -> Column:
        return when(
            n_active >= min_writers, micros_between(col("previous_at"), col("at"))
        ).otherwise(0)

    with_durations = scan(
        materialize(scan(events, ordering, before=running_aggs)),
        ordering,
        before={
            "written_us": total(get_active_micros(1)),
            "contested_us": total(get_active_micros(2)),
        },
    )
    # A writer counts itself as active, so it only overlaps another when at least two writers are active.
    cumulative_us = when(
        is_writer, col("contested_us") + get_active_micros(2)
    ).otherwise(col("written_us") + get_active_micros(1))
    n_others_opened = col("n_opened") - is_writer.cast("int")
    return with_durations.groupBy("resource", "id", "is_writer").agg(
        F.sum(when(is_start, -col("n_closed")).otherwise(n_others_opened)).alias(
            "n_rivals"
        ),
        F.sum(when(is_start, -cumulative_us).otherwise(cumulative_us)).alias(
            "exposed_us"
        ),
        F.min("n_started").alias("place"),
        F.max("n_started").alias("end_place"),
    )


def _segment_tree_node(level: Column, index: Column, rival_is_later: bool) -> Column:
    """Build the node that covers the ``2 ** level`` positions where ``position >> level == index``."""
    return struct(
        lit(rival_is_later).alias("rival_is_later"),
        level.alias("level"),
        index.alias("number"),
    )


def _shift_right(position: Column, level: Column) -> Column:
    return call_function("shiftright", position, level)


def _ancestor_nodes(position: Column, levels: Column, rival_is_later: bool) -> Column:
    return transform(
        levels,
        lambda level: _segment_tree_node(
            level, _shift_right(position, level), rival_is_later
        ),
    )


def _range_cover_nodes(
    start: Column, end: Column, levels: Column, rival_is_later: bool
) -> Column:
    """Return the nodes contained in ``[start, end)`` whose parents are not. There are at most two per level."""

    def get_boundary_nodes(level: Column) -> Column:
        low = _shift_right(start - 1, level) + 1
        high = _shift_right(end, level)
        return array(
            when(
                (low < high) & (low % 2 == 1),
                _segment_tree_node(level, low, rival_is_later),
            ),
            when(
                (low < high) & (high % 2 == 1),
                _segment_tree_node(level, high - 1, rival_is_later),
            ),
        )

    return array_compact(flatten(transform(levels, get_boundary_nodes)))
