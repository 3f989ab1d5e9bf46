"""Group errors into alerts. An error opens an alert that covers the session's errors for the next ten minutes.

Each alert's start depends on the previous alert's start, so starts cannot be computed with a window function.
Sessions with few errors are scanned sequentially. Sessions with too many errors for a single task use
join-based pointer doubling instead. Both strategies produce the same alerts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from jobtrail.functions.times import seconds, get_time_bucket
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan
from jobtrail.sources.scratch import materialize

ALERT_WINDOW_S = 600
# Maximum number of error timestamps per session to collect into a single array (about 0.5 MB).
SEQUENTIAL_SCAN_LIMIT = 65_536


def group_errors_into_alerts(
    errors: DataFrame,
    window_s: int = ALERT_WINDOW_S,
    walk_limit: int = SEQUENTIAL_SCAN_LIMIT,
) -> DataFrame:
    """Return one row per alert with its first line and ``n_errors``. Each error belongs to exactly one alert.

    An alert overlaps at most two time buckets of its own length, so errors are matched to alerts with an equi-join.
    """
    errors = errors.select("session_id", "line_no", "logged_at", "line")
    opened_at = col("opened_at")
    logged_at = col("logged_at")
    first_bucket = get_time_bucket(opened_at, window_s)
    alert_starts = _find_alert_starts(
        errors.select("session_id", logged_at.alias("at")), window_s, walk_limit
    )
    alert_buckets = alert_starts.withColumn(
        "slot", explode(array(first_bucket, first_bucket + 1))
    )
    return (
        lookup_join(
            errors.distinct().withColumn("slot", get_time_bucket(logged_at, window_s)),
            alert_buckets,
            ["session_id", "slot"],
            "inner",
        )
        .filter((logged_at >= opened_at) & (logged_at < opened_at + seconds(window_s)))
        .groupBy("session_id", "opened_at")
        .agg(
            F.min(struct("logged_at", "line_no", "line")).alias("first"),
            count("*").alias("n_errors"),
        )
        .select("session_id", "first.line_no", "opened_at", "first.line", "n_errors")
    )


def _find_alert_starts(
    error_times: DataFrame, window_s: int, walk_limit: int
) -> DataFrame:
    """Return each session's error timestamps (``at``) that start an alert, as ``opened_at``."""
    skewed_sessions = (
        error_times.groupBy("session_id").count().filter(col("count") > walk_limit)
    )
    if skewed_sessions.isEmpty():
        return _find_starts_sequentially(error_times, window_s)
    sequential_starts = _find_starts_sequentially(
        lookup_join(error_times, skewed_sessions, "session_id", "left_anti"), window_s
    )
    return sequential_starts.unionByName(
        _find_starts_by_pointer_doubling(
            lookup_join(error_times, skewed_sessions, "session_id", "left_semi"),
            window_s,
        )
    )


def _find_starts_sequentially(error_times: DataFrame, window_s: int) -> DataFrame:
    def append_if_start(acc: Column, ts: Column) -> Column:
        is_within_window = ts < try_element_at(acc, lit(-1)) + seconds(window_s)
        return when(is_within_window, acc).otherwise(concat(acc, array(ts)))

    alert_starts = aggregate(
        sort_array("times"), array().cast("array<timestamp_ntz>"), append_if_start
    )
    sessions = error_times.groupBy("session_id").agg(collect_set("at").alias("times"))
    return sessions.select("session_id", explode(alert_starts).alias("opened_at"))


def _find_starts_by_pointer_doubling(
    error_times: DataFrame, window_s: int
) -> DataFrame:
    """Find alert starts by pointer doubling, in O(log n) iterations where n is the length of the longest error burst.

    Each timestamp points to the next alert start, assuming it starts an alert itself. An error after a gap of at
    least ``window_s`` seconds is a guaranteed start. Each iteration marks the targets of known starts as starts
    too, then doubles the distance that every pointer covers.
    """
    is_start = col("opens")
    next_start = col("following")
    candidates = _build_start_candidates(error_times.distinct(), window_s)
    while True:
        merged = candidates.groupBy("session_id", "at").agg(
            bool_or(is_start).alias("opens"), F.max(next_start).alias("following")
        )
        pointers = materialize(merged.filter(is_start | next_start.isNotNull()))
        new_starts = pointers.filter(is_start & next_start.isNotNull()).select(
            "session_id", next_start.alias("at"), is_start
        )
        if new_starts.isEmpty():
            return pointers.filter(is_start).select(
                "session_id", col("at").alias("opened_at")
            )
        next_hops = pointers.select(
            "session_id", col("at").alias("following"), next_start.alias("further")
        )
        doubled = lookup_join(pointers, next_hops, ["session_id", "following"])
        candidates = union_by_name(
            doubled.select(
                "session_id", "at", is_start, col("further").alias("following")
            ),
            new_starts,
        )


def _build_start_candidates(error_times: DataFrame, window_s: int) -> DataFrame:
    """Flag guaranteed alert starts (``opens``) and point each timestamp to its candidate next start (``following``).

    The next start is the first error at or after the alert would expire, or null if that is a guaranteed start.
    Error and expiry events are merged into one timeline so that each can look up its previous and next error.
    """
    ts = col("at")
    window_duration = seconds(window_s)
    is_error = col("is_error")
    events = error_times.withColumn("is_error", explode(lit([True, False]))).withColumn(
        "marked_at", when(is_error, ts).otherwise(ts + window_duration)
    )
    nearest_error_ts = nearest_non_null(when(is_error, ts))
    timeline = scan(
        events,
        Ordering.by_instant(["session_id"], "marked_at", "is_error"),
        before={"previous": nearest_error_ts},
        after={"next": nearest_error_ts},
    )
    previous_window_end = col("previous") + window_duration
    return timeline.select(
        "session_id",
        ts,
        (is_error & ~(ts < previous_window_end).eqNullSafe(True)).alias("opens"),
        when(~is_error & (col("next") < previous_window_end), col("next")).alias(
            "following"
        ),
    )
