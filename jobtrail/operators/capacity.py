"""Session capacity metrics: state history, peak load, resource usage and idle time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.settings import get_effective_queue, gibibytes, setting
from jobtrail.functions.text import null_to_empty
from jobtrail.functions.times import MICROS_PER_HOUR, micros_between
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.number_sets import deduplicate_by_word
from jobtrail.operators.ordered import Ordering, highest, nearest_non_null, scan, total
from jobtrail.operators.sessions import account
from jobtrail.operators.statements import with_last_poll
from jobtrail.sources.scratch import materialize


def _filter_known_lifetimes(sessions: DataFrame) -> DataFrame:
    """Keep sessions whose lifetime, the half-open interval [``created_at``, ``seen_at``), is non-empty."""
    return sessions.filter(col("created_at") < col("seen_at"))


def state_history(session_polls: DataFrame) -> DataFrame:
    """Return one row per period of consecutive polls with the same session state. HTTP 404 maps to 'gone'.

    ``n_polls`` is the number of polls remaining at the period's start minus the number remaining at the next start.
    """
    ordering = Ordering.by_number(["session_id"], "seq")
    state = when(col("http_status") == states.HTTP_NOT_FOUND, "gone").otherwise(
        lower("state")
    )
    poll_states = session_polls.select(
        "session_id", "seq", "ts", state.alias("state")
    ).filter(col("state") != "")
    deduplicated = deduplicate_by_word(poll_states, ["session_id"], "seq").drop("word")
    with_previous = scan(
        deduplicated,
        ordering,
        before={"previous": nearest_non_null(col("state"))},
        after={"n_left": total(lit(1))},
    )
    state_changes = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("previous"))).drop("previous")
    )
    periods = scan(
        state_changes,
        ordering,
        before={"n_earlier": total(lit(1))},
        after={
            "valid_to": nearest_non_null(col("ts")),
            "n_left_next": nearest_non_null(col("n_left")),
        },
    )
    return periods.select(
        "session_id",
        (col("n_earlier") + 1).alias("period_no"),
        "state",
        col("ts").alias("valid_from"),
        "valid_to",
        (col("n_left") - coalesce("n_left_next", lit(-1))).alias("n_polls"),
    )


def compute_queue_peak_load(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions and cores per queue and day.

    Sessions are split at midnight so that the sweep line can process each day independently.
    """
    instances, executor_cores = (
        greatest(setting(name), lit(0))
        for name in ("executor_instances", "executor_cores")
    )
    cores = instances.cast("bigint") * executor_cores
    session_resources = join_config_values(
        _filter_known_lifetimes(sessions),
        configs,
        "inner",
        queue=get_effective_queue(),
        cores=cores,
    )
    last_day = col("seen_at").cast("date")
    day_start = col("utc_day").cast("timestamp_ntz")
    start_event = struct(
        greatest("created_at", day_start).alias("at"), lit(1).alias("step")
    )
    end_event = struct(col("seen_at").alias("at"), lit(-1).alias("step"))
    delta = col("step")
    load_changes = (
        session_resources.withColumn(
            "utc_day", explode(sequence(col("created_at").cast("date"), last_day))
        )
        .filter(day_start < col("seen_at"))
        .select("queue", "utc_day", "cores", inline(array(start_event, end_event)))
        .filter(col("at").cast("date") == col("utc_day"))
        .groupBy("queue", "utc_day", "at")
        .agg(
            count_if(delta > 0).alias("opened"),
            F.sum(delta).alias("sessions"),
            F.sum(delta * col("cores")).alias("cores"),
        )
    )
    running_totals = scan(
        load_changes,
        Ordering.by_instant(["queue", "utc_day"], "at"),
        before={
            "sessions_before": total(col("sessions")),
            "cores_before": total(col("cores")),
        },
    )
    n_concurrent = col("sessions_before") + col("sessions")
    return running_totals.groupBy("queue", "utc_day").agg(
        F.sum("opened").alias("n_sessions"),
        F.max(n_concurrent).alias("peak_sessions"),
        F.max(col("cores_before") + col("cores")).alias("peak_cores"),
        min_by("at", struct(-n_concurrent, "at")).alias("peak_at"),
    )


def compute_resource_usage(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """Roll up requested core-hours and GiB-hours by queue and account, by queue, and overall.

    Sessions with an unparseable memory size contribute only core-hours and are counted in ``n_unsized``.
    """
    instances = setting("executor_instances").cast("bigint")
    hours = micros_between(col("created_at"), col("seen_at")) / MICROS_PER_HOUR
    session_resources = join_config_values(
        _filter_known_lifetimes(sessions).select(
            "config_id", null_to_empty(account()).alias("account"), hours.alias("hours")
        ),
        configs,
        "inner",
        queue=get_effective_queue(),
        cores=instances * setting("executor_cores"),
        gib=instances * gibibytes(setting("executor_memory"))
        + gibibytes(setting("driver_memory")),
    )
    grain = (
        when(grouping("queue") == 1, "total")
        .when(grouping("account") == 1, "queue")
        .otherwise("account")
    )
    usage = session_resources.rollup("queue", "account").agg(
        grain.alias("grain"),
        count("*").alias("n_sessions"),
        count_if(col("gib").isNull()).alias("n_unsized"),
        F.sum(col("hours") * col("cores")).alias("core_hours"),
        F.sum(col("hours") * coalesce("gib", lit(0))).alias("gib_hours"),
    )
    return usage.fillna("", ["queue", "account"]).select(
        "grain",
        "queue",
        "account",
        "n_sessions",
        "n_unsized",
        "core_hours",
        "gib_hours",
    )


def compute_idle_time(
    sessions: DataFrame, statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    """Compute each session's busy time (at least one statement running), idle time and longest idle gap.

    Statements are ordered by start time, and each adds only the time after the latest preceding end, so overlaps
    are not double-counted.
    """
    created_at, seen_at, start, end = map(
        col, ("created_at", "seen_at", "start", "end")
    )
    lifetimes = _filter_known_lifetimes(sessions).select(
        "session_id", created_at, seen_at
    )
    ended_statements = with_last_poll(statements, statement_polls).filter(
        col("ended_at").isNotNull()
    )
    intervals = (
        lookup_join(ended_statements, lifetimes, "session_id", "inner")
        .withColumns(
            {
                "start": greatest("submitted_at", created_at),
                "end": least("ended_at", seen_at),
            }
        )
        .filter(start < end)
        .groupBy("session_id", created_at, start)
        .agg(F.max(end).alias("end"))
    )
    with_max_end = scan(
        intervals,
        Ordering.by_instant(["session_id"], "start"),
        before={"reached": highest(end)},
    )
    covered_until = coalesce("reached", created_at)
    activity = with_max_end.groupBy("session_id").agg(
        F.sum(
            greatest(micros_between(greatest(start, covered_until), end), lit(0))
        ).alias("busy_us"),
        F.max(micros_between(covered_until, start)).alias("longest_pause"),
        F.max(end).alias("last_end"),
    )
    statement_counts = statements.groupBy("session_id").agg(
        count("*").alias("n_statements")
    )
    trailing_idle_us = micros_between(coalesce("last_end", created_at), seen_at)
    return (
        lifetimes.join(statement_counts, "session_id", "left")
        .join(activity, "session_id", "left")
        .fillna(0, ["n_statements", "busy_us"])
        .select(
            "session_id",
            "n_statements",
            "busy_us",
            (micros_between(created_at, seen_at) - col("busy_us")).alias("idle_us"),
            greatest("longest_pause", trailing_idle_us).alias("longest_idle_us"),
        )
    )
