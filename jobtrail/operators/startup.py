"""Session startup outcomes and latency, reconstructed from session polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.settings import get_effective_queue
from jobtrail.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds,
    integer_divide,
)
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.number_sets import deduplicate_by_word
from jobtrail.operators.ordered import Ordering, number_block, scan, total, with_first

STARTUP_TIMEOUT_S = 900


def wait_polls(session_polls: DataFrame) -> DataFrame:
    """Return the polls made while waiting for a new session to start."""
    return session_polls.filter(col("phase") == "wait")


def _classify_wait_polls(
    session_polls: DataFrame, ordering: Ordering, timeout_s: int
) -> DataFrame:
    """Deduplicate wait polls and add the wait's ``started_at`` and, for polls that end it, an ``outcome``.

    The state is checked before the timeout, so a session that becomes idle late still counts as ready.
    """
    state = col("state")
    outcome = (
        when(states.is_ready(state), "ready")
        .when(states.is_terminal(state), "terminal")
        .when(col("ts") - col("started_at") > seconds(timeout_s), "timeout")
    )
    polls = wait_polls(session_polls).select(
        *ordering.keys, *ordering.order, "ts", "state"
    )
    deduplicated = deduplicate_by_word(polls, ["session_id"], "seq")
    return with_first(deduplicated, ordering, "started_at", col("ts")).withColumn(
        "outcome", outcome
    )


def compute_startup_outcomes(
    session_polls: DataFrame, timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Return each session's first startup outcome (ready, terminal or timeout), or pending if it has none."""
    classified = _classify_wait_polls(
        session_polls, Ordering.by_number(["session_id"], "seq"), timeout_s
    )
    outcome_poll = when(
        col("outcome").isNotNull(), struct("seq", "outcome", "started_at", "ts")
    )
    first_outcomes = classified.groupBy("session_id").agg(
        F.min(outcome_poll).alias("end")
    )
    return first_outcomes.select(
        "session_id",
        coalesce("end.outcome", lit("pending")).alias("outcome"),
        "end.seq",
        micros_between(col("end.started_at"), col("end.ts")).alias("elapsed_us"),
    )


def compute_startup_outcomes_by_run(
    session_polls: DataFrame, timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Return the first session each run ``waited_for`` and the run's ``startup`` outcome, if any."""
    ordering = Ordering(
        ["run_id"], ["session_id", "seq"], struct("session_id", number_block("seq"))
    )
    outcome_poll = when(
        col("outcome").isNotNull(), struct("session_id", "seq", "outcome")
    )
    return (
        _classify_wait_polls(session_polls, ordering, timeout_s)
        .groupBy("run_id")
        .agg(
            F.min("session_id").alias("waited_for"),
            F.min(outcome_poll)["outcome"].alias("startup"),
        )
    )


def compute_observed_waits(session_polls: DataFrame) -> DataFrame:
    """Compute each session's ``ready`` flag and wait duration ``wait_us``, without applying a timeout.

    If polling stops before an outcome, the wait is censored at the last poll and ``ready`` is null.
    """
    state = col("state")
    outcome_seq = when(col("ready").isNotNull(), col("seq"))
    ended_at = coalesce(min_by("ts", outcome_seq), max_by("ts", "seq"))
    return (
        wait_polls(session_polls)
        .withColumn(
            "ready",
            when(states.is_ready(state), True).when(states.is_terminal(state), False),
        )
        .groupBy("session_id")
        .agg(
            min_by("ready", outcome_seq).alias("ready"),
            micros_between(min_by("ts", "seq"), ended_at).alias("wait_us"),
        )
    )


def compute_latency_by_queue(
    session_polls: DataFrame,
    sessions: DataFrame,
    configs: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of startup latency per queue.

    Ranks come from cumulative counts over distinct latencies in one-second buckets. This limits a task's rows
    per queue to the distinct microsecond values in one bucket, or one row per bucket.
    """
    waits = compute_observed_waits(session_polls).join(
        sessions.select("session_id", "config_id"), "session_id"
    )
    histogram = (
        join_config_values(waits, configs, "inner", queue=get_effective_queue())
        .groupBy("queue", when(col("ready"), col("wait_us")).alias("latency"))
        .agg(count("*").alias("n"))
    )
    frequency = when(col("latency").isNotNull(), col("n")).otherwise(0)
    ranked = scan(
        histogram,
        Ordering(
            ["queue"], ["latency"], integer_divide(col("latency"), MICROS_PER_SECOND)
        ),
        before={"n_faster": total(frequency)},
        after={"n_slower": total(frequency)},
    )
    n_cumulative = col("n_faster") + frequency
    n_ready = n_cumulative + col("n_slower")
    return ranked.groupBy("queue").agg(
        F.sum("n").alias("n_sessions"),
        F.sum(frequency).alias("n_ready"),
        *[
            F.min(when(n_cumulative * 100 >= n_ready * p, col("latency"))).alias(
                f"p{p}_us"
            )
            for p in percentiles
        ],
        F.max("latency").alias("max_us"),
    )


def estimate_timeout_curve(session_polls: DataFrame) -> DataFrame:
    """Estimate the fraction of sessions ready by each wait time, using the Aalen-Johansen estimator.

    Termination is a competing risk, and waits with no outcome are right-censored at their last poll. The
    windows run over a histogram of whole seconds, whose size does not scale with the session count.
    """
    ready = col("ready")
    wait_s = greatest(integer_divide(col("wait_us"), MICROS_PER_SECOND), lit(0))
    histogram = (
        compute_observed_waits(session_polls)
        .groupBy(wait_s.alias("wait_s"))
        .agg(
            count_if(ready).alias("n_ready"),
            count_if(~ready).alias("n_terminal"),
            count_if(ready.isNull()).alias("n_censored"),
        )
    )
    asc_window = Window.orderBy("wait_s")
    desc_window = Window.orderBy(desc("wait_s"))
    n_events = col("n_ready") + col("n_terminal")
    n_at_risk = col("n_at_risk")
    ready_increment = (
        col("n_ready") / n_at_risk * lag("still_waiting", default=1.0).over(asc_window)
    )
    return (
        histogram.withColumn(
            "n_at_risk", F.sum(n_events + col("n_censored")).over(desc_window)
        )
        .withColumn(
            "still_waiting",
            product((n_at_risk - n_events) / n_at_risk).over(asc_window),
        )
        .withColumn("ready_share", F.sum(ready_increment).over(asc_window))
        .select(
            "wait_s",
            "n_at_risk",
            "n_ready",
            "n_terminal",
            "n_censored",
            "still_waiting",
            "ready_share",
        )
    )
