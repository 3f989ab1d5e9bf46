"""Outcomes, runtimes and contention of submitted statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.payloads import may_contain_any
from jobtrail.functions.text import null_to_empty
from jobtrail.functions.times import micros_between, seconds
from jobtrail.operators.ingest import statement_responses
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.ordered import Ordering, highest, scan, total, with_trailing
from jobtrail.sources.schemas import STATEMENT_KEY
from jobtrail.sources.scratch import materialize


def _outcome() -> Column:
    return states.get_statement_outcome(col("state"), col("ename"), col("evalue"))


def filter_terminal_polls(statement_polls: DataFrame) -> DataFrame:
    """Return the parsed polls that report a terminal statement state, with their ``outcome``.

    Most polls only report 'running', so a substring prefilter drops them before JSON parsing.
    """
    candidates = statement_polls.filter(
        may_contain_any(col("payload"), states.STATEMENT_TERMINAL)
    )
    return (
        statement_responses(candidates)
        .withColumn("outcome", _outcome())
        .dropna(subset="outcome")
    )


def get_first_outcomes(polls: DataFrame, *fields: str) -> DataFrame:
    """Return ``seq`` and the given fields from each statement's first poll with a non-null ``outcome``."""
    first_outcome = F.min(
        when(col("outcome").isNotNull(), struct("seq", *fields))
    ).alias("verdict")
    return (
        polls.groupBy(*STATEMENT_KEY)
        .agg(first_outcome)
        .select(*STATEMENT_KEY, "verdict.*")
    )


def compute_statement_outcomes(statement_polls: DataFrame) -> DataFrame:
    """Return each polled statement's first outcome (succeeded, failed or aborted), or pending if it has none."""
    polls = statement_responses(
        statement_polls, may_contain_any(col("payload"), states.STATEMENT_TERMINAL)
    )
    detail_columns = ["decided_at", "output_text", "ename", "evalue"]
    classified = polls.withColumns({"outcome": _outcome(), "decided_at": col("ts")})
    outcomes = get_first_outcomes(classified, "outcome", *detail_columns)
    return outcomes.fillna("pending", ["outcome"]).select(
        *STATEMENT_KEY, "outcome", "seq", *detail_columns
    )


def get_completion_polls(statement_polls: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields from the first poll reporting each statement complete, with or without an error."""
    completed = filter_terminal_polls(statement_polls).filter(
        col("state") == states.STATEMENT_AVAILABLE
    )
    return get_first_outcomes(completed, *fields).drop("seq")


def with_runtime(statements: DataFrame, statement_polls: DataFrame) -> DataFrame:
    """Return completed statements with their ``runtime_us``, which can be negative after a clock jump."""
    completed = statements.join(
        get_completion_polls(statement_polls, "ts"), STATEMENT_KEY
    )
    return completed.withColumn(
        "runtime_us", micros_between(col("submitted_at"), col("ts"))
    ).drop("ts")


def with_last_poll(statements: DataFrame, statement_polls: DataFrame) -> DataFrame:
    """Add ``ended_at``, the timestamp of the statement's last poll, or null if it was never polled."""
    last_polls = statement_polls.groupBy(*STATEMENT_KEY).agg(
        F.max("ts").alias("ended_at")
    )
    return statements.join(last_polls, STATEMENT_KEY, "left")


def find_slow_statements(
    statements: DataFrame,
    statement_polls: DataFrame,
    factor: int = 3,
    history_size: int = 20,
    min_history: int = 5,
) -> DataFrame:
    """Find statements slower than ``factor`` times the median of their script's previous ``history_size`` runs."""
    runtimes = materialize(
        with_runtime(statements.dropna(subset="script_name"), statement_polls)
        .filter(col("runtime_us") > 0)
        .select("run_id", "script_name", "submitted_at", "runtime_us")
    )
    ordering = Ordering.by_time(runtimes, ["script_name"], "submitted_at", "run_id")
    lower_median = get(sort_array("recent"), shiftright(size("recent") - 1, 1))
    return (
        with_trailing(runtimes, ordering, "recent", col("runtime_us"), history_size)
        .filter(size("recent") >= min_history)
        .select("run_id", "script_name", "runtime_us", lower_median.alias("usual_us"))
        .filter(col("runtime_us") > col("usual_us") * factor)
    )


def estimate_runtime_quantiles(
    statements: DataFrame, statement_polls: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p95 and p99 runtimes per script using mergeable sketches with rank error 1/``accuracy``."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    estimates = percentile_approx("runtime_us", list(quantiles.values()), accuracy)
    return (
        with_runtime(statements, statement_polls)
        .filter(col("runtime_us") >= 0)
        .groupBy(null_to_empty("script_name").alias("script_name"))
        .agg(
            count("*").alias("n_statements"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
        )
    )


def compute_statement_contention(
    statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    """For each statement, count the earlier ones still running in its session and find their latest end time.

    A running sum over start and end events avoids a self-join.
    """
    intervals = with_last_poll(statements, statement_polls)
    has_duration = (col("ended_at") > col("submitted_at")).eqNullSafe(True)

    def make_event(time_column: str, is_start: bool, delta: Column) -> Column:
        return struct(
            col(time_column).alias("at"),
            lit(is_start).alias("is_start"),
            delta.alias("step"),
        )

    endpoints = array(
        make_event("submitted_at", True, has_duration.cast("int")),
        make_event("ended_at", False, lit(-1)),
    )
    events = intervals.select(
        *STATEMENT_KEY, "submitted_at", "ended_at", inline(endpoints)
    )
    events = materialize(events.filter(col("is_start") | has_duration))
    timeline = scan(
        events,
        Ordering.by_time(events, ["session_id"], "at", "is_start", "statement_id"),
        before={"n_ahead": total(col("step")), "latest_end": highest(col("ended_at"))},
    )
    clear_at = when(col("n_ahead") > 0, col("latest_end")).alias("clear_at")
    return timeline.filter("is_start").select(*STATEMENT_KEY, "n_ahead", clear_at)


def compute_response_latencies(
    submissions: DataFrame, responses: DataFrame, deadline_s: int
) -> DataFrame:
    """Compute each submission's ``deadline`` and the ``latency_us`` of its first on-time response, if any.

    ``responses`` holds the ``ts`` of terminal polls.
    """
    with_deadline = submissions.withColumn(
        "deadline", col("submitted_at") + seconds(deadline_s)
    )
    on_time_responses = lookup_join(
        responses, with_deadline, STATEMENT_KEY, "inner"
    ).filter(col("ts").between(col("submitted_at"), col("deadline")))
    latency = micros_between(F.min("submitted_at"), F.min("ts")).alias("latency_us")
    return (
        union_by_name(with_deadline, on_time_responses)
        .groupBy(*STATEMENT_KEY, "run_id", "deadline")
        .agg(latency)
    )
