"""Statement failure analysis: failure rates, streaks and error signatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.text import error_signature, null_to_empty
from jobtrail.functions.times import micros_between
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan
from jobtrail.operators.statements import filter_terminal_polls, get_first_outcomes
from jobtrail.sources.schemas import STATEMENT_KEY
from jobtrail.sources.scratch import materialize


def _with_is_bad(statements: DataFrame, statement_polls: DataFrame) -> DataFrame:
    """Add ``is_bad``, which is null for statements with no terminal outcome. Null script names become ''."""
    is_bad = min_by(col("outcome") != "succeeded", "seq").alias("is_bad")
    outcomes = (
        filter_terminal_polls(statement_polls).groupBy(*STATEMENT_KEY).agg(is_bad)
    )
    return statements.withColumn("script_name", null_to_empty("script_name")).join(
        outcomes, STATEMENT_KEY, "left"
    )


def compute_script_failure_rates(
    statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    """Compute daily statement counts and the rolling 7-day failure rate for each script."""
    daily_counts = (
        _with_is_bad(statements, statement_polls)
        .groupBy("script_name", col("submitted_at").cast("date").alias("utc_day"))
        .agg(
            count("*").alias("n_submitted"),
            count("is_bad").alias("n_settled"),
            count_if("is_bad").alias("n_bad"),
        )
    )
    window_7d = (
        Window.partitionBy("script_name")
        .orderBy(unix_date("utc_day"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumn(
        "bad_rate_7d",
        try_divide(F.sum("n_bad").over(window_7d), F.sum("n_settled").over(window_7d)),
    )


def find_failure_streaks(
    runs: DataFrame, statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    """Return each streak of consecutive failures per workspace and script, with the success that ended it.

    Failures are grouped by their next success, which uniquely identifies the streak.
    """
    partition_cols = ["workspace", "script_name"]
    completed = materialize(
        _with_is_bad(statements, statement_polls)
        .filter(col("is_bad").isNotNull())
        .join(runs.select("run_id", "workspace"), "run_id")
        .select(*partition_cols, "submitted_at", "run_id", "is_bad")
    )
    submission = struct("submitted_at", "run_id")
    with_recovery = scan(
        completed,
        Ordering.by_time(completed, partition_cols, "submitted_at", "run_id"),
        after={"recovery": nearest_non_null(when(~col("is_bad"), submission))},
    )
    streaks = (
        with_recovery.filter("is_bad")
        .groupBy(*partition_cols, "recovery")
        .agg(F.min(submission).alias("first"), count("*").alias("n_failures"))
    )
    return streaks.select(
        col("first.run_id").alias("first_run_id"),
        *partition_cols,
        col("first.submitted_at").alias("started_at"),
        "n_failures",
        col("recovery.run_id").alias("recovered_run_id"),
        micros_between(col("first.submitted_at"), col("recovery.submitted_at")).alias(
            "recovery_us"
        ),
    )


def rank_error_signatures(statement_polls: DataFrame) -> DataFrame:
    """Group failed statements by error name and masked message, and rank the groups by statement count.

    The ranking window only sees distinct group sizes, of which there are at most sqrt(2n) for n statements.
    """
    outcomes = get_first_outcomes(
        filter_terminal_polls(statement_polls), "outcome", "ts", "ename", "evalue"
    )
    error_groups = materialize(
        outcomes.filter(col("outcome") == "failed")
        .groupBy(
            null_to_empty("ename").alias("ename"),
            error_signature("evalue").alias("signature"),
        )
        .agg(
            count("*").alias("n_statements"),
            count_distinct("session_id").alias("n_sessions"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    n_larger = F.sum("count").over(Window.orderBy(desc("n_statements"))) - col("count")
    ranks = (
        error_groups.groupBy("n_statements")
        .count()
        .select("n_statements", (n_larger + 1).alias("rank_no"))
    )
    return lookup_join(error_groups, ranks, "n_statements")


def find_interrupted_statements(statement_polls: DataFrame) -> DataFrame:
    """Return statements where a poll request failed before any terminal outcome, with the first failed poll.

    ``later_outcome`` is the first terminal outcome reported from that poll onward, or 'unknown'.
    """
    first_failed_poll = F.min(
        struct("seq", col("ts").alias("interrupted_at"), "http_status")
    )
    interruptions = (
        statement_polls.filter(states.is_request_failed(col("http_status")))
        .groupBy(*STATEMENT_KEY)
        .agg(first_failed_poll.alias("poll"))
    )
    return (
        interruptions.join(
            get_first_outcomes(filter_terminal_polls(statement_polls), "outcome"),
            STATEMENT_KEY,
            "left",
        )
        .filter(col("seq").isNull() | (col("seq") >= col("poll.seq")))
        .select(
            *STATEMENT_KEY,
            "poll.*",
            coalesce("outcome", lit("unknown")).alias("later_outcome"),
        )
    )
