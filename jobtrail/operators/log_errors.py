"""Analyse errors in session logs: context lines, root causes and attribution to statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    sequence,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.log_lines import (
    CAUSE_PREFIX,
    extract_cause_exception,
    has_level,
)
from jobtrail.operators import number_sets
from jobtrail.operators.ingest import fetched_lines, parse_log_pages
from jobtrail.operators.joins import union_by_name
from jobtrail.operators.ordered import Ordering, highest, scan, with_run_start
from jobtrail.sources.schemas import LINE_KEY, STATEMENT_KEY
from jobtrail.sources.scratch import materialize


def error_lines(logs: DataFrame) -> DataFrame:
    """Return the log rows with level ERROR."""
    return logs.filter(has_level(col("line"), "ERROR"))


def get_error_context(logs: DataFrame, distance: int = 3) -> DataFrame:
    """Return distinct lines within ``distance`` line numbers of an error, with their contiguous block's start."""
    line_no = col("line_no")
    context_line_no = explode(sequence(line_no - distance, line_no + distance)).alias(
        "line_no"
    )
    bitmaps = number_sets.pack_bitmaps(
        error_lines(logs).select("session_id", context_line_no),
        ["session_id"],
        "line_no",
    )
    lines = logs.select("session_id", "line_no", "line")
    context = materialize(
        number_sets.filter_members(lines, bitmaps, ["session_id"], "line_no")
    )
    flagged_lines = context.withColumn("is_error", has_level(col("line"), "ERROR"))
    return with_run_start(flagged_lines, ["session_id"], "line_no", "block_start")


def find_unfetched_errors(logs: DataFrame, log_pages: DataFrame) -> DataFrame:
    """Find sessions whose log was requested but has error lines that no readable page returned as errors."""
    errors = error_lines(logs).select(*LINE_KEY).distinct()
    fetched_logs = fetched_lines(parse_log_pages(log_pages))
    fetched_errors = (
        error_lines(fetched_logs)
        .select(*LINE_KEY)
        .distinct()
        .withColumn("shown", lit(True))
    )
    unfetched_line_no = when(col("shown").isNull(), col("line_no"))
    latest_fetches = log_pages.groupBy("session_id").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        errors.join(fetched_errors, LINE_KEY, "left")
        .groupBy("session_id")
        .agg(
            count("*").alias("n_errors"),
            count(unfetched_line_no).alias("n_unfetched"),
            F.min(unfetched_line_no).alias("first_unfetched_line_no"),
        )
        .filter(col("n_unfetched") > 0)
        .join(latest_fetches, "session_id")
    )


def count_root_causes(sessions: DataFrame, logs: DataFrame) -> DataFrame:
    """Count failed sessions by root cause, taken from the last (innermost) 'Caused by' line of each log."""
    state = lower("state")
    failed_sessions = sessions.filter(states.has_failed(col("state"))).select(
        "session_id", "state"
    )
    sessions_with_logs = (
        logs.select("session_id").distinct().withColumn("silence", lit("(no cause)"))
    )
    root_causes = (
        logs.filter(col("line").startswith(CAUSE_PREFIX))
        .groupBy("session_id")
        .agg(max_by(extract_cause_exception(col("line")), "line_no").alias("deepest"))
    )
    n_failed = failed_sessions.agg(count("*")).scalar()
    return (
        failed_sessions.join(sessions_with_logs, "session_id", "left")
        .join(root_causes, "session_id", "left")
        .groupBy(coalesce("deepest", "silence", lit("(no log)")).alias("cause"))
        .agg(
            count("*").alias("n_sessions"),
            *[
                count_if(state == name).alias(f"n_{name}")
                for name in states.SESSION_FAILED
            ],
            F.max("session_id").alias("example_session_id"),
        )
        .withColumn("share", col("n_sessions") / n_failed)
    )


def attribute_logs_to_statements(statements: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the lines, warnings and errors logged from each statement's submission until the session's next one.

    If statements share a submission time, the lines are attributed to the highest id. Lines are shuffled once,
    without their text, then deduplicated with bitmaps. Skewed input is deduplicated first to avoid overloading a task.
    """
    line = col("line")
    event_time = col("at")
    is_line = col("line_no").isNotNull()
    lines = logs.select(
        *LINE_KEY,
        col("logged_at").alias("at"),
        has_level(line, "WARN").alias("is_warn"),
        has_level(line, "ERROR").alias("is_error"),
    )
    events = union_by_name(
        statements.select("session_id", col("submitted_at").alias("at")), lines
    )
    # A submission has a null line number, so it sorts before log lines with the same timestamp.
    ordering = Ordering.by_time(events, ["session_id"], "at", "line_no")
    if ordering.needs_sort:
        events = events.distinct()
    timeline = scan(
        events, ordering, before={"submitted_at": highest(when(~is_line, event_time))}
    )
    submission_key = ["session_id", "submitted_at"]
    counts = (
        number_sets.pack_bitmaps(
            timeline.filter(is_line),
            submission_key,
            "line_no",
            warn=col("is_warn"),
            error=col("is_error"),
        )
        .groupBy(*submission_key)
        .agg(
            number_sets.cardinality().alias("n_lines"),
            number_sets.cardinality("warn").alias("n_warn"),
            number_sets.cardinality("error").alias("n_error"),
            number_sets.min_member().alias("first_line_no"),
            number_sets.max_member().alias("last_line_no"),
        )
    )
    max_statement_ids = statements.groupBy(*submission_key).agg(
        F.max("statement_id").alias("statement_id")
    )
    return (
        statements.select(*STATEMENT_KEY)
        .join(
            max_statement_ids.join(counts, submission_key).drop("submitted_at"),
            STATEMENT_KEY,
            "left",
        )
        .fillna(0, ["n_lines", "n_warn", "n_error"])
    )
