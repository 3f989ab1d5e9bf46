"""Session cleanup reports built from recorded delete responses. This module never sends delete requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.settings import setting
from jobtrail.functions.times import micros_between
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.ingest import parse_pages, filter_readable_pages
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.runs import filter_by_command
from jobtrail.operators.statements import with_last_poll
from jobtrail.sources.schemas import STATEMENT_KEY
from jobtrail.sources.scratch import materialize

OUTCOMES_TO_RESUME = ("failed", "not_attempted")
CLEANUP_OUTCOMES = ("deleted", "not_found", *OUTCOMES_TO_RESUME)


def classify_delete_outcomes(deletes: DataFrame) -> DataFrame:
    """Classify distinct responses with a session id as deleted, not_found or failed. Failures keep their body."""
    outcome = states.delete_outcome(col("http_status"))
    detail = when(outcome == "failed", col("body"))
    responses = deletes.filter(col("session_id").isNotNull()).distinct()
    return responses.select(
        "run_id", "session_id", "ts", outcome.alias("outcome"), detail.alias("detail")
    )


def get_remaining_sessions(sessions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return sessions with no deleted or not_found outcome, adding ``n_failed_deletes``."""
    delete_stats = (
        classify_delete_outcomes(deletes)
        .groupBy("session_id")
        .agg(
            bool_or(col("outcome") != "failed").alias("is_gone"),
            count("*").alias("n_failed_deletes"),
        )
    )
    remaining = sessions.join(delete_stats, "session_id", "left").filter(
        ~col("is_gone").eqNullSafe(True)
    )
    return remaining.drop("is_gone").fillna(0, ["n_failed_deletes"])


def get_cleanup_listings(runs: DataFrame, session_pages: DataFrame) -> DataFrame:
    """Return the listings fetched by cleanup runs, with their ``workspace`` and the ids parsed by `parse_pages`."""
    pages = lookup_join(
        session_pages,
        filter_by_command(runs, "clean").select("run_id", "workspace"),
        "run_id",
        "inner",
    )
    return materialize(parse_pages(pages, "sessions array<struct<id bigint>>"))


def cleanup_ledger(listings: DataFrame, deletes: DataFrame) -> DataFrame:
    """Classify each session from `get_cleanup_listings` as deleted, not_found, failed or not_attempted.

    Across a run's attempts, outcomes take precedence in that order. A failure keeps the latest response body.
    """
    target_key = ["run_id", "session_id"]
    targets = (
        listings.select("run_id", explode("body.sessions.id").alias("session_id"))
        .dropna()
        .distinct()
    )
    outcome = col("outcome")
    best_outcome = (
        when(bool_or(outcome == "deleted"), "deleted")
        .when(bool_or(outcome == "not_found"), "not_found")
        .otherwise("failed")
    )
    last_body = F.max(struct("ts", "detail"))["detail"]
    outcomes = (
        classify_delete_outcomes(deletes)
        .groupBy(*target_key)
        .agg(
            best_outcome.alias("outcome"),
            count("*").alias("attempts"),
            when(best_outcome == "failed", last_body).alias("detail"),
        )
    )
    return targets.join(outcomes, target_key, "left").fillna(
        {"outcome": "not_attempted", "attempts": 0}
    )


def summarize_cleanups(
    runs: DataFrame, session_pages: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return session counts by outcome and an overall ``status`` for each cleanup run.

    The status is blind (no readable listing), nothing_listed, incomplete (listed sessions remain) or complete.
    """
    outcome = col("outcome")
    listings = get_cleanup_listings(runs, session_pages)
    counts = {
        "n_listed": count("*"),
        **{f"n_{name}": count_if(outcome == name) for name in CLEANUP_OUTCOMES},
    }
    outcome_counts = (
        cleanup_ledger(listings, deletes)
        .groupBy("run_id")
        .agg(*[expr.alias(name) for name, expr in counts.items()])
    )
    runs_with_listing = (
        filter_readable_pages(listings)
        .select("run_id", lit(True).alias("saw"))
        .distinct()
    )
    status = (
        when(col("saw").isNull(), "blind")
        .when(col("n_listed") == 0, "nothing_listed")
        .when(col("n_failed") + col("n_not_attempted") > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        filter_by_command(runs, "clean")
        .join(runs_with_listing, "run_id", "left")
        .join(outcome_counts, "run_id", "left")
        .fillna(0, list(counts))
        .select("run_id", "workspace", "started_at", status.alias("status"), *counts)
    )


def find_statements_interrupted_by_cleanup(
    runs: DataFrame,
    deletes: DataFrame,
    statements: DataFrame,
    statement_polls: DataFrame,
) -> DataFrame:
    """Return statements that a client was still polling when a cleanup run deleted their session."""
    cleanup_runs = filter_by_command(runs, "clean").select("run_id", "workspace")
    first_deletes = (
        lookup_join(
            deletes.filter(states.was_deleted(col("http_status"))),
            cleanup_runs,
            "run_id",
            "inner",
        )
        .groupBy("session_id")
        .agg(F.min(struct("ts", "run_id", "workspace")).alias("removal"))
    )
    deleted_at = col("removal.ts")
    submitted_before_delete = lookup_join(
        statements, first_deletes, "session_id", "inner"
    ).filter(col("submitted_at") <= deleted_at)
    return (
        with_last_poll(submitted_before_delete, statement_polls)
        .filter(col("ended_at") >= deleted_at)
        .join(runs.select("run_id", "workspace"), "run_id", "left")
        .select(
            *STATEMENT_KEY,
            "run_id",
            col("removal.run_id").alias("cleanup_run_id"),
            deleted_at.alias("deleted_at"),
            micros_between(col("submitted_at"), deleted_at).alias("running_us"),
            col("workspace")
            .eqNullSafe(col("removal.workspace"))
            .alias("same_workspace"),
        )
    )


def find_orphaned_sessions(
    runs: DataFrame, configs: DataFrame, session_polls: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return sessions with no recorded termination that were neither saved nor closed by the run that opened them.

    If the run reuses sessions, the ``reason`` is never_saved (it never observed this session as ready).
    Otherwise it is close_failed (every delete request failed) or never_closed (no delete request was sent).
    """
    state = col("state")
    status = col("http_status")
    is_wait = col("phase") == "wait"
    wait_seq = when(is_wait, col("seq"))
    open_sessions = (
        session_polls.groupBy("session_id")
        .agg(
            min_by("run_id", wait_seq).alias("run_id"),
            min_by("ts", wait_seq).alias("opened_at"),
            count_if(is_wait & states.is_ready(state)).alias("n_ready"),
            count_if(
                states.is_terminal(state) | (status == states.HTTP_NOT_FOUND)
            ).alias("n_ended"),
        )
        .filter(col("n_ended") == 0)
    )
    removal_counts = deletes.groupBy("session_id").agg(
        count_if(states.is_gone(status)).alias("n_removals")
    )
    runs_with_config = join_config_values(
        runs, configs, reuse_session=col("reuse_session")
    )
    reason = (
        when(col("n_removals") > 0, None)
        .when(setting("reuse_session"), when(col("n_ready") == 0, "never_saved"))
        .when(col("n_removals") == 0, "close_failed")
        .otherwise("never_closed")
    )
    return (
        lookup_join(
            open_sessions.join(removal_counts, "session_id", "left"),
            runs_with_config,
            "run_id",
            "inner",
        )
        .select(
            "session_id", "run_id", "workspace", "opened_at", reason.alias("reason")
        )
        .dropna(subset="reason")
    )
