"""Gateway call traces and per-stage timings for client runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.times import micros_between
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan
from jobtrail.sources.schemas import STATEMENT_KEY
from jobtrail.sources.scratch import materialize


def get_run_calls(
    session_polls: DataFrame,
    statements: DataFrame,
    statement_polls: DataFrame,
    session_pages: DataFrame,
    log_pages: DataFrame,
    delete_responses: DataFrame,
) -> DataFrame:
    """Return deduplicated calls with ``run_id``, ``stage``, time ``at`` and ``http_status``. No payload is read."""

    def deduplicate_calls(
        responses: DataFrame, stage: Column, time_column: str, *keys: Column | str
    ) -> DataFrame:
        return responses.select(
            stage.alias("stage"), col(time_column).alias("at"), "http_status", *keys
        ).distinct()

    polls = deduplicate_calls(
        statement_polls, lit("statement"), "ts", *STATEMENT_KEY, "seq"
    )
    call_dfs = [
        deduplicate_calls(
            session_polls, col("phase"), "ts", "run_id", "session_id", "seq"
        ),
        lookup_join(
            polls, statements.select("run_id", *STATEMENT_KEY), STATEMENT_KEY, "inner"
        ),
        deduplicate_calls(
            session_pages, lit("list"), "fetched_at", "run_id", "page_id"
        ),
        deduplicate_calls(log_pages, lit("log"), "fetched_at", "run_id", "page_id"),
        deduplicate_calls(
            delete_responses,
            lit("delete"),
            "ts",
            "run_id",
            "session_id",
            sha2("body", 256),
        ),
    ]
    return union_by_name(
        *[calls.select("run_id", "stage", "at", "http_status") for calls in call_dfs]
    )


def compute_time_by_stage(client_runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate `get_run_calls` rows into call count, error count and elapsed time per known run and stage.

    Each call is attributed the time since the run's previous call, or since the run started for the first call.
    Calls with the same timestamp are ordered by stage and pre-aggregated, so a stuck clock cannot cause data skew.
    """
    at = col("at")
    previous_at = col("previous_at")
    call_counts = materialize(
        calls.groupBy("run_id", "at", "stage").agg(
            count("*").alias("n_calls"),
            count_if(states.is_gateway_error(col("http_status"))).alias("n_errors"),
        )
    )
    stage_totals = (
        scan(
            call_counts,
            Ordering.by_instant(["run_id"], "at", "stage"),
            before={"previous_at": nearest_non_null(at)},
        )
        .groupBy("run_id", "stage")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_errors").alias("n_errors"),
            F.min(at).alias("first_at"),
            F.max(at).alias("last_at"),
            F.sum(micros_between(coalesce(previous_at, at), at)).alias("between_us"),
            bool_or(previous_at.isNull()).alias("opens_run"),
        )
    )
    initial_delay_us = when(
        col("opens_run"), micros_between(col("started_at"), col("first_at"))
    ).otherwise(0)
    spent_us = (col("between_us") + initial_delay_us).alias("spent_us")
    return stage_totals.join(client_runs, "run_id").select(
        "run_id",
        "stage",
        "command",
        "n_calls",
        "n_errors",
        "first_at",
        "last_at",
        spent_us,
    )
