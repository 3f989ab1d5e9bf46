"""Client run results and sessionization of runs into activity bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from jobtrail.functions import settings
from jobtrail.functions.times import seconds, get_time_bucket
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.startup import (
    STARTUP_TIMEOUT_S,
    compute_startup_outcomes_by_run,
)
from jobtrail.operators.statements import filter_terminal_polls, get_first_outcomes
from jobtrail.sources.schemas import STATEMENT_KEY

RESULTS_TO_DIAGNOSE = ("failed", "aborted", "startup_failed")
BURST_GAP_S = 600


def filter_by_command(runs: DataFrame, command: str) -> DataFrame:
    """Filter runs by client command: run, logs, list or clean."""
    return runs.filter(col("command") == command)


def compute_run_results(
    runs: DataFrame,
    configs: DataFrame,
    session_polls: DataFrame,
    statements: DataFrame,
    statement_polls: DataFrame,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Compute each job run's result, with its session ID, printed output and session reuse flag.

    ``result`` is bad_config without a valid config, and otherwise the statement outcome: succeeded, failed,
    aborted or pending. Without a statement, it is startup_failed, startup_timeout or not_submitted.
    """
    job_runs = join_config_values(
        filter_by_command(runs, "run").select("run_id", "config_id"),
        configs,
        is_valid=settings.verdict() == settings.VALID,
        reuse_session=col("reuse_session"),
    )
    outcomes = get_first_outcomes(
        filter_terminal_polls(statement_polls), "outcome", "output_text"
    )
    submissions = statements.select("run_id", *STATEMENT_KEY).join(
        outcomes, STATEMENT_KEY, "left"
    )
    result = (
        when(~col("is_valid").eqNullSafe(True), "bad_config")
        .when(col("statement_id").isNotNull(), coalesce("outcome", lit("pending")))
        .when(col("startup") == "terminal", "startup_failed")
        .when(col("startup") == "timeout", "startup_timeout")
        .otherwise("not_submitted")
    )
    return (
        job_runs.join(submissions, "run_id", "left")
        .join(
            compute_startup_outcomes_by_run(session_polls, timeout_s), "run_id", "left"
        )
        .select(
            "run_id",
            result.alias("result"),
            coalesce("session_id", "waited_for").alias("session_id"),
            when(col("is_valid"), col("output_text")).alias("output_text"),
            settings.setting("reuse_session").alias("reuse_session"),
        )
    )


def sessions_to_diagnose(results: DataFrame) -> DataFrame:
    """Select failed or aborted runs from `compute_run_results` to fetch session details and logs for."""
    return results.filter(col("result").isin(*RESULTS_TO_DIAGNOSE)).select(
        "session_id", "run_id", "result"
    )


def sessions_to_close(results: DataFrame) -> DataFrame:
    """Select the sessions from `compute_run_results` that were created with reuse disabled."""
    return (
        results.filter(~col("reuse_session"))
        .select("session_id", "run_id")
        .dropna(subset="session_id")
    )


def aggregate_burst_fragments(runs: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Pre-aggregate runs by workspace and ``gap_s``-second bucket; runs in one bucket always share a burst."""
    command = col("command")
    return (
        runs.groupBy(
            "workspace", get_time_bucket(col("started_at"), gap_s).alias("slot")
        )
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            count("*").alias("n_runs"),
            count_if(command == "run").alias("n_jobs"),
            count_if(command == "clean").alias("n_cleanups"),
        )
        .drop("slot")
    )


def merge_bursts(fragments: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Merge `aggregate_burst_fragments` rows, or existing bursts, that are at most ``gap_s`` seconds apart.

    The window processes only one or two rows per time bucket, regardless of a workspace's run count.
    """
    window = Window.partitionBy("workspace").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("first_at") - previous_end > seconds(gap_s)
    return (
        fragments.withColumn("burst", count_if(is_new_burst).over(window))
        .groupBy("workspace", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in ("n_runs", "n_jobs", "n_cleanups")],
        )
        .drop("burst")
    )
