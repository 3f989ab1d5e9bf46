"""Jobs that analyze the outcomes, performance and table lineage of submitted scripts."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import failures, lineage, statements
from jobtrail.operators.printed_tables import parse_printed_cells
from jobtrail.sources.records import RecordReader


def statement_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine the outcome of each statement by replaying its polls.

    Returns one row per polled statement, with the outcome, printed output and error from its first terminal
    poll. The outcome is succeeded, failed (finished but raised an error) or aborted. Later polls are ignored,
    and a statement with no terminal poll is pending.
    """
    return statements.compute_statement_outcomes(
        RecordReader(spark, input_dir).statement_polls
    )


def interrupted_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statements whose client stopped waiting because a poll failed.

    A client stops at the first HTTP error, but the script keeps running, so resubmitting it may duplicate work.
    Returns one row per statement with a failed poll before any terminal poll. ``later_outcome`` is the eventual
    outcome, if a poll recorded one.
    """
    return failures.find_interrupted_statements(
        RecordReader(spark, input_dir).statement_polls
    )


def script_failure_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily statement counts and a rolling 7-day failure rate for each script.

    The 7-day window smooths the rate for scripts that run infrequently. ``bad_rate_7d`` is the fraction of
    statements with a terminal outcome that failed or were aborted.
    """
    records = RecordReader(spark, input_dir)
    return failures.compute_script_failure_rates(
        records.statements, records.statement_polls
    )


def error_signatures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group failed statements by error signature and rank the groups by frequency.

    One fault produces many messages that differ only in numbers and quoted values, so ``signature`` masks them.
    ``n_sessions`` distinguishes a widespread error from one user's retries, and ``first_seen`` shows whether the
    error is new.
    """
    return failures.rank_error_signatures(
        RecordReader(spark, input_dir).statement_polls
    )


def failure_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per script and workspace.

    Each streak represents one user-visible outage. ``recovery_us`` is the time from its first submission to the
    submission of the next successful statement, or null if the script is still failing.
    """
    records = RecordReader(spark, input_dir)
    return failures.find_failure_streaks(
        records.client_runs, records.statements, records.statement_polls
    )


def slow_statements(
    spark: SparkSession, input_dir: str, *, factor: int = 3, history: int = 20
) -> DataFrame:
    """Flag statements whose runtime exceeds ``factor`` times their script's baseline.

    The baseline, ``usual_us``, is the median of the script's previous ``history`` runs and requires at least five.
    A rolling median avoids flagging gradual growth and keeps one outlier from masking the next.
    """
    records = RecordReader(spark, input_dir)
    return statements.find_slow_statements(
        records.statements, records.statement_polls, factor, history
    )


def approx_runtime_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail runtime quantiles of each script.

    Useful for setting timeouts. Each estimate is an observed runtime with a relative rank error of at most
    about 0.001.
    """
    records = RecordReader(spark, input_dir)
    return statements.estimate_runtime_quantiles(
        records.statements, records.statement_polls
    )


def statement_contention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure contention between clients that share a session.

    A session runs one statement at a time. Returns one row per statement, with the number of earlier statements
    still being polled at submission (``n_ahead``) and the time the last of them finished.
    """
    records = RecordReader(spark, input_dir)
    return statements.compute_statement_contention(
        records.statements, records.statement_polls
    )


def printed_tables_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the tables printed by each statement into cells.

    Gateways return results only as text, so this job converts them back to structured data. Returns one row per
    cell, with its grid, row and column position and its column header. A printed NULL is parsed as null.
    """
    return parse_printed_cells(RecordReader(spark, input_dir).statement_polls)


def script_table_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit which tables the submitted scripts read, write, create and drop.

    Helps identify a table's consumers and tables that are no longer read. Returns one row per
    ``database.table`` and action. Scripts are scanned as text, so table names built dynamically at runtime are
    not detected.
    """
    return lineage.summarize_table_usage(
        RecordReader(spark, input_dir).spread("statements")
    )


def table_lineage_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all direct and transitive downstream tables of each table.

    These are the tables a drop or a bad reload would affect. Each script adds a lineage edge from every table it
    reads to every table it writes. Returns one row per connected pair, with the shortest path length in ``hops``.
    """
    return lineage.find_downstream_tables(
        RecordReader(spark, input_dir).spread("statements")
    )


def table_write_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statements that accessed a table while another statement was dropping, creating or writing to it.

    These statements may have read partial data or lost writes. A statement is active from its submission to its
    last poll. Returns one row per statement and table, with the number of conflicting statements, their lowest
    run id and the microseconds during which it overlapped with at least one of them.
    """
    records = RecordReader(spark, input_dir)
    return lineage.find_write_conflicts(
        records.spread("statements"), records.statement_polls
    )
