"""Streaming jobs over the recorded tables.

Each job processes the available files and returns its output table. Rerunning it with the same ``output_dir``
and options resumes where it stopped. With ``follow_s`` it runs continuously and checks for new files at that
interval.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators.alerts import ALERT_WINDOW_S
from jobtrail.operators.runs import BURST_GAP_S
from jobtrail.operators.startup import STARTUP_TIMEOUT_S
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.streaming.feeds import read_table_stream
from jobtrail.streaming.live_table import LiveTable
from jobtrail.streaming.logs import LiveLogTable, LogAlerts
from jobtrail.streaming.runs import RunBursts
from jobtrail.streaming.sessions import LiveSessions, StartupOutcomes
from jobtrail.streaming.statements import (
    STATEMENT_DEADLINE_S,
    PollErrorWindows,
    StatementDeadlines,
    StatementOutcomes,
)


def _run_stream(
    table_cls: type[LiveTable],
    reader: RecordReader,
    output_dir: str | None,
    follow_s: int,
    **options: int,
) -> DataFrame:
    outputs = Outputs(reader.spark, output_dir)
    table = table_cls(outputs, **options)
    streams = [
        read_table_stream(reader, name, outputs, is_endless=follow_s > 0)
        for name in table_cls.inputs
    ]
    query = table.start(*streams, interval_s=follow_s)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def statement_outcomes_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
) -> DataFrame:
    """Track the outcome of each statement as its polls arrive.

    This is the streaming equivalent of ``statement_outcomes``, except that pending statements are omitted.
    An earlier poll that arrives late corrects the outcome.

    Maintains ``statement_verdicts``.
    """
    return _run_stream(
        StatementOutcomes, RecordReader(spark, input_dir), output_dir, follow_s
    )


def startup_outcomes_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
    timeout_s: int = STARTUP_TIMEOUT_S,
) -> DataFrame:
    """Classify each new session as ready, terminal or timed out as its polls arrive.

    This is the streaming equivalent of ``startup_outcomes``, except that pending sessions are omitted. As in
    the client, a timeout is detected only when a poll shows that ``timeout_s`` has elapsed.

    Maintains ``startup_verdicts``.
    """
    return _run_stream(
        StartupOutcomes,
        RecordReader(spark, input_dir),
        output_dir,
        follow_s,
        timeout_s=timeout_s,
    )


def live_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
) -> DataFrame:
    """Incrementally update the table of live sessions from poll and delete events.

    The table shows what is running without querying a gateway. A session takes its state from its latest
    informative poll and is removed when that poll reports it as ended or missing. Deletes are permanent.

    Maintains ``live_sessions``.
    """
    return _run_stream(
        LiveSessions, RecordReader(spark, input_dir), output_dir, follow_s
    )


def log_follow_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
) -> DataFrame:
    """Reconstruct session logs from the pages that clients fetch.

    Pages overlap and may end with a partially written line, so lines are deduplicated by keeping the version
    from the most recently fetched page.

    Maintains ``followed_log`` and quarantines unreadable pages in ``followed_log_quarantine``.
    """
    return _run_stream(
        LiveLogTable, RecordReader(spark, input_dir), output_dir, follow_s
    )


def statement_deadline_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
    deadline_s: int = STATEMENT_DEADLINE_S,
) -> DataFrame:
    """Flag statements that have no outcome within ``deadline_s`` seconds.

    Clients poll indefinitely, so a hung statement would otherwise go unnoticed. Each submission gets one row,
    which has the ``latency_us`` of its outcome or is marked ``overdue``. The returned DataFrame treats every
    deadline as expired; while the stream is running, read the table as of a timestamp instead.

    Maintains ``statement_deadlines``.
    """
    return _run_stream(
        StatementDeadlines,
        RecordReader(spark, input_dir),
        output_dir,
        follow_s,
        deadline_s=deadline_s,
    )


def poll_error_windows_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
) -> DataFrame:
    """Monitor statement poll errors in 15-minute windows that slide every 5 minutes.

    Statement polls are the most frequent calls, so they are the first to reveal a failing gateway. ``alarm``
    requires at least two errors and an error rate of at least 5%. Polls are deduplicated, and those that took
    more than ten minutes to reach the collector are excluded.

    Maintains ``poll_error_windows`` and ``late_polls``.
    """
    return _run_stream(
        PollErrorWindows, RecordReader(spark, input_dir), output_dir, follow_s
    )


def log_alerts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
    span_s: int = ALERT_WINDOW_S,
) -> DataFrame:
    """Raise an alert when a session logs an error.

    One fault often logs many errors, so errors in the next ``span_s`` seconds only increment the alert's
    ``n_errors``. They do not extend the suppression window: a persistent fault alerts again after each window.

    Maintains ``log_alerts``.
    """
    return _run_stream(
        LogAlerts, RecordReader(spark, input_dir), output_dir, follow_s, span_s=span_s
    )


def run_bursts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow_s: int = 0,
    gap_s: int = BURST_GAP_S,
) -> DataFrame:
    """Sessionize each workspace's commands into bursts of activity as they arrive.

    A burst ends after more than ``gap_s`` seconds of inactivity. A very high run count indicates a retry storm,
    and cleanups within the burst indicate recovery attempts. A late-arriving run may merge two bursts.

    Maintains ``run_bursts``.
    """
    return _run_stream(
        RunBursts, RecordReader(spark, input_dir), output_dir, follow_s, gap_s=gap_s
    )
