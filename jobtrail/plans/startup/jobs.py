"""Jobs that analyze session startup outcomes and latency."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import startup
from jobtrail.sources.records import RecordReader


def startup_outcomes(
    spark: SparkSession, input_dir: str, *, timeout_s: int = startup.STARTUP_TIMEOUT_S
) -> DataFrame:
    """Determine the startup outcome of each new session by replaying its polls.

    Returns one row per session polled during startup. Its ``outcome`` comes from the first poll that is ready,
    terminal or more than ``timeout_s`` seconds into the wait (timeout), checked in that order to match the
    client. If no poll qualifies, the outcome is pending.
    """
    return startup.compute_startup_outcomes(
        RecordReader(spark, input_dir).session_polls, timeout_s
    )


def startup_latency_by_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact percentiles of session startup latency per queue.

    Queue congestion shows up in tail latency long before sessions time out. No timeout is applied, and sessions
    that never became ready count only towards ``n_sessions``.
    """
    records = RecordReader(spark, input_dir)
    return startup.compute_latency_by_queue(
        records.session_polls, records.sessions, records.job_configs
    )


def startup_timeout_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cumulative fraction of new sessions that are ready by each wait time.

    A good timeout is the point where ``ready_share`` plateaus. Returns one row per whole second at which a wait
    ended. Interrupted waits are right-censored at their last observation, since dropping them would hide slow
    startups.
    """
    return startup.estimate_timeout_curve(RecordReader(spark, input_dir).session_polls)
