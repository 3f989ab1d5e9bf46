"""Jobs that report session resource usage and queue capacity."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import capacity
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader


def session_state_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of session states from session polls.

    Most polls repeat the previous state, so the history is much smaller and supports point-in-time lookups with
    one range predicate. Consecutive polls with the same state collapse into one row, numbered by ``period_no``
    and valid from its first poll to the next period's first poll. States are lowercased, a 404 maps to 'gone',
    and polls without a state are skipped.

    Writes ``state_history``.
    """
    history = capacity.state_history(RecordReader(spark, input_dir).session_polls)
    return Outputs(spark, output_dir).write("state_history", history)


def queue_peak_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each queue's daily peaks of concurrent sessions and requested cores.

    Queues must be sized for peak rather than average load. Returns one row per queue and UTC day with an open
    session; ``peak_at`` is when peak session concurrency was first reached. A session is open from its creation
    until it was last seen, and is assigned to its effective queue after config overrides.
    """
    reader = RecordReader(spark, input_dir)
    return capacity.compute_queue_peak_load(reader.sessions, reader.job_configs)


def resource_usage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up requested core-hours and GiB-hours by account and queue.

    Sessions reserve their resources even when idle, so chargeback is based on the requested amounts. ``grain``
    distinguishes account rows, queue subtotals and the grand total. Sessions whose memory size cannot be
    parsed are charged for cores only and counted in ``n_unsized``.
    """
    reader = RecordReader(spark, input_dir)
    return capacity.compute_resource_usage(reader.sessions, reader.job_configs)


def session_idle_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long each session held resources without running a statement.

    This shows the cost of keeping sessions open for reuse. Returns one row per session with a known lifetime,
    split into ``busy_us`` and ``idle_us``; overlapping statement time is counted once. ``longest_idle_us`` is
    the longest idle period, which shows the effect an idle timeout would have had.
    """
    reader = RecordReader(spark, input_dir)
    return capacity.compute_idle_time(
        reader.sessions, reader.statements, reader.statement_polls
    )
