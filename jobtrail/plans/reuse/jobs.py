"""Jobs that track saved sessions and analyze session reuse."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import reuse
from jobtrail.operators.tables import split_by_range
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize
from jobtrail.stores.saved_sessions import SavedSessionStore


def saved_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the session ids that clients saved as text.

    A client treats an unreadable file as missing and silently opens a new session. Returns one row per run,
    with the id from the primary file, the id after falling back to the secondary file, and a ``damaged`` flag
    set if either file was corrupt.
    """
    return reuse.parse_saved_ids(RecordReader(spark, input_dir).client_runs)


def reuse_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine whether each job run can attach to its saved session or must create a new one.

    Attaching saves minutes, so it is useful to know what prevents it. Based on the current inventory, ``reason``
    is the first match among reuse_off, no_saved_id, not_found, terminal, not_idle and idle. Only idle allows
    attaching; ``save_new_id`` indicates whether a new session's id would be saved.
    """
    records = RecordReader(spark, input_dir)
    return reuse.decide_session_reuse(
        records.client_runs, records.job_configs, records.sessions
    )


def saved_session_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    upserts: int = 2
) -> DataFrame:
    """Upsert the saved session that each workspace would resume.

    Each entry reflects the workspace's latest run that opened a session. The id is saved once the session is
    ready; the entry is cleared if it never becomes ready or the run has reuse disabled. Runs are applied in
    ``upserts`` batches, so an interruption loses at most one batch. The result is independent of their order.

    Maintains ``saved_sessions``.
    """
    records = RecordReader(spark, input_dir)
    store = SavedSessionStore(Outputs(spark, output_dir))
    session_saves = materialize(
        reuse.get_session_saves(
            records.client_runs, records.job_configs, records.session_polls
        )
    )
    for batch_df in split_by_range(session_saves, "run_id", upserts):
        store.apply(batch_df)
    return store.read()


def abandoned_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find live sessions that a run abandoned because they were not idle.

    The run opens a new session without deleting the old one. Returns one row per abandoned session, flagged as
    ``leaked`` if it received no statement and was not deleted after it was last abandoned.
    """
    records = RecordReader(spark, input_dir)
    return reuse.find_abandoned_sessions(
        records.session_polls, records.statements, records.delete_responses
    )


def reuse_hit_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the session reuse hit rate by idle time.

    Attach attempts are bucketed by whole hours since the session's last statement (-1 if it had none), with one
    row per bucket. The point where ``hit_rate`` drops indicates the gateways' effective idle timeout.
    """
    records = RecordReader(spark, input_dir)
    return reuse.compute_reuse_hit_rate(records.session_polls, records.statements)


def reuse_savings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the daily wait time saved by session reuse.

    Compare this with the cost reported by ``session_idle_time``. Cold runs wait for a new session; warm runs do
    not. ``saved_s`` is the number of warm runs multiplied by the difference in mean start-to-submission latency
    between cold and warm runs.
    """
    records = RecordReader(spark, input_dir)
    return reuse.estimate_reuse_savings(
        records.client_runs, records.statements, records.session_polls
    )


def session_replacement_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each session back through the saved sessions it replaced.

    A run that fails to attach opens a replacement, so a high ``depth`` indicates a workspace that repeatedly
    loses its session. Returns one row per polled session, with its parent, the root of its chain and the number
    of sessions that share that root.
    """
    return reuse.build_replacement_chains(RecordReader(spark, input_dir).session_polls)
