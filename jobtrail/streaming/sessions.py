"""Streaming tables for sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lower, struct

from jobtrail.functions import states
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.number_sets import deduplicate_by_word
from jobtrail.operators.startup import (
    STARTUP_TIMEOUT_S,
    compute_startup_outcomes,
    wait_polls,
)
from jobtrail.sources.outputs import Outputs
from jobtrail.streaming.history import BucketedHistory, compute_batch_scope
from jobtrail.streaming.live_table import LiveTable


class StartupOutcomes(LiveTable):
    """The startup outcome of each new session that a poll has shown to be ready, terminal or timed out.

    A late first poll shifts the start time, which can cause or retract a timeout. The wait polls are
    therefore persisted, and outcomes are recomputed for the sessions in each batch.
    """

    inputs = ("session_polls",)

    def __init__(self, outputs: Outputs, timeout_s: int = STARTUP_TIMEOUT_S):
        super().__init__(outputs, timeout_s=timeout_s, **BucketedHistory.layout)
        self._timeout_s = timeout_s
        self._polls = BucketedHistory(
            outputs,
            "wait_polls",
            "session_id bigint, seq bigint, phase string, ts timestamp_ntz, state string",
        )
        self._verdicts = outputs.keyed_table(
            "startup_verdicts",
            "session_id bigint, outcome string, seq bigint, elapsed_us bigint",
            ["session_id"],
        )

    def changes(self, session_polls: DataFrame) -> DataFrame:
        return wait_polls(session_polls).select(
            "session_id", "seq", "phase", "ts", "state"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_polls = self._polls.add(
            deduplicate_by_word(batch, ["session_id"], "seq").drop("word"), batch_id
        )
        candidate_polls = self._polls.read(compute_batch_scope(new_polls))
        affected_polls = lookup_join(
            candidate_polls,
            new_polls.select("session_id").distinct(),
            "session_id",
            "left_semi",
        )
        outcomes = compute_startup_outcomes(affected_polls, self._timeout_s)
        self._verdicts.upsert(
            outcomes, batch_id, delete_where=col("outcome") == "pending"
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()


class LiveSessions(LiveTable):
    """The sessions that are neither ended nor deleted, with their latest known state.

    A streaming aggregation keeps one small state row per session and emits the rows that changed.
    """

    inputs = ("session_polls", "delete_responses")
    output_mode = "update"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self._sessions = outputs.keyed_table(
            "live_sessions",
            "session_id bigint, state string, seq bigint, seen_at timestamp_ntz",
            ["session_id"],
        )

    def changes(self, session_polls: DataFrame, deletes: DataFrame) -> DataFrame:
        state = col("state")
        status = col("http_status")
        is_missing = status.eqNullSafe(states.HTTP_NOT_FOUND)
        observation = struct(
            "seq",
            lower(state).alias("state"),
            col("ts").alias("seen_at"),
            (is_missing | states.is_terminal(state)).alias("has_ended"),
        )
        events = union_by_name(
            session_polls.filter(is_missing | (state != "")).select(
                "session_id", observation.alias("sighting")
            ),
            deletes.filter(
                states.is_gone(status) & col("session_id").isNotNull()
            ).select("session_id"),
        )
        return (
            events.groupBy("session_id")
            .agg(
                F.max("sighting").alias("latest"),
                bool_or(col("sighting").isNull()).alias("was_deleted"),
            )
            .select("session_id", "latest.*", "was_deleted")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self._sessions.write_count():
            # The state store commits a batch only when its rows are consumed, even if they were already written.
            batch.write.format("noop").mode("append").save()
        self._sessions.upsert(
            batch, batch_id, delete_where=col("was_deleted") | col("has_ended")
        )

    def read(self) -> DataFrame:
        return self._sessions.read()
