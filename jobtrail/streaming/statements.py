"""Streaming tables for statements."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, lit

from jobtrail.functions.times import timestamp_ntz_literal, get_time_bucket
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.monitoring import (
    SLIDE_S,
    WINDOW_S,
    is_late,
    poll_error_windows,
    poll_sets,
)
from jobtrail.operators.statements import (
    compute_response_latencies,
    filter_terminal_polls,
    get_first_outcomes,
)
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import STATEMENT_KEY, TABLE_SCHEMAS
from jobtrail.streaming.history import BucketedHistory, compute_batch_scope
from jobtrail.streaming.live_table import LiveTable, bounds, to_epoch_seconds

STATEMENT_DEADLINE_S = 900


class StatementOutcomes(LiveTable):
    """One outcome per statement. A late poll with a lower ``seq`` replaces it; one with a higher ``seq`` never does."""

    inputs = ("statement_polls",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        columns = """session_id bigint, statement_id bigint, outcome string, seq bigint,
            output_text string, ename string, evalue string"""
        self._verdicts = outputs.keyed_table(
            "statement_verdicts", columns, STATEMENT_KEY, [asc("seq")]
        )

    def changes(self, statement_polls: DataFrame) -> DataFrame:
        return filter_terminal_polls(statement_polls).select(self.read().columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._verdicts.upsert(
            get_first_outcomes(batch, "outcome", "output_text", "ename", "evalue"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()


class StatementDeadlines(LiveTable):
    """Every submitted statement, with its latency if it reached an outcome within ``deadline_s`` seconds.

    Submissions and terminal polls are both persisted, since either may arrive first. A batch is joined
    only with its own sessions' events that fall within ``deadline_s`` of its time range.
    """

    inputs = ("statements", "statement_polls")

    def __init__(self, outputs: Outputs, deadline_s: int = STATEMENT_DEADLINE_S):
        super().__init__(outputs, deadline_s=deadline_s, **BucketedHistory.layout)
        self._deadline_s = deadline_s
        id_columns = "session_id bigint, statement_id bigint, run_id bigint"
        self._events = BucketedHistory(
            outputs,
            "statement_events",
            f"{id_columns}, ts timestamp_ntz, second bigint",
        )
        self._deadlines = outputs.keyed_table(
            "statement_deadlines",
            f"{id_columns}, deadline timestamp_ntz, latency_us bigint",
            STATEMENT_KEY,
            [asc_nulls_last("latency_us")],
        )

    def changes(self, statements: DataFrame, statement_polls: DataFrame) -> DataFrame:
        submissions = statements.select(
            *STATEMENT_KEY, "run_id", col("submitted_at").alias("ts")
        )
        responses = filter_terminal_polls(statement_polls).select(*STATEMENT_KEY, "ts")
        return union_by_name(submissions, responses).withColumn(
            "second", to_epoch_seconds("ts")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self._events.add(batch.distinct(), batch_id)
        epoch_s = col("second")
        candidate_events = self._events.read(
            compute_batch_scope(
                new_events,
                second=(epoch_s - self._deadline_s, epoch_s + self._deadline_s),
            )
        )
        is_submission = col("run_id").isNotNull()
        submissions = candidate_events.filter(is_submission).select(
            *STATEMENT_KEY, "run_id", col("ts").alias("submitted_at")
        )
        affected_submissions = lookup_join(
            submissions,
            new_events.select(*STATEMENT_KEY).distinct(),
            STATEMENT_KEY,
            "left_semi",
        )
        responses = candidate_events.filter(~is_submission).select(*STATEMENT_KEY, "ts")
        self._deadlines.upsert(
            compute_response_latencies(
                affected_submissions, responses, self._deadline_s
            ),
            batch_id,
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Flag unanswered statements as ``overdue`` if their deadline is before ``as_of`` (UTC), or all if omitted."""
        is_past_deadline = (
            lit(True)
            if as_of is None
            else col("deadline") < timestamp_ntz_literal(as_of)
        )
        return (
            self._deadlines.read()
            .withColumn("overdue", col("latency_us").isNull() & is_past_deadline)
            .drop("deadline")
        )


class PollErrorWindows(LiveTable):
    """Poll and error counts per sliding window. Polls that reached the collector late go to ``late_polls`` instead.

    A duplicate may arrive any time after the original, so deduplication cannot be bounded by a watermark. Instead,
    each poll is stored as one bit in a bitmap, and the windows that a batch affects are recomputed from the bitmaps.
    """

    inputs = ("statement_polls",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.late_polls = outputs.keyed_table(
            "late_polls", TABLE_SCHEMAS["statement_polls"], [*STATEMENT_KEY, "seq"]
        )
        self._sets = outputs.state_table(
            "poll_sets",
            "session_id bigint, statement_id bigint, slide bigint, word bigint, mask bigint, failed bigint",
        )
        self._windows = outputs.keyed_table(
            "poll_error_windows",
            "window_start timestamp_ntz, n_polls bigint, n_errors bigint, alarm boolean",
            ["window_start"],
        )

    def changes(self, statement_polls: DataFrame) -> DataFrame:
        return statement_polls

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.late_polls.upsert(batch.filter(is_late()), batch_id)
        new_bitmaps = self._sets.append(poll_sets(batch.filter(~is_late())), batch_id)
        min_slide, max_slide = bounds(new_bitmaps, "slide")
        overlap = WINDOW_S // SLIDE_S - 1
        candidate_bitmaps = self._sets.read().filter(
            col("slide").between(min_slide - overlap, max_slide + overlap)
        )
        is_affected = get_time_bucket(col("window_start"), SLIDE_S).between(
            min_slide - overlap, max_slide
        )
        self._windows.upsert(
            poll_error_windows(candidate_bitmaps).filter(is_affected), batch_id
        )

    def read(self) -> DataFrame:
        return self._windows.read()
