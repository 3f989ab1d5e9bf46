"""Streaming tables for logs."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from jobtrail.functions.times import seconds
from jobtrail.operators.alerts import ALERT_WINDOW_S, group_errors_into_alerts
from jobtrail.operators.ingest import fetched_lines, get_latest_lines, parse_log_pages
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.log_errors import error_lines
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import LINE_KEY, TABLE_SCHEMAS
from jobtrail.sources.scratch import materialize
from jobtrail.stores.quarantine import PageQuarantine
from jobtrail.streaming.history import BucketedHistory, compute_batch_scope
from jobtrail.streaming.live_table import LiveTable, to_epoch_seconds


class LiveLogTable(LiveTable):
    """Deduplicated log lines, each from its most recently fetched page. Unreadable pages go to ``quarantine``."""

    inputs = ("log_pages",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.quarantine = PageQuarantine(
            outputs, "followed_log_quarantine", "log_pages"
        )
        self._lines = outputs.keyed_table(
            "followed_log",
            "session_id bigint, line_no bigint, line string, page_id bigint, fetched_at timestamp_ntz",
            LINE_KEY,
            [desc("fetched_at"), desc("page_id")],
        )

    def changes(self, log_pages: DataFrame) -> DataFrame:
        return log_pages

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_pages = materialize(parse_log_pages(batch))
        self.quarantine.take_from(parsed_pages, batch_id)
        self._lines.upsert(get_latest_lines(fetched_lines(parsed_pages)), batch_id)

    def read(self) -> DataFrame:
        return self._lines.read().drop("fetched_at")


class LogAlerts(LiveTable):
    """Alerts opened by error lines, each grouping the session's errors over the next ``span_s`` seconds.

    A late error can shift every later alert, but none that expired before it. A session's alerts are
    therefore recomputed only from the one that was open at its earliest new error.
    """

    inputs = ("session_logs",)

    def __init__(self, outputs: Outputs, span_s: int = ALERT_WINDOW_S):
        super().__init__(outputs, span_s=span_s, **BucketedHistory.layout)
        self._span_s = span_s
        self._errors = BucketedHistory(
            outputs, "error_lines", f"{TABLE_SCHEMAS['session_logs']}, second bigint"
        )
        self._alerts = outputs.keyed_table(
            "log_alerts",
            "session_id bigint, line_no bigint, opened_at timestamp_ntz, line string, n_errors bigint, second bigint",
            ["session_id", "second"],
        )

    def changes(self, logs: DataFrame) -> DataFrame:
        return error_lines(logs).withColumn("second", to_epoch_seconds("logged_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_errors = self._errors.add(batch.distinct(), batch_id)
        scope = compute_batch_scope(
            new_errors, second=(col("second") - self._span_s, lit(sys.maxsize))
        )
        first_error_times = new_errors.groupBy("session_id").agg(
            F.min("logged_at").alias("since")
        )
        stale_alerts = lookup_join(
            self._alerts.read().filter(scope.condition),
            first_error_times,
            "session_id",
            "inner",
        ).filter(col("opened_at") + seconds(self._span_s) > col("since"))
        candidate_starts = first_error_times.union(
            stale_alerts.select("session_id", "opened_at")
        )
        recompute_starts = candidate_starts.groupBy("session_id").agg(
            F.min("since").alias("since")
        )
        errors = lookup_join(
            self._errors.read(scope), recompute_starts, "session_id", "inner"
        )
        new_alerts = group_errors_into_alerts(
            materialize(errors.filter(col("logged_at") >= col("since"))), self._span_s
        )
        self._alerts.exchange(
            stale_alerts,
            new_alerts.withColumn("second", to_epoch_seconds("opened_at")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("second")
