"""Tests for streaming tables with late-arriving data, restarts and replayed batches."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from jobtrail.plans import get_reference_sql
from jobtrail.plans.streams import jobs as streams
from jobtrail.sources import stored
from jobtrail.sources.catalog import from_rows
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.streaming.feeds import read_table_stream
from jobtrail.streaming.history import (
    SESSIONS_PER_BUCKET,
    BucketedHistory,
    compute_batch_scope,
)
from jobtrail.streaming.logs import LiveLogTable, LogAlerts
from jobtrail.streaming.runs import RunBursts
from jobtrail.streaming.sessions import LiveSessions, StartupOutcomes
from jobtrail.streaming.statements import (
    PollErrorWindows,
    StatementDeadlines,
    StatementOutcomes,
)
from tests.awkward import to_arrow_table, write_tables
from tests.compare import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)

STREAMING_JOBS = {
    StatementOutcomes: streams.statement_outcomes_stream,
    StartupOutcomes: streams.startup_outcomes_stream,
    LiveSessions: streams.live_sessions_stream,
    LiveLogTable: streams.log_follow_stream,
    StatementDeadlines: streams.statement_deadline_stream,
    PollErrorWindows: streams.poll_error_windows_stream,
    LogAlerts: streams.log_alerts_stream,
    RunBursts: streams.run_bursts_stream,
}


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 4) + timedelta(seconds=seconds)


def write_input_batch(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = input_dir / "unfinished"
    pq.write_table(to_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_single_file_source_is_split_into_batches_and_must_not_change(
    spark, awkward_rows, tmp_path
):
    runs = awkward_rows["client_runs"]
    output_dir = tmp_path / "output"
    input_dir = write_tables(tmp_path / "first", client_runs=runs[:100])
    bursts = to_sorted_tuples(streams.run_bursts_stream(spark, input_dir, output_dir))
    assert (
        to_sorted_tuples(streams.run_bursts_stream(spark, input_dir, output_dir))
        == bursts
    )
    assert Outputs(spark, output_dir).table("run_bursts").write_count() == 3
    with pytest.raises(ValueError, match="has changed"):
        streams.run_bursts_stream(
            spark, write_tables(tmp_path / "second", client_runs=runs), output_dir
        )


def test_restart_with_different_parameters_is_rejected(spark, empty_dir, tmp_path):
    streams.run_bursts_stream(spark, empty_dir, tmp_path)
    with pytest.raises(ValueError, match="begun with gap_s-600"):
        streams.run_bursts_stream(spark, empty_dir, tmp_path, gap_s=60)


def test_partitioned_input_is_read_with_declared_columns_only(
    spark, awkward_dir, awkward_rows, tmp_path
):
    for day in (0, 1):
        partition_dir = tmp_path / "input" / "log_pages.parquet" / f"day={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table("log_pages", awkward_rows["log_pages"][day::2]),
            partition_dir / "0.parquet",
        )
    assert "day" not in RecordReader(spark, str(tmp_path / "input")).log_pages.columns
    logs_df = streams.log_follow_stream(spark, str(tmp_path / "input"))
    assert_tables_equal(
        logs_df, run_sql(awkward_dir, get_reference_sql(streams.log_follow_stream))
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    def write_run(seconds: int) -> None:
        write_input_batch(
            tmp_path,
            "client_runs",
            [{"workspace": "w", "command": "run", "started_at": at(seconds)}],
        )

    outputs = Outputs(spark, tmp_path / "output")
    bursts = RunBursts(outputs)
    write_run(0)
    query = bursts.start(
        read_table_stream(
            RecordReader(spark, str(tmp_path)), "client_runs", outputs, is_endless=True
        ),
        interval_s=1,
    )
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(bursts.read().select("n_runs")) == [(1,)]
        write_run(60)
        query.processAllAvailable()
        assert to_sorted_tuples(bursts.read().select("n_runs")) == [(2,)]
    finally:
        query.stop()


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path)


def collect_batch_snapshots(live_table, *batches) -> list[list[tuple]]:
    """Apply the batches and return a table snapshot after each. A batch is a tuple with one DataFrame per input."""
    snapshots = []
    for batch_id, input_dfs in enumerate(batches):
        live_table.apply(live_table.changes(*input_dfs), batch_id)
        snapshots.append(to_sorted_tuples(live_table.read()))
    return snapshots


def test_batch_with_late_row_and_outlier_id_reads_only_affected_buckets(spark, outputs):
    schema = "session_id bigint, second bigint"
    seconds_per_hour = 3600
    history = BucketedHistory(outputs, "events", schema)

    def append_and_read_history(batch_id: int, *rows: tuple):
        batch_df = history.add(from_rows(spark, rows, schema), batch_id)
        return history.read(
            compute_batch_scope(
                batch_df, second=(col("second") - 60, col("second") + 60)
            )
        )

    # Session 1 is active all day. Each hour adds a new session in a separate bucket.
    for hour in range(24):
        append_and_read_history(
            hour,
            (1, hour * seconds_per_hour),
            ((hour + 1) * SESSIONS_PER_BUCKET, hour * seconds_per_hour),
        )
    current_row = (24 * SESSIONS_PER_BUCKET, 23 * seconds_per_hour + 5)
    late_row = (SESSIONS_PER_BUCKET, 5)
    outlier_row = (1, 23 * seconds_per_hour + 5)
    scoped_df = append_and_read_history(24, current_row, late_row, outlier_row)
    folders = {Path(file).parent for file in scoped_df.inputFiles()}
    assert Counter(folder.parent.name for folder in folders) == {
        "bucket=0": 10,
        "bucket=1": 2,
        "bucket=24": 2,
    }
    assert to_sorted_tuples(scoped_df) == sorted(
        (key, second - offset_s)
        for key, second in (current_row, late_row, outlier_row)
        for offset_s in (0, 5)
    )
    assert "GreaterThanOrEqual(second," in get_physical_plan(scoped_df)
    assert len(outputs.obsolete_folders()) == stored.COMPACTION_FAN_IN


def test_late_first_poll_retracts_timeout(table, outputs):
    def make_batch(*rows):
        wait_polls = [(1, "wait", "starting", *row) for row in rows]
        return (table("session_polls", "session_id phase state seq ts", *wait_polls),)

    snapshots = collect_batch_snapshots(
        StartupOutcomes(outputs),
        make_batch((1, at(0)), (2, at(901))),
        make_batch((0, at(100))),
        make_batch(),
    )
    assert snapshots == [[(1, "timeout", 2, 901_000_000)], [], []]


def test_late_run_merges_two_bursts(table, outputs):
    def make_batch(*seconds):
        return (
            table(
                "client_runs",
                "workspace command started_at",
                *[("w", "run", at(s)) for s in seconds],
            ),
        )

    initial_bursts, merged_bursts = collect_batch_snapshots(
        RunBursts(outputs), make_batch(-9000, 0, 1200), make_batch(600)
    )
    assert [burst[1:4] for burst in initial_bursts] == [
        (at(s), at(s), 1) for s in (-9000, 0, 1200)
    ]
    assert [burst[1:4] for burst in merged_bursts] == [
        (at(-9000), at(-9000), 1),
        (at(0), at(1200), 3),
    ]


def test_late_error_updates_only_alerts_at_or_after_its_event_time(table, outputs):
    def make_batch(*seconds):
        error_lines = [(1, s, at(s), "d t ERROR") for s in seconds]
        return (
            table("session_logs", "session_id line_no logged_at line", *error_lines),
        )

    snapshots = collect_batch_snapshots(
        LogAlerts(outputs),
        make_batch(0, 1400, 1700, 2100),
        make_batch(1000),
        make_batch(2299),
        make_batch(2300),
    )
    assert [
        [(line_no, n_errors) for _, line_no, _, _, n_errors in snapshot]
        for snapshot in snapshots
    ] == [
        [(0, 1), (1400, 2), (2100, 1)],
        [(0, 1), (1000, 2), (1700, 2)],
        [(0, 1), (1000, 2), (1700, 3)],
        [(0, 1), (1000, 2), (1700, 3), (2300, 1)],
    ]


def test_poll_matches_statement_regardless_of_arrival_order(table, outputs):
    def make_batch(submitted_ids: list[int], completed_ids: list[int]):
        completed_payload = json.dumps({"state": "available"})
        return (
            table(
                "statements",
                "session_id statement_id run_id submitted_at",
                *[(1, n, n, at(0)) for n in submitted_ids],
            ),
            table(
                "statement_polls",
                "session_id statement_id ts payload",
                *[(1, n, at(900), completed_payload) for n in completed_ids],
            ),
        )

    deadlines = StatementDeadlines(outputs)
    *_, final_snapshot = collect_batch_snapshots(
        deadlines, make_batch([], [1]), make_batch([1, 2, 3], []), make_batch([], [2])
    )
    assert final_snapshot == [
        (1, 1, 1, 900_000_000, False),
        (1, 2, 2, 900_000_000, False),
        (1, 3, 3, None, True),
    ]
    assert deadlines.read(as_of=at(900)).filter("overdue").isEmpty()


def test_windows_deduplicate_polls_and_exclude_late_arrivals(table, outputs):
    def make_batch(*rows):
        columns = "session_id statement_id seq ts received_at http_status"
        return (
            table(
                "statement_polls",
                columns,
                *[(1, 1, seq, at(s), at(s + delay), 500) for seq, s, delay in rows],
            ),
        )

    windows = PollErrorWindows(outputs)
    late_poll = (2, 10, 601)
    *_, final_snapshot = collect_batch_snapshots(
        windows,
        make_batch((0, 0, 600), late_poll),
        make_batch((1, 899, 0)),
        make_batch((0, 0, 600), late_poll),
    )
    assert final_snapshot == [
        (at(s), n, n, n == 2)
        for s, n in [(-600, 1), (-300, 1), (0, 2), (300, 1), (600, 1)]
    ]
    assert to_sorted_tuples(windows.late_polls.read().select("seq")) == [(2,)]


def test_partial_line_is_updated_and_not_reverted_by_stale_or_malformed_pages(
    table, outputs
):
    def make_batch(page_id: int, payload: str):
        columns = "page_id session_id first_line fetched_at http_status payload"
        return (
            table("log_pages", columns, (page_id, 1, 0, at(page_id), 200, payload)),
        )

    log_table = LiveLogTable(outputs)
    partial_line_batch = make_batch(1, '{"log":["sta"]}')
    snapshots = collect_batch_snapshots(
        log_table,
        partial_line_batch,
        make_batch(2, '{"log":["started"]}'),
        partial_line_batch,
        make_batch(3, '{"log":["cut'),
    )
    assert [line for ((_, _, line, _),) in snapshots] == [
        "sta",
        "started",
        "started",
        "started",
    ]
    assert to_sorted_tuples(
        log_table.quarantine.read().select("page_id", "problem")
    ) == [(3, "malformed")]
