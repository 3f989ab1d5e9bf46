"""Test the jobs' side outputs and how reruns affect them."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobtrail.plans import get_reference_sql
from jobtrail.plans.cleanup import jobs as cleanup
from jobtrail.plans.configs import jobs as configs
from jobtrail.plans.ingest import jobs as ingest
from jobtrail.plans.reuse import jobs as reuse
from jobtrail.plans.runs import jobs as runs
from jobtrail.plans.sessions import jobs as sessions
from jobtrail.plans.tables import jobs as tables
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.stored import StoredTable
from jobtrail.stores.inventory import SessionInventory
from jobtrail.stores.log_archive import LogArchive
from tests.awkward import write_tables
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples


@pytest.fixture
def output(spark, tmp_path):
    """Read a table from the job's output directory as a downstream consumer would."""
    return lambda name: StoredTable(spark, tmp_path / name).read()


@pytest.fixture
def output_text(spark, tmp_path):
    """Read an output's text part files, concatenated in filename order."""

    def read(name: str) -> str:
        (output_dir,) = StoredTable(spark, tmp_path / name).folders()
        return "".join(
            file.read_text(encoding="utf-8")
            for file in sorted(Path(output_dir).glob("part-*"))
        )

    return read


def find_unreadable_pages(input_dir: str, table_expr: str) -> list[tuple]:
    is_readable = "coalesce(http_status = 200 AND json_valid(payload), false)"
    return to_sorted_tuples(
        run_sql(
            input_dir,
            f"SELECT DISTINCT page_id, payload FROM {table_expr} WHERE NOT {is_readable}",
        )
    )


def test_run_report_overwrites_output_and_writes_follow_up_tables(
    spark, sample_dir, awkward_dir, tmp_path, output
):
    runs.job_run_report(spark, sample_dir, tmp_path)
    runs.job_run_report(spark, awkward_dir, tmp_path)
    report_sql = f"({get_reference_sql(runs.job_run_report)})"
    assert_tables_equal(
        output("run_report").drop("reuse_session"), run_sql(awkward_dir, report_sql)
    )
    to_diagnose_sql = f"""SELECT session_id, run_id, result FROM {report_sql}
        WHERE result IN ('failed', 'aborted', 'startup_failed')"""
    assert_tables_equal(
        output("sessions_to_diagnose"), run_sql(awkward_dir, to_diagnose_sql)
    )
    to_close_sql = f"""SELECT session_id, run_id FROM {report_sql}
        JOIN client_runs USING (run_id) JOIN job_configs USING (config_id)
        WHERE NOT reuse_session AND session_id IS NOT NULL"""
    assert_tables_equal(output("sessions_to_close"), run_sql(awkward_dir, to_close_sql))


def test_invalid_configs_are_written_separately(spark, sample_dir, tmp_path, output):
    configs.config_load_job(spark, sample_dir, tmp_path)
    assert to_sorted_tuples(output("valid_configs").select("verdict").distinct()) == [
        ("valid",)
    ]
    verdicts = {
        verdict
        for (verdict,) in to_sorted_tuples(output("invalid_configs").select("verdict"))
    }
    assert verdicts == {
        "unknown_key",
        "bad_endpoint",
        "unsupported_auth",
        "missing_credentials",
    }


def test_requests_are_exported_as_json_lines(spark, awkward_dir, tmp_path, output_text):
    requests = {
        key: json.loads(text)
        for key, text in to_sorted_tuples(
            configs.session_requests(spark, awkward_dir, tmp_path)
        )
    }
    exported = [
        json.loads(line) for line in output_text("session_requests").split("\n")[:-1]
    ]
    assert {line["config_id"]: line["request"] for line in exported} == requests


@pytest.mark.parametrize(
    ("job", "pages"),
    [
        (ingest.sessions_from_json, "session_pages"),
        (sessions.session_list_job, "session_pages"),
        (ingest.logs_from_json, "log_pages"),
    ],
)
def test_unreadable_pages_are_quarantined_with_their_payload(
    spark, awkward_dir, tmp_path, output, job, pages
):
    job(spark, awkward_dir, tmp_path)
    quarantine_df = output(f"unreadable_{pages}")
    assert to_sorted_tuples(
        quarantine_df.select("page_id", "payload")
    ) == find_unreadable_pages(awkward_dir, pages)
    assert to_sorted_tuples(quarantine_df.select("problem").distinct()) == [
        ("http_error",),
        ("malformed",),
        ("no_answer",),
    ]


@pytest.mark.parametrize(
    ("job", "store", "pages"),
    [
        (ingest.session_inventory_upsert, SessionInventory, "session_pages"),
        (ingest.log_archive_merge, LogArchive, "log_pages"),
    ],
)
def test_store_deduplicates_quarantined_pages_across_merges(
    spark, awkward_dir, awkward_rows, tmp_path, job, store, pages
):
    for name, batch in {
        "first": awkward_rows[pages][:40],
        "second": awkward_rows[pages][20:],
    }.items():
        job(spark, write_tables(tmp_path / name, **{pages: batch}), tmp_path / "output")
    quarantine_df = store(Outputs(spark, tmp_path / "output")).quarantine.read()
    assert to_sorted_tuples(
        quarantine_df.select("page_id", "payload")
    ) == find_unreadable_pages(awkward_dir, pages)
    assert to_sorted_tuples(quarantine_df.select("problem").distinct()) == [
        ("http_error",),
        ("malformed",),
        ("no_answer",),
    ]


def test_unreadable_polls_are_quarantined_with_their_payload(
    spark, awkward_dir, tmp_path, output
):
    ingest.statements_from_json(spark, awkward_dir, tmp_path)
    json_type_expr = "json_type(CASE WHEN json_valid(payload) THEN payload END)"
    expected_sql = f"SELECT DISTINCT * FROM statement_polls WHERE {json_type_expr} IS DISTINCT FROM 'OBJECT'"
    assert_tables_equal(output("unreadable_polls"), run_sql(awkward_dir, expected_sql))


def test_printed_listings_keep_page_lines_contiguous_and_ordered(
    spark, awkward_dir, tmp_path, output_text
):
    lines = to_sorted_tuples(sessions.session_list_job(spark, awkward_dir, tmp_path))
    pages = [
        page.split("\n")[:-1]
        for page in output_text("printed_listings").split("# page ")[1:]
    ]
    assert (
        sorted(
            (int(page_id), *numbered_line)
            for page_id, *page in pages
            for numbered_line in enumerate(page)
        )
        == lines
    )


def test_export_preserves_order_across_part_files(
    spark, sample_dir, tmp_path, output, output_text, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = to_sorted_tuples(sessions.fixed_width_export(spark, sample_dir, tmp_path))
    assert len(list(tmp_path.glob("inventory_text/*/part-*"))) > 2
    assert output_text("inventory_text") == "".join(f"{line}\n" for _, line in lines)
    assert_tables_equal(
        output("inventory_widths"),
        run_sql(sample_dir, get_reference_sql(sessions.column_widths)),
    )


def test_cleanup_writes_remaining_targets_and_unreadable_listings(
    spark, awkward_dir, tmp_path, output
):
    ledger = to_sorted_tuples(cleanup.session_cleanup_job(spark, awkward_dir, tmp_path))
    assert to_sorted_tuples(output("targets_to_resume")) == [
        row for row in ledger if row[2] in ("failed", "not_attempted")
    ]
    cleanup_pages_sql = "(SELECT * FROM session_pages JOIN client_runs USING (run_id) WHERE command = 'clean')"
    assert (
        to_sorted_tuples(output("blind_cleanups").select("page_id", "payload"))
        == find_unreadable_pages(awkward_dir, cleanup_pages_sql)
        != []
    )


def test_rows_with_id_outside_int32_range_are_rejected(
    spark, awkward_dir, tmp_path, output
):
    tables.parquet_table_job(spark, awkward_dir, tmp_path)
    out_of_range_sql = (
        "SELECT * FROM staged_rows WHERE id NOT BETWEEN -2147483648 AND 2147483647"
    )
    assert_tables_equal(output("rejected_rows"), run_sql(awkward_dir, out_of_range_sql))


@pytest.mark.parametrize(
    "job",
    [
        ingest.session_inventory_upsert,
        ingest.log_archive_merge,
        reuse.saved_session_store,
        tables.table_insert,
    ],
)
def test_rerun_completes_interrupted_job_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_append = StoredTable.append

    def append_and_interrupt(table, *args):
        original_append(table, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "append", append_and_interrupt)
        job(spark, awkward_dir, tmp_path)
    expected = run_sql(awkward_dir, get_reference_sql(job))
    assert_tables_equal(job(spark, awkward_dir, tmp_path), expected)
    assert_tables_equal(job(spark, awkward_dir, tmp_path), expected)


def test_late_arriving_runs_do_not_restore_stale_saved_session(
    spark, awkward_dir, awkward_rows, tmp_path
):
    sorted_runs = sorted(awkward_rows["client_runs"], key=lambda run: run["started_at"])
    for name, batch in {"newer": sorted_runs[200:], "older": sorted_runs[:200]}.items():
        input_dir = write_tables(
            tmp_path / name, **{**awkward_rows, "client_runs": batch}
        )
        store_df = reuse.saved_session_store(spark, input_dir, tmp_path / "output")
    assert_tables_equal(
        store_df, run_sql(awkward_dir, get_reference_sql(reuse.saved_session_store))
    )


def test_external_reader_finds_current_report_after_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        runs.job_run_report(spark, awkward_dir, tmp_path)
    table_path = tmp_path / "run_report"
    current_dirs = json.loads((table_path / "_current.json").read_text())["folders"]
    stored_ids = [
        run_id
        for name in current_dirs
        for run_id in pq.read_table(table_path / name)["run_id"].to_pylist()
    ]
    assert sorted(stored_ids) == sorted(
        run_sql(awkward_dir, get_reference_sql(runs.job_run_report))[
            "run_id"
        ].to_pylist()
    )
