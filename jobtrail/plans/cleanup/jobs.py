"""Session cleanup analysis jobs. They only read recorded responses and never send delete requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtrail.operators import cleanup, listing_coverage
from jobtrail.operators.ingest import filter_unreadable_pages
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize


def session_cleanup_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the delete outcome of every session targeted by a cleanup.

    A cleanup lists all sessions and deletes them one by one; it continues after a failed delete and may be
    interrupted. Returns one row per cleanup and listed session, with the best ``outcome`` across attempts:
    deleted, not_found, failed (with the last response body as ``detail``) or not_attempted.

    Writes ``cleanup_ledger``, ``targets_to_resume`` (sessions still to be deleted) and ``blind_cleanups``
    (cleanups whose listing was unreadable).
    """
    records = RecordReader(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    listings = cleanup.get_cleanup_listings(records.client_runs, records.session_pages)
    ledger = outputs.write(
        "cleanup_ledger", cleanup.cleanup_ledger(listings, records.delete_responses)
    )
    outputs.write(
        "targets_to_resume",
        ledger.filter(col("outcome").isin(*cleanup.OUTCOMES_TO_RESUME)),
    )
    outputs.write("blind_cleanups", filter_unreadable_pages(listings))
    return ledger


def cleanup_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the completion status of each cleanup.

    A cleanup reports success even if its deletes fail. Returns one row per 'clean' command, with listed session
    counts by outcome and a ``status``: complete, incomplete, nothing_listed or blind (no readable listing).
    """
    records = RecordReader(spark, input_dir)
    return cleanup.summarize_cleanups(
        records.client_runs, records.spread("session_pages"), records.delete_responses
    )


def delete_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each recorded delete response as deleted, not_found or failed.

    A missing session is equivalent to a deleted one, so only failures need attention and retain their response
    body as ``detail``. Returns one row per distinct response with a session id; each retry has its own row.
    """
    return cleanup.classify_delete_outcomes(
        RecordReader(spark, input_dir).delete_responses
    )


def sessions_remaining(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sessions that remain after applying the recorded deletes to the inventory.

    Inventory updates never remove sessions. This job excludes a session if any delete succeeded or found it
    missing, and returns the rest with their failed delete count in ``n_failed_deletes``.

    Writes the full records to ``remaining_sessions``; the input is not modified.
    """
    records = RecordReader(spark, input_dir)
    remaining_df = cleanup.get_remaining_sessions(
        records.sessions, records.delete_responses
    )
    stored_df = Outputs(spark, output_dir).write("remaining_sessions", remaining_df)
    return stored_df.select("session_id", "state", "n_failed_deletes")


def cleanup_casualties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statements interrupted by a cleanup.

    A cleanup deletes every listed session, including those in use. Returns one row per statement that was
    submitted before, and still polled after, the first successful delete of its session by a cleanup.
    ``running_us`` is the runtime lost, and ``same_workspace`` indicates whether the cleanup came from the
    statement's own workspace.
    """
    records = RecordReader(spark, input_dir)
    return cleanup.find_statements_interrupted_by_cleanup(
        records.client_runs,
        records.delete_responses,
        records.statements,
        records.statement_polls,
    )


def orphaned_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sessions that were opened but neither saved nor closed.

    No client tracks their ids, so they hold resources until a gateway or a cleanup terminates them. With reuse
    enabled, a run orphans a session when it stops waiting for startup (never_saved); otherwise, when its delete
    fails (close_failed) or is not sent (never_closed). Excludes sessions that a poll or a delete response shows
    to have ended.
    """
    records = RecordReader(spark, input_dir)
    return cleanup.find_orphaned_sessions(
        records.client_runs,
        records.job_configs,
        records.session_polls,
        records.delete_responses,
    )


def truncated_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = listing_coverage.CLIENT_PAGE_SIZE,
) -> DataFrame:
    """Find listings with fewer sessions than the gateway's total, which cause a cleanup to miss sessions.

    Returns one row per truncated page, with the missing session count in ``n_unreached``. The ``reason`` is
    unusable_entries if there are enough entries but some have missing or duplicate ids, client_limit if the page
    reaches the ``page_size`` that clients request, and short_page otherwise.

    Writes ``truncated_listings``. Pages that are unreadable or report no total go to ``unjudged_listings``.
    """
    records = RecordReader(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    coverage_df = materialize(
        listing_coverage.measure_listings(
            session_pages=records.session_pages, crowded_pages=records.crowded_pages
        )
    )
    outputs.write("unjudged_listings", listing_coverage.unjudged_listings(coverage_df))
    truncated_df = listing_coverage.find_incomplete_listings(
        coverage_df, records.client_runs, page_size
    )
    return outputs.write("truncated_listings", truncated_df)
