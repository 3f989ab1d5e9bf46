"""Jobs that analyze and export the session inventory and recorded listings."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import listings, sessions, text_tables
from jobtrail.operators.ingest import (
    parse_session_pages,
    filter_readable_pages,
    filter_unreadable_pages,
)
from jobtrail.operators.runs import filter_by_command
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize


def session_list_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each recorded session listing as the aligned table its client displayed.

    Returns one row per line of each readable page: the header, a separator, then the sessions in listing order.
    Column widths are computed per page. An empty page renders as a single "no sessions" line.

    Writes ``printed_listings`` as text files and quarantines failed or malformed pages in
    ``unreadable_session_pages``.
    """
    pages = RecordReader(spark, input_dir).session_pages
    outputs = Outputs(spark, output_dir)
    parsed_df = materialize(parse_session_pages(pages.dropDuplicates(["page_id"])))
    outputs.write("unreadable_session_pages", filter_unreadable_pages(parsed_df))
    rendered_df = materialize(
        listings.printed_listings(filter_readable_pages(parsed_df))
    )
    outputs.write_text("printed_listings", listings.to_document(rendered_df))
    return listings.to_numbered_lines(rendered_df)


def fixed_width_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full session inventory as a fixed-width table sorted by session id.

    All lines have the same length, for tools that read columns by position. Returns one row per line, with the
    header as line 0.

    Writes the table to ``inventory_text`` (read the files in filename order) and the column widths to
    ``inventory_widths``.
    """
    cells = listings.format_session_listing(RecordReader(spark, input_dir).sessions)
    outputs = Outputs(spark, output_dir)
    widths_df = outputs.write(
        "inventory_widths", text_tables.compute_column_widths(cells, listings.HEADERS)
    )
    widths = dict(widths_df.select("column_name", "width").collect())
    lines = text_tables.format_aligned_table(
        cells, listings.HEADERS, widths, ["session_id"], listings.NO_SESSIONS_MESSAGE
    )
    outputs.write_text("inventory_text", lines.select("line"))
    return lines


def session_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each session in the inventory as the five string columns shown in a listing.

    Gateways report the application and user in several fields; the first populated one is used. Output values
    are never null.
    """
    return listings.format_session_listing(
        RecordReader(spark, input_dir).sessions
    ).select(*listings.HEADERS)


def column_widths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the column widths needed to render the full inventory.

    Returns one row per column. A single long value widens every line, so check this before an export.
    """
    return text_tables.compute_column_widths(
        session_listing(spark, input_dir), listings.HEADERS
    )


def listing_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive change events from consecutive listing snapshots of each gateway.

    Returns one row per listing and session that appeared, vanished or changed state. Unreadable pages are
    skipped so that a failed call is not mistaken for all sessions ending.
    """
    return listings.detect_listing_changes(
        RecordReader(spark, input_dir).spread("session_pages")
    )


def session_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each session as ready, terminal or pending.

    The client's state check is case-insensitive when waiting for a session but case-sensitive when reusing one.
    ``is_idle`` is therefore reported separately: an 'IDLE' session is ready but will not be reused.
    """
    return sessions.classify_session_health(RecordReader(spark, input_dir).sessions)


def sessions_owned_by(
    spark: SparkSession, input_dir: str, *, command: str = "logs"
) -> DataFrame:
    """Find all sessions owned by users who ran ``command`` ('logs' by default).

    Users who request logs are typically troubleshooting one of these sessions. Sessions are matched on owner,
    falling back to proxy user if there is no owner; names must match exactly.
    """
    records = RecordReader(spark, input_dir)
    users = sessions.get_run_usernames(
        filter_by_command(records.client_runs, command), records.job_configs
    )
    return sessions.filter_sessions_by_owner(records.sessions, users)


def latest_session_per_owner(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's latest session, which is the fallback for log requests.

    Gateways assign increasing ids, so the latest session is the one with the highest id, regardless of state.
    Returns one row per account, with its session count.
    """
    return sessions.get_latest_session_per_owner(
        RecordReader(spark, input_dir).sessions
    )


def resolve_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the target session of each log request without reading any logs.

    ``resolved_by`` is the first rule that yields an id: explicit (on the command line), forced (in code), saved
    (by an earlier run) or latest (for the configured user); otherwise unresolved.
    """
    records = RecordReader(spark, input_dir)
    return sessions.resolve_sessions(
        filter_by_command(records.client_runs, "logs"),
        records.job_configs,
        records.sessions,
    )


def account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into connected components of the owner/proxy user graph.

    Permissions propagate along these links, so an access review must cover each group as a whole. Returns one
    row per account. A group contains all accounts transitively linked by shared sessions and is named after its
    first member in sort order.
    """
    return sessions.find_account_groups(RecordReader(spark, input_dir).sessions)
