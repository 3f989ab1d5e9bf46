"""Parse recorded JSON responses into typed rows.

Parsing does not shuffle, so duplicate responses produce duplicate rows. Callers that aggregate are
unaffected; other callers must deduplicate their input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, posexplode, struct, when

from jobtrail.functions import payloads, states
from jobtrail.functions.text import null_to_empty
from jobtrail.sources.schemas import (
    LOG_PAGE_FIELDS,
    SESSION_PAGE_FIELDS,
    STATEMENT_FIELDS,
)

# Maps output column names to JSON field paths in a session listing entry.
SESSION_FIELDS = {
    "session_id": "id",
    "state": "state",
    "kind": "kind",
    "app_id": "appId",
    "info_app_id": "appInfo.applicationId",
    "owner_name": "owner",
    "proxy_user": "proxyUser",
    "proxy_user_name": "proxyUserName",
}


def _with_parsed_body(responses: DataFrame, payload: Column, fields: str) -> DataFrame:
    """Parse ``payload`` and add ``is_whole`` and ``body``.

    The optimizer inlines a projected expression into every filter that references it. A generator acts as an
    optimization barrier, so exploding a single-element array ensures that each payload is parsed only once.
    """
    decoded = col("_decoded")
    return (
        responses.withColumn(
            "_decoded", explode(array(payloads.decode(payload, fields)))
        )
        .withColumns(
            {"is_whole": payloads.is_whole(decoded), "body": payloads.body(decoded)}
        )
        .drop("_decoded")
    )


def parse_pages(pages: DataFrame, fields: str) -> DataFrame:
    """Parse each page into ``body``. Unreadable pages keep their raw ``payload`` and get a ``problem``.

    A readable page has status 200 and fully valid JSON; otherwise the problem is no_answer, http_error or malformed.
    Jobs that need both readable and unreadable pages should materialize the result to avoid parsing twice.
    """
    status = col("http_status")
    is_valid_json = col("is_whole")
    problem = when(status.isNull(), "no_answer").when(
        status != states.HTTP_OK, "http_error"
    )
    error_cols = {
        "payload": when(~is_valid_json, col("payload")),
        "problem": problem.when(~is_valid_json, "malformed"),
    }
    parsed_pages = _with_parsed_body(
        pages, when(status == states.HTTP_OK, col("payload")), fields
    )
    return parsed_pages.withColumns(error_cols).drop("is_whole")


def parse_session_pages(session_pages: DataFrame) -> DataFrame:
    return parse_pages(session_pages, SESSION_PAGE_FIELDS)


def parse_log_pages(log_pages: DataFrame) -> DataFrame:
    return parse_pages(log_pages, LOG_PAGE_FIELDS)


def filter_readable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages from `parse_pages` whose ``body`` was parsed successfully."""
    return parsed_pages.filter(col("problem").isNull()).drop("payload", "problem")


def filter_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages from `parse_pages` that have a ``problem``, deduplicated by ``page_id``."""
    return (
        parsed_pages.filter(col("problem").isNotNull())
        .drop("body")
        .dropDuplicates(["page_id"])
    )


def listed_sessions(parsed_pages: DataFrame) -> DataFrame:
    """Explode readable pages from `parse_session_pages` into one row per non-null entry, with a zero-based ``pos``."""
    page_cols = ["run_id", "gateway", "fetched_at"]
    entries = filter_readable_pages(parsed_pages).select(
        "page_id", *page_cols, posexplode("body.sessions").alias("pos", "entry")
    )
    fields = [col(f"entry.{path}").alias(name) for name, path in SESSION_FIELDS.items()]
    return entries.filter(col("entry").isNotNull()).select(
        "page_id", "pos", *page_cols, *fields
    )


def fetched_lines(parsed_pages: DataFrame) -> DataFrame:
    """Explode readable pages from `parse_log_pages` into numbered lines. Overlapping pages are not deduplicated."""
    lines = filter_readable_pages(parsed_pages).select(
        "page_id",
        "session_id",
        "first_line",
        "fetched_at",
        posexplode("body.log").alias("pos", "line"),
    )
    line_no = (col("first_line") + col("pos")).alias("line_no")
    return lines.select("page_id", line_no, "session_id", "line", "fetched_at")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate `fetched_lines`, keeping the latest version of each line because earlier ones may be truncated."""
    latest = F.max(struct("fetched_at", "page_id", "line")).alias("newest")
    return (
        lines.groupBy("session_id", "line_no")
        .agg(latest)
        .select("session_id", "line_no", "newest.*")
    )


def statement_responses(
    statement_polls: DataFrame, parse_where: Column | None = None
) -> DataFrame:
    """Parse poll payloads, adding ``readable``, ``state``, ``output_text``, ``ename`` and ``evalue``.

    Polls that do not match ``parse_where`` are not parsed and are treated as unreadable.
    """
    payload = (
        col("payload") if parse_where is None else when(parse_where, col("payload"))
    )
    output = col("body.output")
    fields = {
        "readable": col("body").isNotNull(),
        "state": null_to_empty("body.state"),
        "output_text": null_to_empty(output["data"]["text/plain"]),
        "ename": output["ename"],
        "evalue": output["evalue"],
    }
    return (
        _with_parsed_body(statement_polls, payload, STATEMENT_FIELDS)
        .withColumns(fields)
        .drop("body", "is_whole")
    )
