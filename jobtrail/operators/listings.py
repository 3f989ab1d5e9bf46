"""Format session listings and detect changes between consecutive listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
)

from jobtrail.functions.text import first_non_empty, null_to_empty
from jobtrail.operators.ingest import parse_pages, filter_readable_pages
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan
from jobtrail.operators.text_tables import format_aligned_table_per_row
from jobtrail.sources.scratch import materialize

# Display text for listings: column headers, the empty-listing message and the missing-id placeholder.
HEADERS = {
    "id": "ID",
    "state": "STATE",
    "kind": "KIND",
    "app_id": "APPID",
    "user_name": "USER",
}
NO_SESSIONS_MESSAGE = "No sessions."
MISSING_ID_TEXT = "None"


def _format_cells(
    session_id: Column,
    state: Column,
    kind: Column,
    app_ids: list[Column],
    users: list[Column],
) -> Column:
    return struct(
        coalesce(session_id.cast("string"), lit(MISSING_ID_TEXT)).alias("id"),
        null_to_empty(state).alias("state"),
        null_to_empty(kind).alias("kind"),
        null_to_empty(first_non_empty(*app_ids)).alias("app_id"),
        null_to_empty(first_non_empty(*users)).alias("user_name"),
    )


def format_session_listing(sessions: DataFrame) -> DataFrame:
    """Return each session's id and the five string columns displayed in a listing."""
    cells = _format_cells(
        col("session_id"),
        col("state"),
        col("kind"),
        app_ids=[col("app_id"), col("app_info.application_id")],
        users=[col("owner_name"), col("proxy_user")],
    )
    return sessions.select("session_id", cells.alias("cells")).select(
        "session_id", "cells.*"
    )


def printed_listings(readable_pages: DataFrame) -> DataFrame:
    """Format each page from `filter_readable_pages` as an aligned table, returning one row of ``lines`` per page."""

    def format_entry(entry: Column) -> Column:
        app_ids = [entry["appId"], entry["appInfo"]["applicationId"]]
        return _format_cells(
            entry["id"],
            entry["state"],
            entry["kind"],
            app_ids,
            [entry["owner"], entry["proxyUser"]],
        )

    entries = transform(array_compact("body.sessions"), format_entry).alias("entries")
    return format_aligned_table_per_row(
        readable_pages.select("page_id", entries),
        "entries",
        HEADERS,
        NO_SESSIONS_MESSAGE,
    )


def to_document(formatted_listings: DataFrame) -> DataFrame:
    """Convert `printed_listings` output to one text block per page, starting with a title."""
    title = concat(lit("# page "), "page_id")
    return formatted_listings.select(concat_ws("\n", title, "lines").alias("text"))


def to_numbered_lines(formatted_listings: DataFrame) -> DataFrame:
    """Explode `printed_listings` output into one row per line, numbered from 0 within each page."""
    return formatted_listings.select(
        "page_id", posexplode("lines").alias("line_no", "line")
    )


def detect_listing_changes(session_pages: DataFrame) -> DataFrame:
    """Return the sessions that appeared, disappeared or changed state since the gateway's previous listing.

    Each entry is emitted twice, as the new value for its own listing and the old value for the next,
    so a single aggregation compares all consecutive listings.
    """
    listings = materialize(
        filter_readable_pages(
            parse_pages(
                session_pages, "sessions array<struct<id bigint, state string>>"
            )
        )
        .select("page_id", "gateway", "fetched_at", "body.sessions")
        .dropna(subset="sessions")
        .distinct()
    )
    page = struct("page_id", "fetched_at")
    ordering = Ordering.by_time(listings, ["gateway"], "fetched_at", "page_id")
    with_next_page = scan(listings, ordering, after={"next": nearest_non_null(page)})
    entries = (
        with_next_page.select(
            "gateway",
            "sessions",
            posexplode(array(page, "next")).alias("pages_ago", "page"),
        )
        .dropna(subset="page")
        .select(
            "gateway",
            "pages_ago",
            "page.*",
            posexplode("sessions").alias("pos", "entry"),
        )
        .withColumn("session_id", col("entry.id"))
        .dropna(subset="session_id")
    )

    def get_last_entry(pages_ago: int) -> Column:
        return F.max(
            when(
                col("pages_ago") == pages_ago,
                struct("pos", lower("entry.state").alias("state")),
            )
        )

    change_kind = (
        when(col("old").isNull(), "appeared")
        .when(col("new").isNull(), "vanished")
        .when(~col("old.state").eqNullSafe(col("new.state")), "changed")
    )
    keys = ["page_id", "session_id", "gateway", "fetched_at"]
    entry_pairs = entries.groupBy(*keys).agg(
        get_last_entry(1).alias("old"), get_last_entry(0).alias("new")
    )
    return entry_pairs.select(
        *keys,
        change_kind.alias("change_kind"),
        col("old.state").alias("old_state"),
        col("new.state").alias("new_state"),
    ).dropna(subset="change_kind")
