"""Jobs that parse recorded JSON responses into typed tables and quarantine unreadable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobtrail.operators import ingest
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize
from jobtrail.stores.inventory import SessionInventory
from jobtrail.stores.log_archive import LogArchive


def sessions_from_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest recorded session listings as one typed row per listed session.

    Downstream jobs can then filter on columns instead of parsing JSON. Pages are never partially ingested: each
    must have status 200 and fully valid JSON. ``pos`` is the entry's position on its page.

    Writes ``listed_sessions`` and quarantines rejected pages with their payloads in ``unreadable_session_pages``.
    """
    pages = RecordReader(spark, input_dir).session_pages
    outputs = Outputs(spark, output_dir)
    parsed_df = materialize(
        ingest.parse_session_pages(pages.dropDuplicates(["page_id"]))
    )
    outputs.write("unreadable_session_pages", ingest.filter_unreadable_pages(parsed_df))
    return outputs.write("listed_sessions", ingest.listed_sessions(parsed_df)).drop(
        "run_id"
    )


def statements_from_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest recorded statement polls as typed rows with state, printed output and error.

    Returns one row per distinct poll. If the payload is not a complete JSON object, the row is kept with
    ``readable`` set to false and all parsed fields null, because a partial response can be misleading.

    Writes ``statement_responses`` and copies unreadable polls with their payloads to ``unreadable_polls``.
    """
    polls = RecordReader(spark, input_dir).statement_polls
    outputs = Outputs(spark, output_dir)
    unreadable_payload = when(~col("readable"), col("payload"))
    responses = outputs.write(
        "statement_responses",
        ingest.statement_responses(polls.distinct()).withColumn(
            "payload", unreadable_payload
        ),
    )
    outputs.write(
        "unreadable_polls", responses.filter(~col("readable")).select(polls.columns)
    )
    return responses.drop("received_at", "http_status", "payload")


def logs_from_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest fetched log pages as one numbered row per line.

    Lines are not deduplicated across overlapping pages, which preserves what each client saw at fetch time.
    Pages are never partially ingested: each must have status 200 and fully valid JSON.

    Writes ``fetched_lines`` and quarantines rejected pages with their payloads in ``unreadable_log_pages``.
    """
    pages = RecordReader(spark, input_dir).log_pages
    outputs = Outputs(spark, output_dir)
    parsed_df = materialize(ingest.parse_log_pages(pages.dropDuplicates(["page_id"])))
    outputs.write("unreadable_log_pages", ingest.filter_unreadable_pages(parsed_df))
    return outputs.write("fetched_lines", ingest.fetched_lines(parsed_df)).drop(
        "fetched_at"
    )


def session_inventory_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sessions from the recorded listings into the stored inventory.

    The first run seeds the inventory from the ``sessions`` table. The latest observation of each session is
    inserted, or updates the stored row only if it is newer, so late and duplicate listings are safe to process.
    Returns one row per session, whose ``merge_action`` is inserted, updated or kept.

    Maintains ``session_inventory`` and quarantines unreadable pages in ``session_inventory_quarantine``.
    """
    records = RecordReader(spark, input_dir)
    inventory = SessionInventory(Outputs(spark, output_dir))
    inventory.start_from(records.sessions)
    inventory.merge(records.spread("session_pages"))
    attribute_cols = [
        "state",
        "kind",
        "app_id",
        "owner_name",
        "proxy_user",
        "proxy_user_name",
    ]
    return inventory.read().select(
        "session_id", "merge_action", *attribute_cols, "created_at", "seen_at"
    )


def log_archive_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing lines in the log archive from fetched log pages.

    The first run seeds the archive from the ``session_logs`` table. The merge is insert-only: missing lines are
    taken from the most recently fetched page. Returns one row per line, whose ``origin`` is archive or page.

    Maintains ``log_archive`` and quarantines unreadable pages in ``log_archive_quarantine``.
    """
    records = RecordReader(spark, input_dir)
    archive = LogArchive(Outputs(spark, output_dir))
    archive.start_from(records.session_logs)
    archive.merge(records.spread("log_pages"))
    return archive.read().drop("logged_at")
