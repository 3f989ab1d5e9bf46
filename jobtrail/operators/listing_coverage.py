"""Check session listings for completeness against the total reported by the gateway."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    when,
)

from jobtrail.operators.ingest import parse_pages
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.sources.schemas import LISTING_SIZE_FIELDS

# Number of sessions that a client requests. Clients do not paginate beyond the first page.
CLIENT_PAGE_SIZE = 1000

_PAGE_COLUMNS = ["source_table", "page_id", "gateway", "fetched_at"]


def measure_listings(**page_tables: DataFrame) -> DataFrame:
    """Return one row per page in the named tables, with ``n_total``, ``n_entries`` and ``n_ids`` (distinct ids).

    A page that cannot be checked has a ``problem``: either one from `parse_pages` or no_total. Pages are parsed
    before deduplication so that only the payloads of unreadable pages are shuffled.
    """
    tagged_tables = [
        table.withColumn("source_table", lit(name))
        for name, table in page_tables.items()
    ]
    entries = col("body.sessions")
    n_total = col("body.total")
    metrics = {
        "n_total": n_total,
        "n_entries": coalesce(array_size(entries), lit(0)).cast("bigint"),
        "n_ids": coalesce(
            array_size(array_distinct(array_compact(entries["id"]))), lit(0)
        ).cast("bigint"),
        "problem": coalesce("problem", when(n_total.isNull(), "no_total")),
    }
    listing_stats = (
        parse_pages(union_by_name(*tagged_tables), LISTING_SIZE_FIELDS)
        .withColumns(metrics)
        .drop("body")
    )
    return listing_stats.dropDuplicates(["source_table", "page_id"])


def unjudged_listings(listing_stats: DataFrame) -> DataFrame:
    """Return the pages from `measure_listings` that have a ``problem``. Unreadable pages keep their ``payload``."""
    return listing_stats.filter(col("problem").isNotNull()).select(
        *_PAGE_COLUMNS, "http_status", "problem", "payload"
    )


def find_incomplete_listings(
    listing_stats: DataFrame, client_runs: DataFrame, page_size: int = CLIENT_PAGE_SIZE
) -> DataFrame:
    """Return the pages from `measure_listings` with fewer distinct ids than their reported total, and the ``reason``.

    A page with a null ``command`` falls back to its run's command.
    """
    n_total = col("n_total")
    n_entries = col("n_entries")
    n_ids = col("n_ids")
    reason = when(n_entries >= n_total, "unusable_entries").when(
        n_entries >= page_size, "client_limit"
    )
    cleanup_runs = client_runs.filter(col("command") == "clean").select(
        "run_id", col("command").alias("run_command")
    )
    return lookup_join(
        listing_stats.filter(n_total > n_ids), cleanup_runs, "run_id"
    ).select(
        *_PAGE_COLUMNS,
        coalesce("command", "run_command").eqNullSafe("clean").alias("is_cleanup"),
        n_total,
        n_entries,
        n_ids,
        (n_total - n_ids).alias("n_unreached"),
        reason.otherwise("short_page").alias("reason"),
    )
