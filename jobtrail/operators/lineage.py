"""Table usage, table lineage and write conflicts derived from submitted scripts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode_outer,
    inline,
)

from jobtrail.functions.scripts import extract_table_references, get_tables_by_action
from jobtrail.operators.graphs import shortest_paths
from jobtrail.operators.intervals import find_overlapping_writers
from jobtrail.operators.statements import with_last_poll
from jobtrail.sources.schemas import STATEMENT_KEY


def summarize_table_usage(statements: DataFrame) -> DataFrame:
    """Return statement count, session count and last use time per table and action (read, write, create, drop)."""
    references = statements.select(
        "session_id", "submitted_at", inline(extract_table_references(col("code")))
    )
    return references.groupBy("table_name", "action").agg(
        count("*").alias("n_statements"),
        count_distinct("session_id").alias("n_sessions"),
        F.max("submitted_at").alias("last_used_at"),
    )


def build_lineage_edges(statements: DataFrame) -> DataFrame:
    """Build an edge from each ``source`` table that a script reads to each ``target`` table that it writes.

    Scripts that read and write the same tables are deduplicated before being exploded into edges.
    """
    references = col("references")
    table_sets = (
        statements.select(extract_table_references(col("code")).alias("references"))
        .select(
            get_tables_by_action(references, "read").alias("source"),
            get_tables_by_action(references, "write").alias("target"),
        )
        .distinct()
    )
    # With a plain explode, the optimizer would add a filter for empty arrays that parses each script again.
    edges = table_sets.withColumn("source", explode_outer("source")).withColumn(
        "target", explode_outer("target")
    )
    return edges.dropna()


def find_downstream_tables(statements: DataFrame) -> DataFrame:
    """Return the direct and transitive downstream tables of each table, with the minimum number of ``hops``."""
    paths = shortest_paths(build_lineage_edges(statements))
    return paths.withColumnsRenamed(
        {"source": "source_table", "target": "target_table"}
    )


def find_write_conflicts(
    statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    """For each statement and table, summarize the other statements that modified it while both were being polled."""
    references = statements.select(
        "run_id",
        *STATEMENT_KEY,
        "submitted_at",
        inline(extract_table_references(col("code")))
    )
    spans = (
        with_last_poll(references, statement_polls)
        .filter(col("ended_at") > col("submitted_at"))
        .withColumnsRenamed(
            {
                "table_name": "resource",
                "run_id": "id",
                "submitted_at": "start",
                "ended_at": "end",
            }
        )
        .groupBy(*STATEMENT_KEY, "resource", "id", "start", "end")
        .agg(bool_or(col("action") != "read").alias("is_writer"))
    )
    return find_overlapping_writers(spans).select(
        col("id").alias("run_id"),
        col("resource").alias("table_name"),
        col("is_writer").alias("changes_table"),
        "n_rivals",
        col("lowest_rival").alias("rival_run_id"),
        "exposed_us",
    )
