"""Jobs that process staged rows using tables, views and SQL scripts.

A job replaces the ``table`` it is given. By default it generates a unique name so that runs can be concurrent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtrail.operators import tables
from jobtrail.operators.sessions import count_sessions_by_state
from jobtrail.sources import catalog, schemas
from jobtrail.sources.files import list_folder
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize
from jobtrail.stores.loads import LoadTable

_STAGED_COLUMNS = schemas.TABLE_SCHEMAS["staged_rows"]

# (id, state) pairs for the session states in which a client stops waiting.
WAIT_ENDING_STATES = [
    (1, "idle"),
    (2, "dead"),
    (3, "error"),
    (4, "killed"),
    (5, "shutting_down"),
]

# Dry run of a load script. The second CREATE fails on purpose, to verify that the final DROP is skipped.
DRY_RUN_SCRIPT = (
    "DROP TABLE IF EXISTS IDENTIFIER(:table)",
    "CREATE TABLE IDENTIFIER(:table) (id BIGINT, txt STRING) USING PARQUET",
    "INSERT INTO IDENTIFIER(:table) SELECT id, txt FROM IDENTIFIER(:source)",
    "INSERT INTO IDENTIFIER(:table) SELECT id, txt FROM IDENTIFIER(:source) WHERE txt IS NOT NULL",
    "SELECT * FROM IDENTIFIER(:table)",
    "CREATE TABLE IDENTIFIER(:table) (id BIGINT, txt STRING) USING PARQUET",
    "DROP TABLE IDENTIFIER(:table)",
)


def parquet_table_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "",
) -> DataFrame:
    """Replace a managed Parquet table, load the staged rows, read them back and drop the table.

    The round trip verifies that the cluster's catalog and warehouse work and that rows come back unchanged.
    The table's id column is a 32-bit integer; out-of-range ids are rejected, never truncated.

    Writes ``rows_read_back``, which outlives the table, and ``rejected_rows`` for out-of-range ids.
    """
    staged_df = RecordReader(spark, input_dir).staged_rows
    outputs = Outputs(spark, output_dir)
    id_in_range = tables.fits_data_type(col("id"), "int")
    outputs.write("rejected_rows", staged_df.filter(~id_in_range))
    with catalog.temporary_table(
        spark, table or catalog.unique_table_name("round_trip"), "id int, txt string"
    ) as table_name:
        catalog.insert_into(
            spark, table_name, staged_df.filter(id_in_range).select("id", "txt")
        )
        return outputs.write("rows_read_back", catalog.scan(spark, table_name))


def temp_view_count_job(
    spark: SparkSession, input_dir: str, *, view: str = "staged_values"
) -> DataFrame:
    """Count the staged rows through a temporary view, then drop the view twice.

    This is a minimal SQL smoke test for a cluster and needs no write permission. Returns one row with the
    count ``c`` and the result of each drop: the first should find the view and the second should not.
    """
    values_df = RecordReader(spark, input_dir).staged_rows.select(
        "id", col("txt").alias("value")
    )
    with catalog.temporary_view(values_df, view):
        count_df = spark.sql(
            "SELECT count(*) AS c FROM IDENTIFIER(:view)", {"view": view}
        )
        dropped = catalog.drop_view(spark, view)
        dropped_again = catalog.drop_view(spark, view)
    return count_df.withColumns(
        {"dropped": lit(dropped), "dropped_again": lit(dropped_again)}
    )


def table_insert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    appends: int = 2,
) -> DataFrame:
    """Append each staged load to a persistent table exactly once.

    Each load is written atomically and skipped if already present, so the job is idempotent and safe to
    interrupt. The loads are split into ``appends`` batches, and a final pass replays all of them. Returns the
    stored table's control totals per load, for reconciliation against the source.

    Maintains ``loaded_rows``.
    """
    staged_df = RecordReader(spark, input_dir).staged_rows
    target_table = LoadTable(
        spark, Outputs(spark, output_dir).path("loaded_rows"), _STAGED_COLUMNS
    )
    for batch_df in [*tables.split_by_range(staged_df, "load_id", appends), staged_df]:
        target_table.append(batch_df)
    return tables.summarize_loads(target_table.read())


def sql_steps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "",
    statements: Sequence[str] = DRY_RUN_SCRIPT,
) -> DataFrame:
    """Dry-run a SQL script on the staged rows, stopping at the first error.

    The ``statements`` refer to the scratch ``table`` as IDENTIFIER(:table) and to the staged rows as
    IDENTIFIER(:source). Returns one row per statement with its status (ok, failed or skipped), the table's
    row count afterwards and any error. The table is dropped when the job ends.

    Writes ``last_result``: the output of the last successful statement, empty if it was not a query.
    """
    table_name = catalog.qualify_table_name(
        spark, table or catalog.unique_table_name("rehearsal")
    )
    write_result = partial(Outputs(spark, output_dir).write, "last_result")
    report_rows, result_df = [], None
    with catalog.temporary_view(
        RecordReader(spark, input_dir).staged_rows, catalog.unique_table_name("source")
    ) as source_view:
        try:
            for step in catalog.run_steps(
                spark,
                statements,
                {"table": table_name, "source": source_view},
                write_result,
            ):
                should_count = step.status != "skipped" and spark.catalog.tableExists(
                    table_name
                )
                row_count = (
                    catalog.scan(spark, table_name).count() if should_count else None
                )
                report_rows.append((step.number, step.status, row_count, step.error))
                result_df = step.result
        finally:
            catalog.drop_table(spark, table_name, if_exists=True)
    if result_df is None or not result_df.columns:
        write_result(catalog.from_rows(spark, [], "nothing string"))
    return catalog.from_rows(
        spark,
        report_rows,
        "step_no int, status string, table_rows bigint, error_text string",
    )


def table_from_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sessions for each state in which a client stops waiting.

    The states come from a small in-memory lookup table with inferred types. Joining to it yields a row for
    every state, including states with no sessions.
    """
    states_df = catalog.from_rows(spark, WAIT_ENDING_STATES, ["id", "value"])
    return count_sessions_by_state(states_df, RecordReader(spark, input_dir).sessions)


def table_preview(
    spark: SparkSession, input_dir: str, *, n_rows: int = 20, width: int = 20
) -> DataFrame:
    """Preview the first ``n_rows`` staged rows as strings truncated to ``width`` characters.

    The rows are sorted by all columns first, so the result is deterministic, unlike that of a plain
    ``show()``.
    """
    staged_df = RecordReader(spark, input_dir).staged_rows
    return tables.preview(staged_df, staged_df.columns, n_rows, width)


def count_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the staged rows as a check before loading them."""
    return tables.count_rows(RecordReader(spark, input_dir).staged_rows)


def temp_view_register(
    spark: SparkSession, input_dir: str, *, view: str = "staged_loads"
) -> DataFrame:
    """Register the staged rows as a temporary view and compute control totals from it.

    Returns one row per load, like ``table_insert``, so the two results can be compared.
    """
    with catalog.temporary_view(RecordReader(spark, input_dir).staged_rows, view):
        return tables.summarize_loads(catalog.scan(spark, view))


def temp_view_drop(
    spark: SparkSession, input_dir: str, *, view: str = "view_to_drop"
) -> DataFrame:
    """Drop a temporary view of the staged rows and show that the source data is unaffected.

    Returns one row with the source row count, whether the drop found the view and whether the view still
    exists.
    """
    staged_df = RecordReader(spark, input_dir).staged_rows
    catalog.register_view(staged_df, view)
    checks = {
        "dropped": catalog.drop_view(spark, view),
        "exists_after": spark.catalog.tableExists(view),
    }
    return tables.count_rows(staged_df, "source_rows").withColumns(
        {name: lit(value) for name, value in checks.items()}
    )


def table_create_parquet(
    spark: SparkSession, input_dir: str, *, table: str = ""
) -> DataFrame:
    """Load the staged rows into a new managed Parquet table and profile its columns.

    This checks whether the staged data conforms to the declared schema. Returns one row per column with its
    type and non-null count. The table is dropped when the job ends.
    """
    with catalog.temporary_table(
        spark, table or catalog.unique_table_name("staged"), _STAGED_COLUMNS
    ) as table_name:
        catalog.insert_into(
            spark, table_name, RecordReader(spark, input_dir).staged_rows
        )
        return materialize(tables.profile_columns(catalog.scan(spark, table_name)))


def table_scan(spark: SparkSession, input_dir: str, *, table: str = "") -> DataFrame:
    """Create an external table over the staged files and scan it through the catalog.

    No data is copied, and dropping the table afterwards leaves the files intact.
    """
    path = RecordReader(spark, input_dir).path("staged_rows")
    with catalog.temporary_table(
        spark, table or catalog.unique_table_name("staged"), _STAGED_COLUMNS, path
    ) as table_name:
        return catalog.scan(spark, table_name)


def table_drop(spark: SparkSession, input_dir: str, *, table: str = "") -> DataFrame:
    """Load the staged rows into a managed table, drop it and report whether metadata or files remain.

    This detects catalogs that remove the table entry but leave orphaned files, which would make the next
    CREATE fail.
    """
    with catalog.temporary_table(
        spark, table or catalog.unique_table_name("staged"), _STAGED_COLUMNS
    ) as table_name:
        catalog.insert_into(
            spark, table_name, RecordReader(spark, input_dir).staged_rows
        )
        rows_dropped = catalog.scan(spark, table_name).count()
        table_location = catalog.location(spark, table_name)
        catalog.drop_table(spark, table_name)
        report_row = (
            rows_dropped,
            spark.catalog.tableExists(table_name),
            bool(list_folder(spark, table_location)),
        )
    return catalog.from_rows(
        spark,
        [report_row],
        "rows_dropped bigint, exists_after boolean, files_left boolean",
    )
