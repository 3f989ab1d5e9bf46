"""Helpers for managed Parquet tables, temporary views and SQL scripts. Identifiers are bound, never interpolated."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtrail.sources.files import to_absolute_uri
from jobtrail.sources.scratch import materialize, new_scratch_path

WORK_DATABASE = "jobtrail"


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str] | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, given column names (types are inferred) or a DDL schema.

    Converting through Arrow produces a local relation, so the optimizer knows its exact size.
    """
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else None
    column_names = list(columns) if schema is None else schema.names
    if any(len(row) != len(column_names) for row in rows):
        raise ValueError(f"every row needs one value for each of {column_names}")
    values_by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(values_by_column), schema)


def register_view(rows: DataFrame, name: str) -> None:
    """Register a DataFrame as a temporary view, replacing any existing one with that name."""
    rows.createOrReplaceTempView(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a temporary view and return whether it existed."""
    return spark.catalog.dropTempView(name)


@contextmanager
def temporary_view(rows: DataFrame, name: str) -> Iterator[str]:
    """Register a temporary view, yield its name and drop it on exit."""
    register_view(rows, name)
    try:
        yield name
    finally:
        drop_view(rows.sparkSession, name)


def unique_table_name(prefix: str) -> str:
    """Generate a table name that is unique across runs, even in a shared catalog."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def qualify_table_name(spark: SparkSession, name: str) -> str:
    """Qualify a table name with the work database, unless it is already ``database.table``.

    The database is created in a new shared directory, so every executor can access it and files orphaned by
    an in-memory catalog cannot conflict with a new table.
    """
    if "." in name:
        return name
    params = {
        "database": WORK_DATABASE,
        "location": new_scratch_path(spark, "warehouse"),
    }
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location", params
    )
    return f"{WORK_DATABASE}.{name}"


def create_table(
    spark: SparkSession, name: str, columns: str, path: str | None = None
) -> None:
    """Create a Parquet table with the DDL schema in ``columns``. Fails if the table exists.

    By default the table is empty and managed. With ``path`` it is external, so its files survive a drop.
    """
    spark.catalog.createTable(
        name,
        path and to_absolute_uri(spark, path),
        "parquet",
        StructType.fromDDL(columns),
    )


def location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    metadata_json = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()[0]
    return json.loads(metadata_json)["location"]


def insert_into(
    spark: SparkSession, name: str, rows: DataFrame | Sequence[Sequence]
) -> None:
    """Append a DataFrame or literal rows by column position. Fails on values incompatible with the schema."""
    if not isinstance(rows, DataFrame):
        rows = from_rows(spark, rows, spark.table(name).columns)
    rows.write.insertInto(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """Read all rows and columns of a table or view."""
    return spark.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table, including its files if it is managed. By default, fails if the table does not exist."""
    if_exists_clause = "IF EXISTS" if if_exists else ""
    spark.sql(f"DROP TABLE {if_exists_clause} IDENTIFIER(:name)", {"name": name})


@contextmanager
def temporary_table(
    spark: SparkSession, name: str, columns: str, path: str | None = None
) -> Iterator[str]:
    """Create or replace a table, yield its qualified name and drop it on exit."""
    name = qualify_table_name(spark, name)
    drop_table(spark, name, if_exists=True)
    create_table(spark, name, columns, path)
    try:
        yield name
    finally:
        drop_table(spark, name, if_exists=True)


@dataclass(frozen=True)
class StepResult:
    """Outcome of one statement in a script. ``result`` is the output of the latest successful statement."""

    number: int
    status: str
    result: DataFrame | None
    error: str | None = None


def run_steps(
    spark: SparkSession,
    statements: Sequence[str],
    params: Mapping | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> Iterator[StepResult]:
    """Run SQL statements in order, yielding each as ok, failed or, after the first error, skipped.

    ``params`` are bound to the ``:name`` markers; use ``IDENTIFIER(:name)`` for a table. Queries run eagerly,
    so errors are attributed to the right step and results are unaffected by later changes to the source tables.
    ``materialize_fn`` writes a result and reads it back; duplicate column names in its input are suffixed
    with underscores.
    """
    result_df, has_failed = None, False
    for step_number, statement in enumerate(statements, start=1):
        if has_failed:
            yield StepResult(step_number, "skipped", result_df)
            continue
        try:
            df = spark.sql(statement, dict(params or {}))
            result_df = (
                materialize_fn(df.toDF(*_disambiguate_names(df.columns))).toDF(
                    *df.columns
                )
                if df.columns
                else df
            )
        except (PySparkException, Py4JJavaError) as error:
            has_failed = True
            yield StepResult(step_number, "failed", result_df, str(error))
        else:
            yield StepResult(step_number, "ok", result_df)


def _disambiguate_names(names: Sequence[str]) -> Iterator[str]:
    seen = set()
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name
