"""Streaming file sources for the recorded tables."""

import math

from pyspark.sql import DataFrame

from jobtrail.sources import schemas
from jobtrail.sources.files import join_path, is_file
from jobtrail.sources.outputs import FEEDS_FOLDER, Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.stored import StoredTable

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    records: RecordReader, table_name: str, outputs: Outputs, is_endless: bool = False
) -> DataFrame:
    """Read a table as a stream, splitting any backlog into batches to limit the work lost on failure.

    A folder is streamed in place, including files added later. A single file is assumed to be complete.
    Since it cannot be rate-limited, it is split into smaller files under ``outputs`` on first use.
    """
    path = records.path(table_name)
    df = records.read(table_name)
    if is_file(records.spark, path):
        staging_table = outputs.table(
            join_path(FEEDS_FOLDER, table_name), schemas.TABLE_SCHEMAS[table_name]
        )
        _split_backlog_once(df, staging_table, path)
        (path,), df = staging_table.folders(), staging_table.read()
    files_per_trigger = MAX_FILES_PER_BATCH
    if not is_endless:
        files_per_trigger = min(
            files_per_trigger, max(1, round(len(df.inputFiles()) / BACKLOG_BATCHES))
        )
    reader = records.spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(path).select(df.columns)


def _split_backlog_once(df: DataFrame, staging_table: StoredTable, path: str) -> None:
    n_rows = df.count()
    if not staging_table.exists():
        staging_table.replace(df, rows_per_file=math.ceil(n_rows / BACKLOG_BATCHES))
    elif staging_table.read().count() != n_rows:
        raise ValueError(
            f"{path} has changed since this stream began; a table that grows must be a folder of files"
        )
