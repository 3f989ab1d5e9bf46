"""Read the recorded tables from an input directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtrail.sources import schemas
from jobtrail.sources.files import join_path, exists
from jobtrail.sources.stored import StoredTable


def _table(name: str) -> property:
    return property(lambda reader: reader.read(name), doc=f"The table {name}.")


@dataclass(frozen=True)
class RecordReader:
    """Reads ``<folder>/<table>.parquet``, either a file or a directory, with the table's declared schema.

    If that path does not exist, falls back to a stored table of the same name written to ``folder`` by a job.
    """

    spark: SparkSession
    folder: str

    job_configs = _table("job_configs")
    client_runs = _table("client_runs")
    sessions = _table("sessions")
    session_pages = _table("session_pages")
    session_polls = _table("session_polls")
    statements = _table("statements")
    statement_polls = _table("statement_polls")
    session_logs = _table("session_logs")
    log_pages = _table("log_pages")
    delete_responses = _table("delete_responses")
    staged_rows = _table("staged_rows")
    crowded_pages = _table("crowded_pages")

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read only the declared columns, dropping any extra partition columns from paths such as ``day=...``."""
        paths = [self.path(name)]
        schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
        if not exists(self.spark, self.path(name)):
            paths = StoredTable(self.spark, join_path(self.folder, name)).folders()
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)

    def spread(self, name: str) -> DataFrame:
        return spread(self.read(name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to parse across all cores if there are fewer input files than cores.

    Text compresses so well that a single row group, which only one task can read, can become a bottleneck.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
