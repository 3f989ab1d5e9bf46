"""Manage a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from jobtrail.sources.files import join_path, glob_paths, list_folder
from jobtrail.sources.scratch import new_scratch_path
from jobtrail.sources.stored import KeyedTable, StoredTable

# Output subdirectories used only by streaming jobs: state tables, and input split into batches.
STATE_FOLDER = "_state"
FEEDS_FOLDER = "_feeds"

# Let other tools read the CSV losslessly: write a header, escape quotes by doubling and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Outputs:
    """Named stored tables under one directory, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def table(self, name: str, schema_ddl: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema_ddl)

    def keyed_table(
        self,
        name: str,
        schema_ddl: str,
        key: Sequence[str],
        precedence: Sequence[Column] = (),
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema_ddl, key, precedence)

    def state_table(self, name: str, schema_ddl: str) -> StoredTable:
        """Return a streaming state table for rows that may need to be matched with later input."""
        return self.table(join_path(STATE_FOLDER, name), schema_ddl)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def write_text(self, name: str, lines_df: DataFrame) -> None:
        """Overwrite a text dataset with the single string column of ``lines_df``, preserving row order."""
        StoredTable(self.spark, self.path(name), file_format="text").replace(lines_df)

    def obsolete_folders(self) -> list[str]:
        """List the subdirectories superseded by later writes, across all tables."""
        parent_dirs = [self.folder, self.path(STATE_FOLDER), self.path(FEEDS_FOLDER)]
        table_paths = [
            join_path(parent, name)
            for parent in parent_dirs
            for name in sorted(list_folder(self.spark, parent))
        ]
        table_paths += glob_paths(
            self.spark, self.path(join_path(STATE_FOLDER, "*/bucket=*"))
        )
        return [
            folder
            for path in table_paths
            for folder in StoredTable(self.spark, path).obsolete_folders()
        ]


def export(df: DataFrame, output_dir: str, file_format: str = "parquet") -> None:
    """Write plain files for tools that cannot read the stored table layout. ``output_dir`` must not exist yet."""
    options = _CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(output_dir, file_format, **options)
