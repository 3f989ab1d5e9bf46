"""The persistent log archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobtrail.operators.ingest import fetched_lines, parse_log_pages
from jobtrail.operators.log_archive import lines_to_add
from jobtrail.operators.number_sets import deduplicate_by_word
from jobtrail.sources import schemas
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.scratch import materialize
from jobtrail.stores.quarantine import PageQuarantine


class LogArchive:
    """An append-only table of deduplicated log lines, each with its ``origin``: archive or page."""

    def __init__(self, outputs: Outputs):
        self.quarantine = PageQuarantine(outputs, "log_archive_quarantine", "log_pages")
        self._lines = outputs.table(
            "log_archive", f"{schemas.TABLE_SCHEMAS['session_logs']}, origin string"
        )

    def start_from(self, logs: DataFrame) -> None:
        """Initialize the archive from ``logs`` if it does not exist yet."""
        if not self._lines.exists():
            lines = deduplicate_by_word(logs, ["session_id"], "line_no").drop("word")
            self._lines.replace(lines.withColumn("origin", lit("archive")))

    def merge(self, log_pages: DataFrame) -> None:
        """Append the fetched lines that are not yet in the archive."""
        parsed_pages = materialize(parse_log_pages(log_pages))
        self.quarantine.take_from(parsed_pages)
        self._lines.append(
            lines_to_add(self.read(), fetched_lines(parsed_pages)).withColumn(
                "origin", lit("page")
            )
        )

    def read(self) -> DataFrame:
        return self._lines.read()
