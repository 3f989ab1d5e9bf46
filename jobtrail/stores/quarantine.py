"""The quarantine table for unreadable pages."""

from pyspark.sql import DataFrame

from jobtrail.operators.ingest import filter_unreadable_pages
from jobtrail.sources import schemas
from jobtrail.sources.outputs import Outputs


class PageQuarantine:
    """All unreadable pages received from the ``source`` table, one row per page with its payload and problem."""

    def __init__(self, outputs: Outputs, name: str, source: str):
        self._pages = outputs.keyed_table(
            name, f"{schemas.TABLE_SCHEMAS[source]}, problem string", ["page_id"]
        )

    def take_from(self, parsed_pages: DataFrame, batch_id: int | None = None) -> None:
        """Quarantine the unreadable pages in the output of `parse_pages`."""
        self._pages.upsert(filter_unreadable_pages(parsed_pages), batch_id)

    def read(self) -> DataFrame:
        return self._pages.read()
