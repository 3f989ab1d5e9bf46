"""The persistent session inventory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobtrail.operators.ingest import listed_sessions, parse_session_pages
from jobtrail.operators.sessions import compute_inventory_upserts
from jobtrail.sources import schemas
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.scratch import materialize
from jobtrail.stores.quarantine import PageQuarantine


class SessionInventory:
    """The latest record for each session. ``merge_action`` is the last merge action applied to the row."""

    def __init__(self, outputs: Outputs):
        self.quarantine = PageQuarantine(
            outputs, "session_inventory_quarantine", "session_pages"
        )
        columns = f"{schemas.TABLE_SCHEMAS['sessions']}, merge_action string"
        self._sessions = outputs.keyed_table(
            "session_inventory", columns, ["session_id"]
        )

    def start_from(self, sessions: DataFrame) -> None:
        """Initialize the inventory from ``sessions`` if it does not exist yet."""
        if not self._sessions.exists():
            self._sessions.replace(sessions.withColumn("merge_action", lit("kept")))

    def merge(self, session_pages: DataFrame) -> None:
        """Upsert new and more recently seen sessions in a single write containing only the changed rows."""
        parsed_pages = materialize(parse_session_pages(session_pages))
        self.quarantine.take_from(parsed_pages)
        self._sessions.upsert(
            compute_inventory_upserts(self.read(), listed_sessions(parsed_pages))
        )

    def read(self) -> DataFrame:
        return self._sessions.read()
