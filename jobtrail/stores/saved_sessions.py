"""The persistent table of saved sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from jobtrail.operators.reuse import get_latest_saves
from jobtrail.sources.outputs import Outputs


class SavedSessionStore:
    """The session that each workspace would resume after a restart.

    The latest run takes precedence and cleared entries are kept as tombstones, so runs may be applied in any order.
    """

    def __init__(self, outputs: Outputs):
        self._entries = outputs.keyed_table(
            "saved_sessions",
            "workspace string, session_id bigint, run_id bigint, saved_at timestamp_ntz, started_at timestamp_ntz",
            key=["workspace"],
            precedence=[desc("started_at"), desc("run_id")],
        )

    def apply(self, saves: DataFrame) -> None:
        """Insert, update or clear entries from the output of `get_session_saves`."""
        self._entries.upsert(get_latest_saves(saves))

    def read(self) -> DataFrame:
        return self._entries.read().dropna(subset="session_id").drop("started_at")
