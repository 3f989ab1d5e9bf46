"""Base class and helpers for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jobtrail.functions.times import get_time_bucket
from jobtrail.sources.files import join_path, list_folder
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.scratch import scratch_scope


class LiveTable(ABC):
    """A table under ``outputs``, maintained from streams with the schemas of the recorded tables in ``inputs``.

    The checkpoint is stored alongside the table, and every write is tagged with its batch id. On restart, the last
    batch is replayed and its committed writes are skipped. The checkpoint name encodes the table's ``rules``
    (settings such as a timeout), so the query cannot be resumed with different ones.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, outputs: Outputs, **rules: int):
        self._spark = outputs.spark
        self._checkpoints = outputs.path(f"_checkpoints/{type(self).__name__}")
        self._rules = (
            "-".join(f"{name}-{value}" for name, value in rules.items())
            or "fixed-rules"
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def start(
        self, *streams: DataFrame, interval_s: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval_s`` seconds. If omitted, process available data and stop."""
        if conflicting_rules := set(list_folder(self._spark, self._checkpoints)) - {
            self._rules
        }:
            raise ValueError(
                f"this table was begun with {min(conflicting_rules)}; {self._rules} needs a new output folder"
            )
        trigger = (
            {"processingTime": f"{interval_s} seconds"}
            if interval_s
            else {"availableNow": True}
        )
        return (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self._checkpoints, self._rules))
            .trigger(**trigger)
            .foreachBatch(self._apply_and_tidy)
            .start()
        )

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, batch_id)


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds. Parquet statistics can prune on integers, but not on ``timestamp_ntz``."""
    return get_time_bucket(col(timestamp_col), 1)


def bounds(batch: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of an integer column as literals, or nulls for an empty batch.

    Filtering a stored table on these bounds lets the reader skip files that the batch cannot affect.
    """
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return lit(low).cast("bigint"), lit(high).cast("bigint")
