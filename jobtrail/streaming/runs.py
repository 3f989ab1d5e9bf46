"""Streaming tables for client runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtrail.operators.runs import BURST_GAP_S, aggregate_burst_fragments, merge_bursts
from jobtrail.sources.outputs import Outputs
from jobtrail.streaming.live_table import LiveTable, bounds, to_epoch_seconds


class RunBursts(LiveTable):
    """Each workspace's runs grouped into bursts with gaps of at most ``gap_s`` seconds.

    The stored bursts are the only state: new runs are merged with any bursts within the gap,
    so a late run may extend one burst or merge two.
    """

    inputs = ("client_runs",)

    def __init__(self, outputs: Outputs, gap_s: int = BURST_GAP_S):
        super().__init__(outputs, gap_s=gap_s)
        self._gap_s = gap_s
        columns = """workspace string, first_at timestamp_ntz, last_at timestamp_ntz,
            n_runs bigint, n_jobs bigint, n_cleanups bigint, second bigint"""
        self._bursts = outputs.keyed_table(
            "run_bursts", columns, ["workspace", "second"]
        )

    def changes(self, runs: DataFrame) -> DataFrame:
        return runs.select(
            "workspace",
            "command",
            "started_at",
            to_epoch_seconds("started_at").alias("second"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidate_bursts = self._bursts.read().filter(
            col("second") >= bounds(batch, "second")[0] - self._gap_s
        )
        affected_bursts = candidate_bursts.join(
            batch.select("workspace").distinct(), "workspace", "left_semi"
        )
        merged = merge_bursts(
            affected_bursts.drop("second").unionByName(
                aggregate_burst_fragments(batch, self._gap_s)
            ),
            self._gap_s,
        )
        self._bursts.exchange(
            affected_bursts,
            merged.withColumn("second", to_epoch_seconds("last_at")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._bursts.read().drop("second")
