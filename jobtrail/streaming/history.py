"""A stream's event history, partitioned so that each batch reads only the data it affects.

Sessions with adjacent ids share a *bucket*, stored as a partition folder. A batch adds a subfolder to each bucket
it has rows for, and reads only those buckets, filtered to the batch's id and time ranges in each. A late row or an
outlier id therefore widens the scan of its own bucket only.

Duplicate events are harmless, since delivery is at-least-once anyway. An interrupted write therefore needs no
rollback: the batch is replayed and appends its rows again.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod

from jobtrail.sources import stored
from jobtrail.sources.files import join_path, glob_paths
from jobtrail.sources.outputs import STATE_FOLDER, Outputs

# Each run of SESSIONS_PER_BUCKET consecutive ids shares a bucket. Bucket ids wrap around at N_BUCKETS.
SESSIONS_PER_BUCKET = 4096
N_BUCKETS = 256


class BatchScope(NamedTuple):
    """The buckets that a batch affects, and a row predicate that allows pruning by Parquet statistics."""

    buckets: list[int]
    condition: Column


def compute_batch_scope(
    batch: DataFrame, **ranges: tuple[Column, Column]
) -> BatchScope:
    """Return the scope a batch can affect. ``ranges`` maps additional integer columns to per-row (low, high) bounds."""
    ranges = {"session_id": (col("session_id"),) * 2, **ranges}
    bound_exprs = [
        array(F.min(low), F.max(high)).alias(name)
        for name, (low, high) in ranges.items()
    ]
    bucket_bounds = batch.groupBy(_bucket_id()).agg(*bound_exprs).collect()
    predicates = [
        " AND ".join(
            "{} BETWEEN {}L AND {}L".format(name, *row[name]) for name in ranges
        )
        for row in bucket_bounds
    ]
    return BatchScope(
        [row.bucket for row in bucket_bounds], expr(" OR ".join(predicates) or "false")
    )


def _bucket_id() -> Column:
    return pmod(expr(f"session_id DIV {SESSIONS_PER_BUCKET}"), lit(N_BUCKETS)).alias(
        "bucket"
    )


class _Bucket(stored.StoredTable):
    """One history bucket. Single-batch parts are readable even if incomplete; compacted parts must be committed."""

    def _is_finished(self, part: stored.Part) -> bool:
        return part.first == part.last or super()._is_finished(part)

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.distinct().sortWithinPartitions(stored_df.columns)

    def fold(self) -> None:
        """Compact parts into one, skipping leading parts that span more batches than all later ones combined."""
        parts = self._parts()
        while (
            len(parts) > 2
            and parts[0].last - parts[0].first > parts[-1].last - parts[0].last
        ):
            del parts[0]
        self._fold(parts)


class BucketedHistory:
    """Event history bucketed by session. The ``columns`` schema must start with ``session_id``."""

    # Included in a stream's rules, since history written with one layout cannot be found under another.
    layout = {"buckets": N_BUCKETS, "bucket_sessions": SESSIONS_PER_BUCKET}

    def __init__(self, outputs: Outputs, name: str, columns: str):
        self._spark = outputs.spark
        self._columns = columns
        self._path = outputs.path(join_path(STATE_FOLDER, name))

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows and return them, read back from storage to avoid recomputation."""
        part_name = f"{batch_id:08d}-{batch_id:08d}-0"
        bucketed_df = df.select(_bucket_id(), lit(part_name).alias("writes"), "*")
        sorted_df = bucketed_df.sortWithinPartitions(bucketed_df.columns)
        sorted_df.write.parquet(
            self._path, mode="append", partitionBy=["bucket", "writes"]
        )
        return self._load(
            glob_paths(
                self._spark, join_path(self._path, f"bucket=*/writes={part_name}")
            )
        )

    def read(self, scope: BatchScope) -> DataFrame:
        """Return the rows within ``scope``, first compacting a few of its most fragmented buckets if needed."""
        buckets = [
            _Bucket(self._spark, join_path(self._path, f"bucket={n}"), self._columns)
            for n in scope.buckets
        ]
        folders = {bucket: bucket.folders() for bucket in buckets}
        buckets.sort(key=lambda bucket: -len(folders[bucket]))
        for bucket in buckets[: math.ceil(len(buckets) / stored.COMPACTION_FAN_IN)]:
            if len(folders[bucket]) >= stored.COMPACTION_FAN_IN:
                bucket.fold()
                folders[bucket] = bucket.folders()
        return self._load(
            [folder for paths in folders.values() for folder in paths]
        ).filter(scope.condition)

    def _load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._columns).parquet(*folders)
