"""Persistent tables with atomic writes.

Spark's plain writes are not atomic: an overwrite deletes the old files before the new ones exist, and an
interrupted append leaves partial output behind. Each write therefore goes to a new subfolder (a *part*), which is
committed only once Spark has written its ``_SUCCESS`` marker.

Writes are numbered, and a part's name is the range of writes it contains: ``00000003-00000003-*`` is the fourth
write alone and ``00000000-00000004-*`` supersedes the first five. No data is renamed, overwritten or deleted,
so this is safe on object stores and with concurrent readers. A table supports one writer at a time.

For external tools, the ``_current.json`` manifest in the table's folder lists the active parts.
"""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from jobtrail.sources.files import join_path, is_file, list_folder, write_text_file

COMPACTION_FAN_IN = 16
MANIFEST_FILE = "_current.json"

_log = logging.getLogger(__name__)
_PART_NAME_PATTERN = re.compile(r"(?:writes=)?(\d+)-(\d+)-[0-9a-f]+")
_WRITE_NO_COL = "_write_no"
_DELETED_COL = "_deleted"


class Part(NamedTuple):
    first: int
    last: int
    path: str

    def supersedes(self, other: "Part") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class StoredTable:
    """A folder-backed table with atomic appends and overwrites.

    If a schema is declared in ``columns``, the table reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self._format = file_format
        self._is_declared = columns is not None
        self._schema = StructType.fromDDL(columns) if columns else None

    def folders(self) -> list[str]:
        """Return the paths of the active parts, oldest first."""
        return [part.path for part in self._parts()]

    def obsolete_folders(self) -> list[str]:
        """Return the paths superseded by a committed part. They are safe to delete even during a write."""
        active_parts = self._parts()
        return sorted(
            part.path
            for part in self._listing()
            if any(active.supersedes(part) for active in active_parts)
        )

    def write_count(self) -> int:
        """Return the next write number, or 0 if the table does not exist yet."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def exists(self) -> bool:
        return self.write_count() > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        return self._load(self._parts())

    def replace(self, df: DataFrame, rows_per_file: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        number = self.write_count()
        stored_df = self._to_stored(df, number)
        self._save(
            self._condense(stored_df) if number else stored_df, 0, number, rows_per_file
        )
        self._publish()

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them, read back from storage where possible to avoid recomputation.

        Passing a streaming ``batch_id`` makes a replay of the last batch idempotent.
        """
        n_writes = self.write_count()
        number = n_writes if batch_id is None else batch_id
        if number not in (n_writes - 1, n_writes):
            raise ValueError(
                f"{self.path} expects batch {n_writes}, not {number}; it belongs to another checkpoint"
            )
        stored_df = self._to_stored(df, number)
        if number < n_writes:
            return stored_df
        part = self._save(stored_df, number, number)
        self._compact(number)
        self._publish()
        return self._load([part])

    def _publish(self) -> None:
        """Update the manifest. If the job fails just before this, it still lists the complete previous version."""
        folder_names = [folder.rpartition("/")[2] for folder in self.folders()]
        write_text_file(
            self.spark,
            join_path(self.path, MANIFEST_FILE),
            json.dumps({"format": self._format, "folders": folder_names}),
        )

    def _compact(self, last: int) -> None:
        """Run tiered compaction: merge every 16 writes into one part, every 16 of those into one, and so on.

        Readers then open few folders, and each row is rewritten only a logarithmic number of times.
        """
        span = 1
        while (last + 1) % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span > 1:
            self._fold([part for part in self._parts() if part.first > last - span])

    def _fold(self, parts: Sequence[Part]) -> None:
        self._save(self._condense(self._load(parts)), parts[0].first, parts[-1].last)

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows to retain in a part that covers multiple writes."""
        return stored_df

    def _to_stored(self, df: DataFrame, number: int) -> DataFrame:
        return df

    def _save(
        self,
        stored_df: DataFrame,
        first: int,
        last: int,
        rows_per_file: int | None = None,
    ) -> Part:
        part = Part(
            first,
            last,
            join_path(self.path, f"{first:08d}-{last:08d}-{uuid.uuid4().hex[:12]}"),
        )
        writer = stored_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.save(part.path, self._format)
        _log.info("wrote %s", part.path)
        if not self._is_declared:
            self._schema = stored_df.schema
        return part

    def _load(self, parts: Sequence[Part]) -> DataFrame:
        if parts:
            return self.spark.read.load(
                [part.path for part in parts], self._format, self._schema
            )
        if self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(0).select(null_cols).filter(lit(False))

    def _listing(self) -> list[Part]:
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path))
        )
        return [
            Part(int(match[1]), int(match[2]), join_path(self.path, match[0]))
            for match in matches
        ]

    def _parts(self) -> list[Part]:
        """Return the widest committed part for each range of writes, searching back from the latest write."""
        parts: list[Part] = []
        for part in sorted(
            self._listing(), key=lambda part: (-part.last, part.first, part.path)
        ):
            is_covered = bool(parts) and part.last >= parts[-1].first
            if not is_covered and self._is_finished(part):
                parts.append(part)
        return parts[::-1]

    def _is_finished(self, part: Part) -> bool:
        return is_file(self.spark, join_path(part.path, "_SUCCESS"))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upsert cost scales with the input, not the table size.

    Changes are appended and deduplicated on read: each key keeps its first row by ``precedence``, with ties
    going to the latest write. With a precedence, the result is independent of upsert order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str],
        precedence: Sequence[Column] = (),
    ):
        super().__init__(
            spark, path, f"{columns}, {_DELETED_COL} boolean, {_WRITE_NO_COL} bigint"
        )
        self.key = list(key)
        self._precedence = list(precedence)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Filters on key columns are pushed down to the file scan."""
        parts = self._parts()
        is_compacted = len(parts) == 1 and parts[0].first < parts[0].last
        df = self._load(parts) if is_compacted else self._condense(self._load(parts))
        return df.filter(~col(_DELETED_COL)).drop(_WRITE_NO_COL, _DELETED_COL)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Insert or replace rows by key. Rows matching ``delete_where`` delete their key instead."""
        if delete_where is not None:
            df = df.withColumn(_DELETED_COL, delete_where.eqNullSafe(True))
        self.append(df, batch_id)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically upsert ``new_df`` and delete the keys of ``old_df`` that are absent from it."""
        tombstones = old_df.withColumn(_DELETED_COL, lit(True))
        upserts = new_df.withColumn(_DELETED_COL, lit(False))
        self.append(upserts.unionByName(tombstones.select(upserts.columns)), batch_id)

    def _publish(self) -> None:
        """Skip the manifest, since external readers would mistake the change records for current rows."""

    def _to_stored(self, df: DataFrame, number: int) -> DataFrame:
        if _DELETED_COL not in df.columns:
            df = df.withColumn(_DELETED_COL, lit(False))
        return (
            df.withColumn(_WRITE_NO_COL, lit(number))
            .select(self._schema.names)
            .to(self._schema)
        )

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.key).orderBy(
            *self._precedence, desc(_WRITE_NO_COL), _DELETED_COL
        )
        ranked = stored_df.withColumn("_rank", row_number().over(key_window))
        return ranked.filter(col("_rank") == 1).drop("_rank")
