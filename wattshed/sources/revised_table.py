"""Versioned tables that support overwrites and upserts: stored summaries and the registry.

Overwriting files in place would expose partial writes to readers and lose the old rows in a crash. Instead,
each write goes to a new numbered revision directory and is committed by a marker file. ``replace`` writes
a full snapshot and ``upsert`` writes only the changed rows. A writer deletes its own revisions once two
newer snapshots exist, so a stream's storage doesn't grow with every micro-batch. ``superseded`` lists the
remaining obsolete revisions for storage lifecycle rules.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import StoragePath
from wattshed.operators.dedupe import last_per_key

# Upserts since the last snapshot are merged on read. Above this limit they are compacted into a new snapshot.
MAX_PENDING_UPSERTS = 16

_MARKER_FILE = "_revision.json"
_FULL, _CHANGES = "full", "changes"


class VersionedTable:
    """A single-writer versioned table at ``path``. ``keys`` are non-null columns, required only for upserts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._own_revisions: list[StoragePath] = []

    def _finished(self) -> list[StoragePath]:
        return [
            marker.parent for marker in self.path.glob(f"revision-*/{_MARKER_FILE}")
        ]

    def _current(self) -> list[StoragePath]:
        """Return the latest snapshot and the upsert revisions committed after it."""
        committed = self._finished()
        snapshot_indices = [
            index
            for index, revision_dir in enumerate(committed)
            if revision_dir.name.endswith(_FULL)
        ]
        return committed[snapshot_indices[-1] :] if snapshot_indices else []

    def _write(self, rows: DataFrame, kind: str) -> None:
        revision_numbers = [
            int(revision_dir.name.split("-")[1])
            for revision_dir in self.path.glob("revision-*")
        ]
        revision_dir = (
            self.path / f"revision-{max(revision_numbers, default=0) + 1:09d}-{kind}"
        )
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.parquet(
            str(revision_dir), partitionBy=self.partition_by, compression="zstd"
        )
        (revision_dir / _MARKER_FILE).write_text(
            json.dumps({"schema": rows.schema.jsonValue()})
        )
        self._own_revisions.append(revision_dir)
        while sum(newer.name.endswith(_FULL) for newer in self._own_revisions[1:]) >= 2:
            oldest = self._own_revisions.pop(0)
            oldest.file_system.delete(oldest.hadoop_path, True)

    def _read_revision(self, revision_dir: StoragePath) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((revision_dir / _MARKER_FILE).read_text())["schema"]
        )
        return (
            self.spark.read.schema(schema)
            .parquet(str(revision_dir))
            .to(schema.toNullable())
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current version. The result stays readable until two more snapshots have been written."""
        revisions = [
            self._read_revision(revision_dir) for revision_dir in self._current()
        ]
        if not revisions:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        snapshot_df, *upserts = revisions
        if not upserts:
            return snapshot_df
        # Deduplicate only the upserts. The snapshot is usually far larger and needs just an anti join on their keys.
        numbered_upserts = [
            df.withColumn("_revision", F.lit(index)) for index, df in enumerate(upserts)
        ]
        changes_df = reduce(DataFrame.unionByName, numbered_upserts)
        latest_df = (
            upserts[0]
            if len(upserts) == 1
            else last_per_key(changes_df, self.keys, "_revision").drop("_revision")
        )
        return (
            snapshot_df.join(changes_df.select(*self.keys), self.keys, "left_anti")
            .unionByName(latest_df)
            .to(snapshot_df.schema)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        self._write(rows, _FULL)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with matching keys. Keys must be unique within ``rows``."""
        if not self.keys:
            raise ValueError("an upsert needs keys")
        current_revisions = self._current()
        self._write(rows, _CHANGES if current_revisions else _FULL)
        if len(current_revisions) > MAX_PENDING_UPSERTS:
            self.replace(self.read())

    def superseded(self, by: datetime | None = None) -> list[StoragePath]:
        """List the revision directories superseded by a newer snapshot, as of the time ``by`` if given."""
        committed = self._finished()
        for index, revision_dir in reversed(list(enumerate(committed))):
            if revision_dir.name.endswith(_FULL) and (
                by is None
                or max((revision_dir / _MARKER_FILE).file_times().values()) <= by
            ):
                return committed[:index]
        return []
