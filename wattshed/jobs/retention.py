"""Retention policy enforcement for a whole lake. Silver never expires."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from wattshed.files import StoragePath
from wattshed.functions.time import as_utc
from wattshed.jobs.upkeep import RETENTION
from wattshed.lake import Lake
from wattshed.sources.revised_table import VersionedTable
from wattshed.workspace import Workspace


@dataclass(frozen=True)
class Retentions:
    """The retention period for each storage area.

    Retention is measured from the end of a partition's hour or day, from when a result or temporary file
    was written, or from when a summary table revision was superseded.
    """

    bronze: timedelta = RETENTION["bronze"]
    errors: timedelta = RETENTION["errors"]
    results: timedelta = RETENTION["results"]
    tmp: timedelta = RETENTION["tmp"]
    revisions: timedelta = RETENTION["tmp"]


def find_expired(
    lake: Lake, now: datetime, policy: Retentions = Retentions()
) -> dict[str, list[StoragePath]]:
    """Return the paths that expired at or before ``now``, by storage area. Modifies nothing and reads no data."""
    now = as_utc(now)
    tmp_file_times = (lake.root / "tmp").file_times() | (
        StoragePath(lake.spark, lake.landing) / "tmp"
    ).file_times()
    summary_tables = [
        VersionedTable(lake.spark, str(path)) for path in lake.root.glob("gold/*")
    ]
    return {
        "bronze": lake.bronze.line_folders_ended_by(now - policy.bronze),
        "receipts": lake.bronze.receipt_folders_ended_by(now - policy.bronze),
        "errors": lake.bronze.error_folders_ended_by(now - policy.errors),
        "results": [
            path
            for path, exported_at in lake.results.export_times().items()
            if exported_at <= now - policy.results
        ],
        "tmp": [
            path
            for path, modified_at in tmp_file_times.items()
            if modified_at <= now - policy.tmp
        ],
        "revisions": [
            path
            for table in summary_tables
            for path in table.superseded(by=now - policy.revisions)
        ],
    }


def drop_expired(
    lake: Lake, workspace: Workspace, now: datetime, policy: Retentions = Retentions()
) -> int:
    """Delete the paths returned by ``find_expired`` and return the number deleted.

    The library only deletes data written by the running application, so the lake must be inside its
    ``workspace``. A path outside the workspace or the lake root raises an error before anything is deleted.
    For other lakes, feed the output of ``find_expired`` to the storage system's lifecycle rules.
    """
    expired_paths = [
        path for paths in find_expired(lake, now, policy).values() for path in paths
    ]
    for path in expired_paths:
        for scope, root in {"lake": lake.root, "workspace": workspace.root}.items():
            if not path.is_inside(root):
                raise ValueError(f"{path} is outside the {scope} {root}")
    for path in expired_paths:
        workspace.remove(path)
    return len(expired_paths)
