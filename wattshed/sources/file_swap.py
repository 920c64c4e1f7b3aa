"""Crash-recoverable replacement of a table's data files. Any later writer can complete an interrupted swap.

New files are staged in a hidden directory. The table is unchanged until the manifest of old files is written.
After that the swap only rolls forward: the new files are moved into the table, and then the old files are moved
to the hidden directory and retained. In between, readers may see duplicate rows but never miss any.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from wattshed.files import StoragePath

_OLD_FILES_MANIFEST = "old-files.json"


class FileSwap:
    """A single file swap in the table at ``location``. File paths are relative to it, two partition levels deep."""

    def __init__(self, location: StoragePath, swap_id: str | None = None):
        self._location = location
        self._token = swap_id or uuid.uuid4().hex
        self._folder = location / f"_swaps/pending-{self._token}"
        self.staging = self._folder / "new"

    def commit(self, old_files: Iterable[str]) -> None:
        """Replace ``old_files`` with the files under ``staging``."""
        (self._folder / _OLD_FILES_MANIFEST).write_text(json.dumps(sorted(old_files)))
        self._finish()

    def _finish(self) -> None:
        for file in self.staging.glob("*/*/*.parquet"):
            file.move_to(self._location / "/".join(file.uri.split("/")[-3:]))
        for relative_path in json.loads(
            (self._folder / _OLD_FILES_MANIFEST).read_text()
        ):
            if (file := self._location / relative_path).exists():
                file.move_to(self._folder / "old" / relative_path)
        self._folder.move_to(self._folder.parent / f"retired-{self._token}")

    @classmethod
    def finish_interrupted(cls, location: StoragePath) -> bool:
        """Complete swaps whose writer crashed after committing. Return whether any were found."""
        manifests = location.glob(f"_swaps/pending-*/{_OLD_FILES_MANIFEST}")
        for manifest in manifests:
            cls(location, manifest.parent.name.removeprefix("pending-"))._finish()
        return bool(manifests)

    @staticmethod
    def retired(location: StoragePath) -> list[StoragePath]:
        """List the directories of replaced files, which are no longer read."""
        return location.glob("_swaps/retired-*")
