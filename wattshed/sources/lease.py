"""A file-based lease that gives one writer at a time exclusive write access to a table.

A writer creates a claim file with its expiry time in the name, and then lists the other claims. If two
writers race, at least the later one sees the other and backs off, so no atomic create is needed and this
also works on object stores. An active writer renews its claim periodically. A crashed writer's claim expires,
and the next writer marks it revoked. A writer that only stalled detects the lost lease before it writes,
from its own clock or from the revocation marker.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from py4j.protocol import Py4JError

from wattshed.files import StoragePath
from wattshed.functions.time import MINUTE, as_utc, utc_now

LEASE_DURATION = 5 * MINUTE

_RENEWALS_PER_LEASE = 5

log = logging.getLogger(__name__)


class TableBusyError(RuntimeError):
    """Raised when another writer holds the table's lease, or this writer has lost it."""


class WriterLease:
    """A reentrant context manager that holds the lease for one writer. It deletes only its own claim files."""

    def __init__(
        self,
        lease_dir: StoragePath,
        clock: Callable[[], datetime] = utc_now,
        duration: timedelta = LEASE_DURATION,
    ):
        self._folder = lease_dir
        self._clock = clock
        self._term = duration
        self._depth = 0

    def _now(self) -> int:
        return int(as_utc(self._clock()).timestamp() * 1000)

    def _put_claim(self) -> None:
        expiry_ms = self._now() + self._term // timedelta(milliseconds=1)
        claim = self._folder / f"{self._writer}.{expiry_ms}.{uuid.uuid4().hex[:8]}"
        claim.write_bytes(b"")
        self._claims.append(claim)
        self._until = expiry_ms

    def _withdraw(self, claim: StoragePath) -> None:
        claim.file_system.delete(claim.hadoop_path, False)

    def _rivals(self) -> dict[str, int]:
        """Return the claim expiry time of every other writer that has not been revoked."""
        entries = [
            file.name.split(".")[:2] for file in self._folder.glob("[0-9a-f]*.*")
        ]
        excluded_ids = {
            self._writer,
            *(writer_id for writer_id, state in entries if state == "revoked"),
        }
        return {
            writer_id: int(expiry_ms)
            for writer_id, expiry_ms in entries
            if writer_id not in excluded_ids
        }

    def _renew(self) -> None:
        """Renew the lease until it is released or expires.

        The last two claims are kept so that another writer's listing can't miss both during a renewal.
        """
        while (
            not self._released.wait(self._term.total_seconds() / _RENEWALS_PER_LEASE)
            and self._now() < self._until
        ):
            try:
                self._put_claim()
                while len(self._claims) > 2:
                    self._withdraw(self._claims.pop(0))
            except Py4JError:
                log.exception(
                    "could not renew the claim in %s, and will try again", self._folder
                )

    def __enter__(self) -> WriterLease:
        if not self._depth:
            self._writer, self._claims = uuid.uuid4().hex, []
            self._put_claim()
            other_writers = self._rivals()
            if any(expiry_ms > self._now() for expiry_ms in other_writers.values()):
                self._withdraw(self._claims.pop())
                raise TableBusyError(
                    f"{self._folder.parent} has a writer; a dead one lets go within {self._term}"
                )
            for writer_id in other_writers:
                (self._folder / f"{writer_id}.revoked").write_bytes(b"")
            self._released = threading.Event()
            self._renewer = threading.Thread(target=self._renew, daemon=True)
            self._renewer.start()
        self._depth += 1
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._depth -= 1
        if not self._depth:
            self._released.set()
            self._renewer.join()
            for claim in self._claims:
                self._withdraw(claim)

    def confirm(self) -> None:
        """Raise ``TableBusyError`` if the lease has expired or been revoked."""
        if (
            self._now() >= self._until
            or (self._folder / f"{self._writer}.revoked").exists()
        ):
            raise TableBusyError(
                f"the lease on {self._folder.parent} ran out while this writer was stalled"
            )
