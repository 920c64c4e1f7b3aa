"""Tests for mutual exclusion, expiry and renewal of the writer lease."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest

from tests.support import make_json_line, make_lines_df, reading, make_silver_df, utc
from wattshed.sources.lease import TableBusyError, WriterLease


def at(minute: str):
    return lambda: utc(f"2024-01-30 15:{minute}")


def test_second_writer_is_rejected_until_lease_is_released(lake):
    first, second = (WriterLease(lake.root / "writers") for _ in range(2))
    with first:
        with first:
            pass
        with pytest.raises(TableBusyError), second:
            pass
        first.confirm()
    with second:
        pass
    assert lake.root.glob("writers/*") == []


def test_stalled_lease_expires_after_five_minutes_and_confirm_raises(lake):
    lease_dir = lake.root / "writers"
    with WriterLease(lease_dir, at("00")) as stalled:
        with pytest.raises(TableBusyError), WriterLease(lease_dir, at("04:59")):
            pass
        with WriterLease(lease_dir, at("05")):
            pass
        with pytest.raises(TableBusyError, match="stalled"):
            stalled.confirm()


def test_active_writer_renews_lease_past_initial_ttl(lake):
    lease_dir = lake.root / "writers"
    ttl = timedelta(seconds=1)
    times = [utc("2024-01-30")]
    with WriterLease(lease_dir, lambda: times[-1], ttl) as lease:
        for _ in range(3):
            times.append(times[-1] + ttl / 2)
            renewal_glob, deadline = (
                f"[0-9a-f]*.{int((times[-1] + ttl).timestamp() * 1000)}.*",
                time.monotonic() + 30,
            )
            while len(lease_dir.glob(renewal_glob)) < 2 and time.monotonic() < deadline:
                time.sleep(0.05)
        with pytest.raises(TableBusyError), WriterLease(lease_dir, lambda: times[-1]):
            pass
        lease.confirm()


def test_all_silver_writes_require_lease(spark, lake):
    lake.bronze.land_lines(
        make_lines_df(spark, ("2024-01-30 12:00", make_json_line(1)))
    )
    readings_df = make_silver_df(spark, reading(2, "2024-01-30 10:00"))
    with lake.silver().writing():
        for write in (
            lake.load,
            lake.backfill,
            lake.catch_up,
            lambda: lake.silver().append(readings_df),
        ):
            with pytest.raises(TableBusyError):
                write()
    assert lake.silver().read().count() == lake.audit.read().count() == 0
    assert lake.backfill().rows_inserted == 1
