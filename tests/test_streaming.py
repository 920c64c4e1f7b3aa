"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from __future__ import annotations

import os
import re
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import (
    FEED_SCHEMA,
    assert_rows,
    make_feed_df,
    make_df,
    make_json_line,
    make_lines_df,
    local_path,
    utc,
)
from wattshed.schemas import POWER
from wattshed.sources import revised_table
from wattshed.sources.bronze import HourRange
from wattshed.streaming import ingest, monitors


def record(record_id: int, at: str, power: float | None = None, **fields) -> dict:
    keys = {"record_id": record_id, "device_id": 1, "measured_at": f"{at}:00"}
    return keys | {"delivered_at": utc("2024-02-01 05:00"), POWER: power} | fields


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    """Return a runner that feeds each batch to a streaming job, simulates a crash and replays the batch."""
    monkeypatch.setattr(revised_table, "MAX_PENDING_UPSERTS", 1)

    def run_with_replay(start_query, *batches: list[dict]) -> None:
        source_dir = str(tmp_path / "inbox")
        checkpoint = tmp_path / "checkpoint"
        for batch in batches:
            make_feed_df(spark, *batch).write.parquet(source_dir, mode="append")
            start_query(
                spark.readStream.schema(FEED_SCHEMA).parquet(source_dir),
                str(checkpoint),
            ).awaitTermination()
            delete_last_commit(checkpoint)
            start_query(
                spark.readStream.schema(FEED_SCHEMA).parquet(source_dir),
                str(checkpoint),
            ).awaitTermination()

    return run_with_replay


def test_rows_land_in_bronze_exactly_once_and_load_into_silver(spark, lake, play):
    duplicates = [record(1, "2024-02-01T04:00")] * 2
    later_record = record(2, "2024-02-01T04:01", delivered_at=utc("2024-02-01 09:00"))
    play(
        lambda feed_df, checkpoint: ingest.start_bronze_ingest(
            feed_df, lake.bronze, checkpoint, None, flush_mb=0
        ),
        duplicates,
        [later_record],
    )
    assert lake.bronze.lines().count() == len(lake.bronze.lines().inputFiles()) == 3
    assert (
        lake.bronze.lines(HourRange.lookback(utc("2024-02-01 09:30"), 1)).count() == 1
    )
    assert lake.load(utc("2024-02-01 06:00")).rows_inserted == 1
    lake.catch_up()
    assert lake.silver().read().count() == 2
    with pytest.raises(ValueError, match="written by a stream"):
        lake.bronze.land_records(make_feed_df(spark, later_record))


def test_old_files_remain_readable_after_sink_log_compaction(
    spark, lake, play, set_conf
):
    set_conf("spark.sql.streaming.fileSink.log.compactInterval", "2")

    def start_ingest(feed_df, checkpoint):
        return ingest.start_bronze_ingest(feed_df, lake.bronze, checkpoint, None)

    play(start_ingest, [record(1, "2024-02-01T04:00")])
    log_file = lake.bronze.lines_path / "_spark_metadata/0"
    log_file.rewrite(
        re.sub(
            r'"modificationTime":\d+', '"modificationTime":1', log_file.read_text()
        ).encode()
    )
    play(start_ingest, [record(2, "2024-02-01T04:01")])
    assert (
        log_file.parent / "1.compact"
    ).exists() and lake.backfill().rows_inserted == 2


def test_streaming_load_starts_on_empty_bronze_and_is_idempotent_on_replay(spark, lake):
    silver = lake.silver()
    checkpoint = lake.path(f"checkpoints/{lake.silver_table}")
    query = lake.stream(every=timedelta(milliseconds=100))
    try:
        for payload in (
            make_json_line(1, "2024-01-30T10:00:00"),
            make_json_line(1, "2000-01-01T00:00:00"),
        ):
            lake.bronze.land_lines(make_lines_df(spark, ("2024-01-30 12:00", payload)))
            query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(local_path(checkpoint))
    assert lake.catch_up().rows_read == 1
    assert_rows(
        lake.audit.history("total_records").select("total_records"),
        [(2,), (2,), (1,)],
        ordered=True,
    )
    assert_rows(
        silver.read().select("measured_at"),
        [(utc("2024-01-30 10:00"),), (utc("2000-01-01"),)],
    )


def test_mean_power_averages_records_not_batches(spark, lake, play):
    monitor = monitors.MeanPower(spark, lake.path("mean"))
    play(
        monitor.start,
        [record(1, "", 1.0), record(2, "", 2.0), record(3, "")],
        [record(4, "", 6.0)],
    )
    assert_rows(monitor.read(), [(4, 3.0)])


def test_late_record_with_lower_id_replaces_its_duplicate(spark, lake, play):
    monitor = monitors.HourlyEnergy(
        spark,
        lake.path("hours"),
        lake.table("power_log", monitors.POWER_LOG_DEFINITION),
    )
    resends = [
        record(5, "2024-02-01T10:00", 9000.0),
        record(6, "2024-02-01T11:00", 9000.0),
    ]
    originals = [
        record(1, "2024-02-01T10:00", 1000.0),
        record(2, "2024-02-01T11:00", None),
    ]
    play(monitor.start, [*resends, record(7, "2024-02-01T10:30", 3000.0)], originals)
    assert_rows(
        monitor.read().select("hour_of_day", "kwh", "sample_count"), [(10, 2.0, 2)]
    )


def test_older_reading_does_not_overwrite_latest_device_state(spark, lake, play):
    monitor = monitors.DeviceState(spark, lake.path("state"))
    late_records = [
        record(9, "2024-02-01T09:00", 1.0),
        record(2, "2024-02-01T10:00", None),
    ]
    play(monitor.start, [record(5, "2024-02-01T10:00", 2.0)], late_records)
    assert_rows(
        monitor.read().select("last_seen", "record_id", POWER),
        [(utc("2024-02-01 10:00"), 2, None)],
    )


def test_late_reading_merges_two_sessions(spark, lake, play):
    monitor = monitors.ReportingSessions(
        spark, lake.path("slots"), lake.table("key_log", monitors.KEY_LOG_DEFINITION)
    )
    initial_records = [
        record(1, f"2024-02-01T10:{minute}") for minute in ("00", "20", "31")
    ]
    play(
        monitor.start,
        initial_records,
        [record(2, "2024-02-01T10:10"), record(3, "2024-02-01T10:00")],
    )
    start = utc("2024-02-01 10:00")
    expected = [
        (1, start, start.replace(minute=20), 3),
        (1, start.replace(minute=31), start.replace(minute=31), 1),
    ]
    assert_rows(monitor.read(), expected)


@pytest.mark.parametrize(
    ("kind", "log", "count"),
    [
        (monitors.HourlyEnergy, monitors.POWER_LOG_DEFINITION, "sample_count"),
        (monitors.ReportingSessions, monitors.KEY_LOG_DEFINITION, "reading_count"),
    ],
    ids=["hours", "sessions"],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, lake, tmp_path, monkeypatch, kind, log, count
):
    """Stream one reading, 18 hourly readings a month later, then a late reading in the same hour as the first."""
    event_times = [
        "2024-01-01T00:00",
        *(f"2024-02-01T{hour:02}:00" for hour in range(18)),
        "2024-01-01T00:05",
    ]
    (tmp_path / "inbox").mkdir()
    for index, event_time in enumerate(event_times):
        file = tmp_path / f"inbox/{index}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [record(index, event_time, 1.0)], to_arrow_schema(FEED_SCHEMA)
            ),
            file,
        )
        os.utime(file, (index, index))
    table, rows_read = lake.table("log", log), []
    read_near = table.read_near
    monkeypatch.setattr(
        table,
        "read_near",
        lambda df: rows_read.append(read_near(df).count()) or read_near(df),
    )

    monitor = kind(spark, lake.path("result"), table)
    feed_df = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    query = monitor.start(feed_df, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [progress["stateOperators"] for progress in query.recentProgress] == [
        []
    ] * len(event_times)
    assert max(rows_read[:-1]) == 1 and rows_read[-1] == 2
    assert_rows(monitor.read().select(count), [(2,), *[(1,)] * 18])


def test_each_alert_is_raised_once(spark, lake, play):
    configs_df = make_df(
        spark,
        "device_id bigint, nominal_voltage double, voltage_variation double",
        [(1, 127.0, None)],
    )
    alerts_table = lake.table("alerts", monitors.ALERTS_DEFINITION)
    sag = record(1, "2024-02-01T10:00", voltage_a=100.0)
    at_threshold = record(2, "2024-02-01T10:01", voltage_a=120.65)
    play(
        lambda feed_df, checkpoint: monitors.raise_voltage_alerts(
            feed_df, configs_df, alerts_table, checkpoint
        ),
        [sag, sag, at_threshold],
        [sag | {"record_id": 3}, sag | {"record_id": 4, "voltage_a": 220.0}],
    )
    alerts_df = alerts_table.read().select("kind", "limit_voltage", "voltage_a")
    assert_rows(alerts_df, [("sag", 120.65, 100.0), ("swell", 133.35, 220.0)])
