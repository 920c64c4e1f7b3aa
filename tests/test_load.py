"""Tests for Silver loads: validation, deduplication, idempotency and crash recovery."""

from __future__ import annotations

import re
import shutil
from datetime import date

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_rows,
    make_df,
    make_json_line,
    make_lines_df,
    local_path,
    physical_plan,
    reading,
    make_silver_df,
    utc,
)
from wattshed.jobs import load
from wattshed.lake import Lake, ScratchLake
from wattshed.operators import cleaning, joins
from wattshed.schemas import HEARTBEAT_SCHEMA, POWER
from wattshed.sources.bronze import HourRange

NOW = utc("2024-01-30 12:30")


def land_payloads(lake, *payloads: str, at: str = "2024-01-30 12:00") -> None:
    lake.bronze.land_lines(
        make_lines_df(lake.spark, *((at, payload) for payload in payloads))
    )


def test_load_accounts_for_every_line_and_is_idempotent(spark, lake):
    lake.silver().append(make_silver_df(spark, reading(9, "2024-01-30 10:00", 1.0)))
    land_payloads(
        lake,
        make_json_line(1, "2024-01-15T23:30:00-03:00", power=-5.0),
        make_json_line(1, "2024-01-16T02:30:00Z", power=-5.0),
        make_json_line(1, "2024-01-16T02:30:00.000001", power="ERR", timezone=-3),
        make_json_line(9, "2024-01-30T10:00:00", power=2.0),
        make_json_line("2"),
        make_json_line(3, "2024-02-30T00:00:00"),
        make_json_line(4)[:20],
        "",
    )
    dates = (date(2024, 1, 16), date(2024, 1, 30))
    expected = [
        load.LoadReport(7, 3, 2, dates, dates[:1]),
        load.LoadReport(7, 3, 0, dates, ()),
    ]
    assert [lake.load(NOW) for _ in range(2)] == expected
    assert_rows(
        lake.silver().read().select("device_id", "measured_at", POWER, "_ingested_at"),
        [
            (1, utc("2024-01-16 02:30"), -5.0, NOW),
            (1, utc("2024-01-16 02:30:00.000001"), None, NOW),
            (9, utc("2024-01-30 10:00"), 1.0, utc("2024-01-30 10:00")),
        ],
    )


def test_empty_bronze_produces_empty_silver_and_views(lake):
    assert lake.load(NOW) == load.LoadReport(0, 0, 0, (), ())
    lake.deploy()
    assert [
        lake.views.query(f"SELECT * FROM {view}").count()
        for view in lake.views.published()
    ] == [0, 0, 0]


def test_backfill_is_idempotent_for_extreme_dates(spark, lake):
    land_payloads(
        lake,
        *(
            make_json_line(1, f"{year}-10-10T00:00:00")
            for year in ("0001", "1582", "1969", "9999")
        ),
    )
    silver = lake.silver()
    assert [
        load.backfill(lake.bronze, silver, NOW).rows_inserted for _ in range(2)
    ] == [4, 0]
    assert spark.table(silver.name).count() == 4


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_backfill_keeps_first_delivery_across_partitions(
    spark, lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lake.bronze.land_lines(
        make_lines_df(spark, ("2024-01-20 00:00", make_json_line(1, power=9.0)))
    )
    deliveries = [
        ("2024-01-29 00:00", make_json_line(1, power=None)),
        ("2024-01-21 00:00", make_json_line(1, power=2.0)),
    ]
    lake.bronze.land_lines(make_lines_df(spark, *deliveries * 2), sequence="line_id")
    silver = lake.silver()
    assert load.backfill(lake.bronze, silver, NOW).rows_read == 5
    assert_rows(silver.read().select(POWER), [(None,)])
    plan = physical_plan(
        cleaning.dedupe_with_counts(lake.bronze.sequenced_records(), "sequence")
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )


def test_backfill_ignores_hours_outside_range(spark, lake):
    deliveries = [
        ("2024-01-21 00:00", 1.0),
        ("2024-01-21 01:00", 2.0),
        ("2024-01-21 01:30", 1.0),
    ]
    lake.bronze.land_lines(
        make_lines_df(
            spark, *((at, make_json_line(1, power=watts)) for at, watts in deliveries)
        ),
        "line_id",
    )
    silver = lake.silver()
    load.backfill(
        lake.bronze,
        silver,
        NOW,
        HourRange(utc("2024-01-21 01:00"), utc("2024-01-21 02:00")),
    )
    assert_rows(silver.read().select(POWER), [(2.0,)])


@pytest.mark.parametrize(
    "left_in",
    ["", "_temporary/0/task_202401301230_0001_m_000000"],
    ids=["published", "staged"],
)
def test_orphan_files_from_killed_load_cause_no_duplicates(spark, lake, left_in):
    """A killed write leaves files either published but not registered in the catalog, or in the staging directory."""
    scratch_silver = ScratchLake(spark).silver()
    scratch_silver.append(make_silver_df(spark, reading(1, "2024-01-30 10:00")))
    silver = lake.silver()
    partition = "measured_date=2024-01-30"
    shutil.copytree(
        local_path(scratch_silver.location) / partition,
        local_path(silver.location) / left_in / partition,
    )
    land_payloads(lake, make_json_line(1, "2024-01-30T10:00:00"), make_json_line(2))
    lake.load(NOW)
    assert_rows(spark.table(silver.name).select("device_id"), [(1,), (2,)])


def test_task_retries_do_not_change_rows_or_counts(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(
                "a made-up failure, after the task has passed on its rows"
            )

    lines_df = make_lines_df(
        spark, *(("2024-01-30 12:00", make_json_line(i // 2)) for i in range(40))
    )
    silver = lake.silver()
    report = load.merge_lines(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema), silver, NOW
    )
    assert report == load.LoadReport(40, 20, 20, (NOW.date(),), (NOW.date(),))
    assert silver.read().count() == 20


def test_teardown_preserves_data_files_for_redeploy(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path / "it's a lake 100%"),
        "redeployed_silver",
        "redeployed_gold",
    )
    land_payloads(lake, make_json_line(1, power=6000.0))
    lake.load(NOW)
    lake.deploy()
    for _ in range(2):
        lake.tear_down()
    assert lake.views.published() == []
    for _ in range(2):
        lake.deploy()
    assert_rows(spark.sql("SELECT kwh FROM redeployed_gold.v_hourly_energy"), [(6.0,)])


def test_views_and_audit_history_reflect_later_loads(spark, lake):
    lake.deploy()
    for minute in range(2):
        land_payloads(lake, make_json_line(1, f"2024-01-30T10:0{minute}:00", power=1.0))
        lake.load(NOW)
        assert (
            lake.views.query("SELECT sample_count FROM v_hourly_energy").first()[0]
            == minute + 1
        )
        assert_rows(
            spark.sql(f"SELECT summary['added_records'] FROM {lake.audit_table}"),
            [("1",)] * (minute + 1),
        )


def test_all_load_modes_record_commit_metrics_and_quarantine_rejects_once(lake):
    land_payloads(lake, make_json_line(1), "PING", "PING", "")
    lake.load(NOW)
    land_payloads(
        lake,
        make_json_line(1),
        make_json_line(2, "2024-01-01T00:00:00"),
        "PING",
        at="2024-01-30 01:00",
    )
    lake.backfill(NOW.replace(hour=13))
    land_payloads(
        lake,
        make_json_line(3),
        make_json_line(3, "2024-01-02T00:00:00"),
        make_json_line(None),
    )
    for hour in (14, 15):
        lake.catch_up(NOW.replace(hour=hour))
    metrics = ["added_records", "total_records", "changed_dates"]
    commits_df = lake.audit.history(*metrics).select(metrics)
    assert_rows(commits_df, [(0, 4, 0), (2, 4, 2), (1, 2, 1), (1, 1, 1)], ordered=True)
    quarantined_df = lake.spark.read.json(str(lake.bronze.errors_path)).select(
        "error_type", "payload"
    )
    assert_rows(
        quarantined_df,
        [*[("malformed", "PING")] * 3, ("missing_device", make_json_line(None))],
    )
    assert lake.bronze.quarantined().count() == 4


def test_heartbeat_load_deduplicates_and_preserves_nested_column(spark, lake):
    params = {"version": "0.9", "device_id": 1, "timestamp": None}
    heartbeat = {"device_id": 1, "measure_datetime": NOW, "full_sync_params": params}
    records_df = make_df(
        spark,
        HEARTBEAT_SCHEMA,
        [heartbeat, heartbeat, {"device_id": 2}, {"measure_datetime": NOW}],
    )
    table = lake.table("heartbeats", load.HEARTBEAT_TABLE_DEFINITION)
    assert [load.load_heartbeats(records_df, table) for _ in range(2)] == [1, 0]
    assert_rows(
        table.read().select("sync_date", "full_sync_params"), [(NOW.date(), params)]
    )
