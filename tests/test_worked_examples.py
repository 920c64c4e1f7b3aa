"""Boundary tests for the monitoring rules, with hand-calculated expected results."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

from tests.support import (
    assert_rows,
    make_feed_df,
    make_df,
    make_json_line,
    make_lines_df,
    reading,
    make_silver_df,
    utc,
)
from wattshed.jobs import refresh, upkeep
from wattshed.operators import (
    availability,
    delivery,
    energy,
    heartbeats,
    quality,
    reconciliation,
    serialization,
    voltage,
)
from wattshed.schemas import (
    DEVICE_CONFIG_SCHEMA,
    HEARTBEAT_SCHEMA,
    POWER,
    REGISTRY_SCHEMA,
    TABLE_SCHEMAS,
)
from wattshed.sources.revised_table import VersionedTable

DAY = date(2024, 1, 30)
MICROSECOND = timedelta(microseconds=1)


def at(time: str):
    return utc(f"{DAY} {time}")


def phase_fields(metric: str, *values: float | None) -> dict:
    return {f"{metric}_{phase}": value for phase, value in zip("abc", values)}


def make_heartbeats_df(spark, *records: tuple[int, str, dict]):
    rows = [
        {"device_id": device, "measure_datetime": at(time)} | fields
        for device, time, fields in records
    ]
    return make_df(spark, HEARTBEAT_SCHEMA, rows)


def test_unbalance_uses_magnitudes_and_counts_zero_voltage_readings(spark):
    silver_df = make_silver_df(
        spark,
        reading(1, at("10:00"), **phase_fields("voltage", 0.0, 0.0, 0.0)),
        reading(
            2,
            at("10:00"),
            **phase_fields("voltage", 210.0, 200.0, 190.0),
            **phase_fields("current", -20.0, 10.0, 10.0),
        ),
        reading(2, at("10:01"), **phase_fields("voltage", 204.0, 200.0, 196.0)),
        reading(3, at("10:00"), **phase_fields("voltage", 220.0, 220.0, None)),
    )
    assert_rows(
        voltage.compute_daily_unbalance(silver_df),
        [(1, DAY, 1, 0.0, 0.0, 0, None), (2, DAY, 2, 0.035, 0.05, 1, 0.5)],
    )


def test_excursion_episode_ends_on_in_range_reading_or_gap_over_two_hours(spark):
    voltages = {
        "00:00": 208.0,
        "00:01": None,
        "02:00": 205.0,
        "04:00:01": 207.0,
        "04:01": 209.0,
        "04:02": 231.5,
    }
    silver_df = make_silver_df(
        spark,
        *(reading(1, at(time), voltage_a=value) for time, value in voltages.items()),
    )
    assert_rows(
        voltage.find_excursion_episodes(
            silver_df, make_df(spark, DEVICE_CONFIG_SCHEMA, [])
        ),
        [
            (1, at("00:00"), at("02:00"), "sag", 2, 205.0),
            (1, at("04:00:01"), at("04:00:01"), "sag", 1, 207.0),
            (1, at("04:02"), at("04:02"), "swell", 1, 231.5),
        ],
    )


def test_load_coverage_counts_each_line_in_exactly_one_category(spark):
    payloads = [
        make_json_line(1),
        make_json_line(1, "2024-01-30T07:00:00-03:00"),
        make_json_line(2),
        "PING",
        "PING",
        " ",
    ]
    lines_df = make_lines_df(
        spark,
        *((f"{DAY} 10:59", payload) for payload in payloads),
        (f"{DAY} 11:00", make_json_line(1)),
    )
    coverage_df = delivery.compute_load_coverage(
        lines_df, make_silver_df(spark, reading(1, at("10:00")))
    )
    assert_rows(
        coverage_df, [(at("10:00"), 5, 2, 1, 1, 1), (at("11:00"), 1, 0, 0, 1, 0)]
    )


def test_exactly_one_percent_missing_is_within_tolerance(spark):
    ticks_df = make_df(
        spark,
        TABLE_SCHEMAS["producer_ticks"],
        [*[(1, 1, at("10:00"), 100)] * 2, (1, 2, utc("2024-01-31"), 1)],
    )
    silver_df = make_silver_df(
        spark, *(reading(device, at("10:00")) for device in range(99))
    )
    expected = [
        ("2024-01-30", 100, 99, 1, True),
        ("2024-01-31", 1, 0, 1, False),
        ("all", 101, 99, 2, False),
    ]
    assert_rows(delivery.reconcile_delivery_counts(ticks_df, silver_df), expected)


def test_record_is_late_only_when_delay_exceeds_six_hours(spark):
    times = ["12:00:01", "12:00:00", "06:00:00", "05:59:59", "25:00:00"]
    records = [
        {"record_id": n, "measured_at": f"{DAY}T{time}"} for n, time in enumerate(times)
    ]
    feed_df = make_feed_df(
        spark,
        *(record | {"delivered_at": at("12:00")} for record in [*records, records[3]]),
    )
    assert_rows(
        delivery.compute_lateness(feed_df),
        [(at("12:00"), 5, 5, 1, 1, 10800.0, 21601.0)],
    )


def test_stuck_power_requires_five_equal_nonzero_readings(spark):
    powers = [7.0, 7.0, None, 7.0, 7.0, 7.0, *[8.0] * 4, *[0.0] * 5]
    silver_df = make_silver_df(
        spark,
        *(
            reading(1, at(f"10:{minute + 12}"), watts)
            for minute, watts in enumerate(powers)
        ),
    )
    assert_rows(
        quality.find_stuck_power_runs(silver_df),
        [(1, at("10:12"), at("10:17"), 7.0, 5)],
    )


def test_range_check_bounds_are_inclusive(spark):
    boundary_values = {
        "frequency_a": 60.1,
        "power_factor_a": 1.0,
        "temperature": 30.0,
        "current_a": 0.0,
    }
    invalid_values = {
        "frequency_a": 59.89,
        "power_factor_a": -0.01,
        "temperature": math.nan,
        "current_a": -0.01,
    }
    silver_df = make_silver_df(
        spark,
        reading(
            1,
            at("10:00"),
            3.02,
            **boundary_values,
            **phase_fields("active_power", 1.0, 1.0, 1.0),
        ),
        reading(
            2,
            at("10:00"),
            3.03,
            **invalid_values,
            **phase_fields("active_power", 1.0, 1.0, 1.0),
        ),
        reading(3, at("10:00")),
    )
    expected = [
        (DAY, name, 3 if name == "empty" else 2, 1) for name in quality.METER_RULES
    ]
    assert_rows(quality.count_rule_failures(silver_df), expected)


def test_correction_baseline_falls_back_from_silver_to_first_feed_record(spark):
    versions = [(1, 5.0), (1, 6.0), (2, 7.0), (2, 7.0), (2, None)]
    timestamps = {"delivered_at": at("12:00"), "measured_at": f"{DAY}T10:00:00"}
    feed_df = make_feed_df(
        spark,
        *(
            {"record_id": n, "device_id": device, POWER: watts} | timestamps
            for n, (device, watts) in enumerate(versions)
        ),
    )
    assert_rows(
        quality.find_ignored_corrections(
            feed_df, make_silver_df(spark, reading(1, at("10:00"), 6.0))
        ),
        [
            (0, 1, at("10:00"), "silver", 1, 6.0, 5.0),
            (4, 2, at("10:00"), "feed", 1, 7.0, None),
        ],
    )


def test_reporting_gap_must_exceed_three_typical_intervals(spark):
    times = ["10:00", "10:01", "10:02", "10:03", "10:06", "10:09:00.000001"]
    gaps_df = availability.find_reporting_gaps(
        make_silver_df(spark, *(reading(1, at(time)) for time in times))
    )
    assert_rows(gaps_df, [(1, at("10:06"), at("10:09:00.000001"), 180.000001, 60.0)])


def test_device_becomes_silent_exactly_one_day_after_last_reading(spark):
    now, cutoff = at("09:00"), utc("2024-01-29 09:00")
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [{"id": n, "status": int(n < 5), "send_data": 1} for n in range(1, 6)],
    )
    silver_df = make_silver_df(
        spark,
        reading(1, cutoff + MICROSECOND),
        reading(2, cutoff),
        reading(3, now + MICROSECOND),
    )
    assert_rows(
        availability.find_silent_devices(
            registry_df, silver_df, make_heartbeats_df(spark, (4, "09:00", {})), now
        ).drop("company_id"),
        [
            (2, cutoff, None, "offline"),
            (3, None, None, "never_seen"),
            (4, None, now, "heartbeat_only"),
        ],
    )


def test_uptime_is_truncated_to_seconds_and_null_before_boot(spark):
    boot = {"bringup_at": int(at("10:00").timestamp()), "uptime": 62}
    heartbeats_df = make_heartbeats_df(
        spark,
        (1, "10:00:59.999999", boot),
        (2, "10:00", boot),
        (3, "09:59:59.999999", boot),
    )
    uptime_df = heartbeats.with_uptime(heartbeats_df).select(
        "device_id", "uptime_seconds", "counter_drift"
    )
    assert_rows(uptime_df, [(1, 59, 3), (2, 0, 62), (3, None, None)])


def test_detects_reboots_and_rollbacks_across_nulls_and_unsynced_clocks(spark):
    def make_state(
        boot: int | None,
        firmware: str | None,
        signal: float | None,
        synced: bool | None = None,
    ) -> dict:
        return {
            "bringup_at": boot,
            "firmware_app_ver": firmware,
            "wifi_signal": signal,
            "ntp_synced": synced,
        }

    heartbeats_df = make_heartbeats_df(
        spark,
        *[(1, "10:00", make_state(100, "1.0", -70.0))] * 2,
        (1, "11:00", make_state(None, None, None)),
        (1, "12:00", make_state(200, "2.0", -50.0)),
        (1, "13:00", make_state(900, "9.9", -99.0, synced=False)),
        (1, "14:00", make_state(200, "1.0", -60.0)),
        (1, "15:00", make_state(150, "1.0", None)),
    )
    assert_rows(
        heartbeats.compute_daily_health(heartbeats_df),
        [(1, DAY, 5, 1, -70.0, -60.0, 2)],
    )
    firmware_periods = [
        ("1.0", "10:00", "10:00", 1),
        ("2.0", "12:00", "12:00", 1),
        ("1.0", "14:00", "15:00", 2),
    ]
    expected = [
        (1, version, at(first), at(last), count)
        for version, first, last, count in firmware_periods
    ]
    assert_rows(heartbeats.build_firmware_history(heartbeats_df), expected)


def test_registry_upsert_updates_device_only_when_export_is_newer(spark, lake):
    def make_devices_df(*versions: tuple):
        rows = [
            {"id": id_, "last_change": time and at(time), "title": title}
            for id_, time, title in versions
        ]
        return make_df(spark, REGISTRY_SCHEMA, rows)

    registry = refresh.registry_table(spark, lake.path("registry"))
    registry.replace(
        make_devices_df(
            (1, "10:00", "stored"), (2, None, "stored"), (3, "10:00", "stored")
        )
    )
    exports_df = make_devices_df(
        (1, "10:00", "1"),
        (2, "09:00", "2"),
        (2, "09:00", "3"),
        (3, None, "4"),
        (4, None, "5"),
    )
    refresh.apply_registry_exports(
        registry, exports_df.selectExpr("*", "bigint(title) AS record_id")
    )
    assert_rows(
        registry.read().select("id", "title"),
        [(1, "stored"), (2, "3"), (3, "stored"), (4, "5")],
    )


def test_local_day_boundary_uses_device_timezone(spark):
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [{"id": n, "company_id": 7, "timezone": zone} for n, zone in [(1, -3), (2, 0)]],
    )
    times = [(1, "02:59:59"), (1, "03:00"), (2, "02:00"), (3, "02:00")]
    silver_df = make_silver_df(
        spark,
        *(
            reading(device, at(time), 60_000.0, voltage_a=220.0)
            for device, time in times
        ),
    )
    previous_day = date(2024, 1, 29)
    expected = [
        (7, previous_day, 1, 1.0, 60_000.0),
        (7, DAY, 2, 2.0, 60_000.0),
        (None, previous_day, 1, 1.0, 60_000.0),
    ]
    assert_rows(
        energy.compute_company_local_day_energy(silver_df, registry_df), expected
    )


def test_object_expires_exactly_at_retention_boundary(spark, lake):
    week_ago = utc("2024-01-23")
    listing = [
        ("landing/instantaneous/a", 1, week_ago),
        ("landing/instantaneous/b", 2, week_ago + MICROSECOND),
        ("landing/tmp/c", 4, utc("2024-01-29")),
        ("landing/tmp_kept/d", 8, week_ago),
        ("landing/Errors/e", 16, week_ago),
    ]
    objects_df = make_df(spark, TABLE_SCHEMAS["storage_objects"], listing)
    report_df = upkeep.expiry_report(
        objects_df, at("00:00"), VersionedTable(spark, lake.path("manifest"))
    )
    assert_rows(
        report_df, [("bronze", 2, 3, 1, 1), ("tmp", 1, 4, 1, 4), ("kept", 2, 24, 0, 0)]
    )


def test_monthly_peak_demand_breaks_ties_by_earliest_quarter_hour(spark):
    samples = [
        ("10:00", 100, 200),
        ("10:14:59", 300, 0),
        ("10:15", 200.0000001, None),
        ("10:30", -100, 300),
    ]
    readings = [
        reading(1, at(time), watts, threephase_apparent_power=va)
        for time, watts, va in samples
    ]
    silver_df = make_silver_df(
        spark,
        *readings,
        reading(1, at("11:00"), math.inf),
        reading(2, at("11:00"), 0.0),
    )
    month, mean = date(2024, 1, 1), 300.0000001 / 3
    assert_rows(
        energy.compute_monthly_demand(silver_df),
        [
            (1, month, 3, 200.0000001, at("10:00"), mean, 0.5, 0.4),
            (2, month, 1, 0.0, at("11:00"), 0.0, None, None),
        ],
    )


def test_registry_reconciliation_uses_latest_valid_report_per_device(spark):
    entries = [
        {
            "id": 1,
            "mac_address": " AA ",
            "serial": "S1",
            "descommissioning_date": at("11:00"),
        },
        {"id": 2, "descommissioning_date": at("09:00")},
    ]
    silver_df = make_silver_df(
        spark,
        reading(1, at("11:00"), mac_address="aa"),
        reading(3, at("08:00"), mac_address="cc"),
    )
    heartbeats_df = make_heartbeats_df(
        spark,
        (1, "10:00", {"mac_address": "bb", "serial": "s2", "firmware_app_ver": "1.0"}),
        (1, "10:00", {"serial": "S3"}),
        (1, "10:30", {"serial": " "}),
        (1, "12:00", {"serial": "s1", "ntp_synced": False}),
        (2, "10:00", {}),
    )
    assert_rows(
        reconciliation.find_registry_discrepancies(
            make_df(spark, REGISTRY_SCHEMA, entries), silver_df, heartbeats_df
        ),
        [
            (1, "serial", "s1", "s3", at("11:00")),
            (1, "firmware_app_ver", None, "1.0", at("11:00")),
            (2, "after_decommissioning", None, None, at("10:00")),
            (3, "unregistered", None, None, at("08:00")),
        ],
    )


def test_json_distinguishes_non_finite_numbers_from_nan_strings(spark):
    non_finite = {
        "voltage_a": math.inf,
        "voltage_b": -math.inf,
        "neutral_current": math.nan,
    }
    silver_df = make_silver_df(
        spark, reading(1, at("10:00"), mac_address="NaN", **non_finite)
    )
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [{"id": 2, "title": '{"relacao_tp":"NaN"}', "relacao_tp": math.inf}],
    )
    json_rows = (
        serialization.records_to_json(silver_df, make_heartbeats_df(spark), registry_df)
        .orderBy("device_id")
        .collect()
    )
    measurement, device = (json.loads(row.json_text) for row in json_rows)
    assert (
        repr([measurement[name] for name in ["mac_address", *non_finite]])
        == "['NaN', inf, -inf, nan]"
    )
    assert (device["title"], device["relacao_tp"]) == ('{"relacao_tp":"NaN"}', math.inf)
