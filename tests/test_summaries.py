"""Check Gold summaries, energy metrics and approximate aggregates against hand-computed and exact results."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    make_df,
    reading,
    collect_rows,
    run_sql,
    make_silver_df,
    utc,
)
from wattshed.operators import availability, energy, gold, reports, statistics
from wattshed.plans import fleet, reporting

DAY = date(2024, 1, 15)


@pytest.fixture(scope="module")
def two_meters(spark):
    return make_silver_df(
        spark,
        reading(1, f"{DAY} 10:00", 6000.0, voltage_a=209.0, power_factor_a=0.9),
        reading(1, f"{DAY} 10:01", 12000.0, voltage_a=231.0),
        reading(1, f"{DAY} 11:00", 3000.0, power_factor_a=0.8),
        reading(2, f"{DAY} 10:00", 30000.0, voltage_a=208.0, power_factor_a=1.0),
        reading(2, f"{DAY} 10:01", None, voltage_a=240.0, power_factor_a=0.5),
    )


def test_hourly_energy_requires_power_but_not_voltage(two_meters):
    hourly_df = gold.hourly_energy(two_meters)
    assert_rows(
        hourly_df,
        [
            (1, DAY, 10, 9000.0, 9.0, 2),
            (1, DAY, 11, 3000.0, 3.0, 1),
            (2, DAY, 10, 30000.0, 30.0, 1),
        ],
    )
    assert_rows(
        reports.consumption_ranking(hourly_df, DAY),
        [(2, 30.0), (1, 12.0)],
        ordered=True,
    )


def test_daily_summary_requires_power_and_voltage_and_rollup_averages_peaks(two_meters):
    daily_df = gold.daily_device_summary(two_meters)
    expected = [
        (1, DAY, 209.0, 220.0, 231.0, 12000.0, 0.3, 2, 0.9),
        (2, DAY, 208.0, 208.0, 208.0, 3e4, 0.5, 1, 1.0),
    ]
    assert_rows(daily_df, expected)
    assert_rows(
        gold.compute_fleet_daily_rollup(daily_df), [(DAY, 2, 0.8, 21000.0, 30000.0)]
    )
    assert_rows(
        reports.voltage_out_of_band(daily_df, 209, 231), [(2, DAY, 208.0, 208.0)]
    )


def test_energy_metrics_agree_at_one_reading_per_minute(spark):
    silver_df = make_silver_df(
        spark,
        *(
            reading(1, f"{DAY} 10:{minute:02}", 6000.0, voltage_a=220.0)
            for minute in range(60)
        ),
    )
    assert_rows(gold.hourly_energy(silver_df).select("kwh"), [(6.0,)])
    assert_rows(gold.daily_device_summary(silver_df).select("total_kwh"), [(6.0,)])
    assert_rows(energy.compute_time_weighted_energy(silver_df), [(1, DAY, 3600.0, 6.0)])


def test_intervals_split_and_interpolate_across_midnight_at_unix_epoch(spark):
    silver_df = make_silver_df(
        spark,
        reading(1, "1969-12-31 23:40", 3600.0),
        reading(1, "1970-01-01 00:10", 600.0),
    )
    expected_daily = [
        (1, date(1969, 12, 31), 1200.0, 1.2),
        (1, date(1970, 1, 1), 660.0, 0.61),
    ]
    assert_rows(energy.compute_time_weighted_energy(silver_df), expected_daily)
    expected_grid = [
        (1, utc("1969-12-31 23:45"), 3100.0, True),
        (1, utc("1970-01-01"), 1600.0, True),
    ]
    assert_rows(energy.resample_power(silver_df), expected_grid)


def test_coincident_peak_breaks_ties_by_earliest_hour(spark):
    silver_df = make_silver_df(
        spark, reading(1, f"{DAY} 09:00", 5.0), reading(2, f"{DAY} 03:00", 5.0)
    )
    assert_rows(
        energy.compute_coincident_peak(gold.hourly_energy(silver_df)),
        [(DAY, 3, 5.0, 1, 10.0)],
    )


def test_sample_grid_has_no_gaps_or_duplicates_for_long_run(spark):
    start = utc("2024-01-01 00:00:00.000001")
    runs_df = make_df(
        spark,
        "device_id bigint, started_at timestamp, ended_at timestamp, tick_seconds int",
        [(1, start, None, 1)],
    )
    grid_df = availability.build_sample_grid(
        runs_df, now=start + timedelta(seconds=8192)
    )
    assert_rows(
        grid_df, [(1, start + timedelta(seconds=tick), 1) for tick in range(8193)]
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT measured_date, list(threephase_active_power) FROM silver_readings
        WHERE threephase_active_power IS NOT NULL GROUP BY ALL
    """
    powers_by_day = dict(collect_rows(run_sql(data_dir, sql)))
    result = collect_rows(reporting.approx_power_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in result} == {
        day: len(powers) for day, powers in powers_by_day.items()
    }
    for day, count, *estimates in result:
        for fraction, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                sum(power < estimate for power in powers_by_day[day])
                <= (fraction + 0.001) * count + 1
            )
            assert (
                sum(power <= estimate for power in powers_by_day[day])
                >= (fraction - 0.001) * count - 1
            )


def test_approx_quantiles_rank_nan_highest(spark):
    powers = [math.nan] * 2 + [math.inf] * 6 + [float(watts) for watts in range(92)]
    silver_df = make_silver_df(
        spark,
        *(
            reading(device, f"{DAY} 10:00", watts)
            for device, watts in enumerate(powers)
        ),
    )
    assert_rows(
        statistics.approx_power_quantiles(silver_df),
        [(DAY, 100, 49.0, math.inf, math.nan)],
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_active_device_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT day, count(*) FILTER (measured_date = day), count(DISTINCT device_id) FILTER (measured_date = day),
            count(DISTINCT device_id)
        FROM (SELECT DISTINCT measured_date AS day FROM silver_readings)
        JOIN silver_readings ON measured_date BETWEEN day - 6 AND day GROUP BY day ORDER BY day
    """
    exact = collect_rows(run_sql(data_dir, sql))
    expected = [
        (day, count, *(pytest.approx(n, rel=0.02) for n in device_counts))
        for day, count, *device_counts in exact
    ]
    assert (
        sorted(collect_rows(reporting.approx_active_devices(spark, data_dir)))
        == expected
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_json_round_trip_preserves_values_and_field_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sources = {
        "reading": ("silver_readings", "device_id", "measured_at"),
        "sync": ("sync_records", "device_id", "measure_datetime"),
        "device": ("device_registry", "id", "last_change"),
    }
    expected = Counter()
    for record_type, (table, device_col, time_col) in sources.items():
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            payload = {
                name: value
                for name, value in row.items()
                if name not in ("measured_date", "_ingested_at")
            }
            json_text = json.dumps(
                payload,
                default=lambda ts: datetime.isoformat(ts, timespec="microseconds"),
            )
            expected[record_type, row[device_col], row[time_col], json_text] += 1
    result = collect_rows(fleet.records_to_json(spark, data_dir))
    assert (
        Counter(
            (*keys, json.dumps(json.loads(json_text))) for *keys, json_text in result
        )
        == expected
    )
