"""Tests for physical plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import physical_plan
from wattshed.operators import cleaning
from wattshed.plans import derivations, fleet, landing, monitoring, reporting
from wattshed.sources.tables import read_table

ORDER_DEPENDENT_PLANS = [
    reporting.time_weighted_energy,
    reporting.resampled_power,
    monitoring.expected_sample_grid,
    monitoring.voltage_excursion_episodes,
    monitoring.stuck_power_runs,
    monitoring.delivery_progress,
    fleet.reading_heartbeat_asof,
    fleet.device_health_daily,
]
ROW_WISE_PLANS = [
    derivations.line_voltages,
    derivations.power_triangle,
    derivations.meter_precision,
    fleet.records_to_json,
]
CONFIG_JOIN_PLANS = [derivations.attach_device_config, derivations.custom_load_profile]


def test_date_filter_is_pushed_down_through_both_aggregations(spark, small_dir):
    plan = physical_plan(reporting.fleet_trend(spark, small_dir))
    assert "GreaterThanOrEqual(measured_date,2024-01-23)" in plan
    assert (
        "struct<device_id:bigint,voltage_a:double,threephase_active_power:double,measured_date:date>"
        in plan
    )


def test_date_filter_on_fleet_view_prunes_silver_partitions(lake):
    lake.deploy()
    plan = physical_plan(
        lake.views.query(
            "SELECT * FROM v_fleet_daily_rollup WHERE measured_date = '2024-01-30'"
        )
    )
    assert re.search(r"PartitionFilters: .*measured_date#\d+ = 2024-01-30", plan)


def test_top_n_report_avoids_global_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        reporting.top_device_days(spark, small_dir)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    assert "partial_min_by" in physical_plan(landing.clean_readings(spark, small_dir))


def test_validation_parses_json_fields_once(spark, small_dir):
    valid_df = cleaning.filter_valid_records(
        cleaning.parse_lines(read_table(spark, small_dir, "bronze_lines"))
    )
    assert physical_plan(valid_df).count("from_json(StructField(device_id") == 1


@pytest.mark.parametrize("plan", ROW_WISE_PLANS + CONFIG_JOIN_PLANS)
def test_row_wise_plans_avoid_shuffles_and_python_udfs(spark, small_dir, plan):
    assert not re.search(
        "hashpartitioning|Python", physical_plan(plan(spark, small_dir))
    )


@pytest.mark.parametrize("plan", ORDER_DEPENDENT_PLANS)
def test_order_dependent_plans_subpartition_windows_and_avoid_cross_joins(
    spark, small_dir, plan
):
    plan_text = physical_plan(plan(spark, small_dir))
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan_text
    )
    assert windows and all(re.search("_slice|_group", window) for window in windows)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python", plan_text
    )
