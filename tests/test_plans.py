"""Compare each plan's output with its reference SQL."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future

import duckdb
import pytest

from tests.support import (
    assert_matches_sql,
    assert_one_choice_per_key,
    running_together,
)
from wattshed.plans.catalogue import discover_plans

PLANS = discover_plans()

# Plans that guarantee row order.
ORDERED_PLANS = {
    "consumption_ranking",
    "daily_recent",
    "device_last_seen",
    "fleet_history",
    "fleet_trend",
    "hourly_preview",
    "hourly_today",
    "load_history",
    "top_device_days",
    "voltage_out_of_band",
}

# Plans with no SQL equivalent. Each is tested separately using error bounds, held-out accuracy or a round trip.
PLANS_WITHOUT_SQL = {
    "approx_active_devices",
    "approx_power_quantiles",
    "device_category_classifier",
    "load_shape_clusters",
    "meter_fault_detection",
    "next_day_load_forecast",
    "records_to_json",
}

# Plans whose reference SQL omits some columns: (SQL constant name, excluded columns, predicate each row must satisfy).
PLANS_WITH_PARTIAL_SQL = {
    "audited_loads": (
        "AUDITED_LOADS_FIGURES",
        ["snapshot_id"],
        "count(snapshot_id) OVER (PARTITION BY snapshot_id) = 1",
    ),
    "silver_compaction": (
        "SILVER_COMPACTION_CONTENTS",
        ["files_before", "files_after"],
        "files_before >= load_count AND if(is_past, files_after BETWEEN 1 AND 8, files_after = files_before)",
    ),
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected plans concurrently and yield their futures, keyed by plan name and dataset fixture name."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_plan_matches_sql"
    ]
    jobs = {
        (case["name"], case["tables"]): (
            PLANS[case["name"]],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    with running_together(spark, jobs) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLANS_WITHOUT_SQL]
)
def test_plan_matches_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = vars(importlib.import_module(f"{PLANS[name].__module__}_sql"))
    result = results[name, tables].result()
    if name in PLANS_WITH_PARTIAL_SQL:
        sql_name, excluded_columns, predicate = PLANS_WITH_PARTIAL_SQL[name]
        assert_matches_sql(
            result.drop_columns(excluded_columns), data_dir, reference_sql[sql_name]
        )
        assert all(
            is_valid
            for (is_valid,) in duckdb.from_arrow(result).select(predicate).fetchall()
        )
    elif choices_sql := reference_sql.get(f"{name.upper()}_CHOICES"):
        assert_one_choice_per_key(
            result,
            data_dir,
            choices_sql,
            key_width=3 if "kind" in result.column_names else 2,
        )
    else:
        assert_matches_sql(
            result, data_dir, reference_sql[name.upper()], ordered=name in ORDERED_PLANS
        )


def test_plan_sessions_use_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone")
        == "Australia/Adelaide"
    )


@pytest.mark.parametrize("name", sorted(PLANS_WITHOUT_SQL))
def test_plan_without_sql_is_empty_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
