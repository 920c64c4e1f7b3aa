"""Tests for the ML models, using held-out accuracy and synthetic cases."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    reading,
    collect_rows,
    run_sql,
    make_silver_df,
    utc,
)
from wattshed.models import anomalies, faults, forecast, load_shapes, thermal
from wattshed.operators import gold
from wattshed.plans import learning, learning_sql
from wattshed.plans.common_sql import hour_of, select_hourly_summary
from wattshed.schemas import DEVICE_CONFIG_SCHEMA, HEARTBEAT_SCHEMA, PHASES, POWER
from wattshed.sources.tables import read_table

RETAIL_CURVE = [5.0 if 9 <= hour < 18 else 1.0 for hour in range(24)]
STREETLIGHT_CURVE = [0.0 if 6 <= hour < 18 else 2.0 for hour in range(24)]


def make_load_curves_df(spark, curves: dict[int, list]):
    samples = (
        (device, hour, watts)
        for device, curve in curves.items()
        for hour, watts in enumerate(curve)
    )
    return make_silver_df(
        spark,
        *(
            reading(device, f"2024-01-15 {hour:02}:30", watts)
            for device, hour, watts in samples
        ),
    )


def test_clusters_are_compact_and_shapes_are_assigned_to_nearest_centroid(
    spark, large_dir
):
    sql = f"""
        SELECT device_id, list(watts ORDER BY h)
        FROM (SELECT device_id, {hour_of("measured_at")} AS h, avg({POWER}) AS watts FROM silver_readings GROUP BY ALL)
        GROUP BY ALL HAVING count(watts) = 24 ORDER BY device_id
    """
    devices, curves = map(np.array, zip(*collect_rows(run_sql(large_dir, sql))))
    peaks = np.abs(curves).max(axis=1)
    shapes = curves / peaks[:, None]
    result = (
        learning.load_shape_clusters(spark, large_dir).orderBy("device_id").toPandas()
    )
    assert list(result.device_id) == list(devices) and set(result.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    centroids = [
        shapes[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)
    ]
    distances = np.stack(
        [np.linalg.norm(shapes - centroid, axis=1) for centroid in centroids], axis=1
    )
    assert np.allclose(result.curve_peak_w, peaks)
    assert np.allclose(
        result.distance, distances[np.arange(len(shapes)), result.cluster_id]
    )
    assert (result.distance <= distances.min(axis=1) + 0.001).all()
    assert (result.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_few_distinct_shapes_get_separate_clusters_and_invalid_curves_are_excluded(
    spark,
):
    invalid_curves = {
        4: [0.0] * 24,
        5: RETAIL_CURVE[:23],
        6: [math.nan, *RETAIL_CURVE[1:]],
        7: [None, *RETAIL_CURVE[1:]],
    }
    silver_df = make_load_curves_df(
        spark,
        {
            1: RETAIL_CURVE,
            2: [2 * watts for watts in RETAIL_CURVE],
            3: STREETLIGHT_CURVE,
        }
        | invalid_curves,
    )
    retail, scaled_retail, streetlight = (
        load_shapes.cluster_load_shapes(silver_df).orderBy("device_id").collect()
    )
    assert retail.cluster_id == scaled_retail.cluster_id and {
        retail.cluster_id,
        streetlight.cluster_id,
    } == {0, 1}
    assert [row.distance for row in (retail, scaled_retail, streetlight)] == [0, 0, 0]


def test_empty_cluster_is_reseeded_with_farthest_shape(spark):
    shapes_df = make_df(
        spark, "shape array<double>", [([level] * 24,) for level in (0.0, 0.25, 1.0)]
    )
    centroids = load_shapes._refine_centroids(
        shapes_df, [[0.0] * 24, [50.0] * 24], clusters=2
    )
    assert centroids == [[0.125] * 24, [1.0] * 24]


def test_classifier_beats_majority_class_baseline(spark, large_dir):
    labelled = (
        learning.device_category_classifier(spark, large_dir)
        .where("category IS NOT NULL")
        .toPandas()
    )
    baseline_accuracy = labelled.category.value_counts(normalize=True).max()
    assert len(labelled) >= 100
    assert (
        labelled.category == labelled.predicted_category
    ).mean() >= baseline_accuracy + 0.4


@pytest.mark.parametrize("own_label", ["shop", "lamp", "a typo", None])
def test_own_label_does_not_leak_into_prediction(spark, own_label):
    silver_df = make_load_curves_df(
        spark,
        {
            1: RETAIL_CURVE,
            2: RETAIL_CURVE,
            3: STREETLIGHT_CURVE,
            4: STREETLIGHT_CURVE,
            5: STREETLIGHT_CURVE,
        },
    )
    registry_df = make_df(
        spark,
        "id bigint, category string",
        [(1, own_label), (2, "shop"), (3, "lamp"), (4, "lamp")],
    )
    predicted = dict(
        load_shapes.predict_categories(silver_df, registry_df)
        .drop("category")
        .collect()
    )
    assert predicted == {1: "shop", 2: own_label or "lamp", 3: "lamp", 4: "lamp"}


def test_identical_shapes_get_majority_label(spark):
    registry_df = make_df(
        spark, "id bigint, category string", enumerate(["lamp"] + ["shop"] * 8)
    )
    result = load_shapes.predict_categories(
        make_load_curves_df(spark, dict.fromkeys(range(9), RETAIL_CURVE)), registry_df
    )
    assert_rows(result.select("predicted_category"), [("shop",)] * 9)


def test_sole_labelled_device_gets_no_prediction(spark):
    registry_df = make_df(spark, "id bigint, category string", [(1, "shop"), (2, None)])
    result = load_shapes.predict_categories(
        make_load_curves_df(spark, {1: RETAIL_CURVE, 2: [0.0] * 24}), registry_df
    )
    assert_rows(result, [(1, "shop", None), (2, None, "shop")])


def test_forecast_beats_device_mean_baseline(spark, large_dir):
    sql = f"SELECT device_id, avg(avg_active_power_w) FROM {select_hourly_summary()} WHERE measured_date < '2024-01-29' GROUP BY ALL"
    means = dict(collect_rows(run_sql(large_dir, sql)))
    result = learning.next_day_load_forecast(spark, large_dir).toPandas()
    assert len(result) == 24 * len(means) and result.forecast_w.notna().all()
    baseline_error = (result.actual_w - result.device_id.map(means)).abs().sum()
    assert (result.actual_w - result.forecast_w).abs().sum() <= 0.5 * baseline_error


def test_forecast_uses_only_data_before_forecast_date(spark, awkward_dir):
    forecast_date = date(2024, 1, 29)
    silver_df = read_table(spark, awkward_dir, "silver_readings")
    full_data_forecast, history_only_forecast = (
        forecast.forecast_day(gold.hourly_energy(df), forecast_date).drop("actual_w")
        for df in (silver_df, silver_df.where(F.col("measured_date") < forecast_date))
    )
    assert_rows(full_data_forecast, collect_rows(history_only_forecast))


def test_forecast_is_historical_median_for_hour_of_day(spark):
    history = [
        reading(1, f"2024-01-1{day} 10:00", watts)
        for day, watts in enumerate([1.0, 2.0, 4.0, 900.0, math.nan])
    ]
    silver_df = make_silver_df(
        spark,
        *history,
        reading(1, "2024-01-10 11:00", 5.0),
        reading(1, "2024-01-20 12:00", 7.0),
    )
    result = forecast.forecast_day(gold.hourly_energy(silver_df), date(2024, 1, 20))
    expected = [(1, 10, 3.0, None), (1, 11, 5.0, None), (1, 12, 4.0, 7.0)]
    assert_rows(result.where("hour_of_day BETWEEN 10 AND 12"), expected)


def test_temperature_fit_has_zero_error_on_linear_data(spark):
    def make_readings(device, powers):
        start = utc("2024-01-15")
        return [
            reading(
                device,
                start + timedelta(minutes=minute),
                watts,
                temperature=20.1 + 7.3 * abs(watts) / 1000,
            )
            for minute, watts in enumerate(powers)
        ]

    random_powers = [random.Random(n).uniform(-1e7, 1e7) for n in range(50)]
    silver_df = make_silver_df(
        spark,
        *make_readings(1, [*random_powers, math.inf]),
        *make_readings(2, [5.0, -5.0] * 9),
        *make_readings(3, random_powers[:9]),
    )
    assert_rows(thermal.fit_temperature_to_load(silver_df), [(1, 50, 7.3, 20.1, 0.0)])


def test_only_power_spike_is_flagged_as_anomaly(spark):
    powers = [10.0, 11.0, 12.0, 13.0, 100.0, math.nan, math.inf]
    silver_df = make_silver_df(
        spark,
        *(
            reading(1, f"2024-01-1{day} 10:00", watts)
            for day, watts in enumerate(powers)
        ),
    )
    scores_df = anomalies.score_power_anomalies(silver_df).select(
        "baseline_w", "spread_w", "score", "is_anomaly"
    )
    assert_rows(
        scores_df,
        [(12.0, 1.0, 0.6745 * (watts - 12), watts == 100) for watts in powers[:5]],
    )


def test_anomaly_scores_match_sql_for_oversized_groups(spark, awkward_dir):
    scores_df = anomalies.score_power_anomalies(
        read_table(spark, awkward_dir, "silver_readings"), max_group_values=10
    )
    assert_matches_sql(scores_df, awkward_dir, learning_sql.POWER_ANOMALY_SCORES)


def make_healthy_reading(rng: random.Random, device: int, minute: int) -> dict:
    fields = {"temperature": rng.uniform(30, 45), "neutral_current": 0.3}
    for index, phase in enumerate(PHASES):
        volts = rng.gauss(220, 2)
        amps = (1 + device) * rng.uniform(0.9, 1.1)
        fields |= {
            f"voltage_{phase}": volts,
            f"current_{phase}": amps,
            f"power_factor_{phase}": 0.9,
        }
        fields |= {
            f"active_power_{phase}": volts * amps * 0.9,
            f"angle_{phase}": 120.0 * index + rng.gauss(0, 1),
        }
    total_power = sum(fields[f"active_power_{phase}"] for phase in PHASES)
    return reading(device, f"2024-01-15 10:{minute:02}", total_power, **fields)


def test_injected_faults_rank_highest_with_expected_cause(spark):
    def underreport_power(row):
        return {
            name: 0.6 * value for name, value in row.items() if "active_power" in name
        }

    injected_faults = {
        0: (
            lambda row: {"current_b": -row["current_b"]},
            "miswired",
            "reversed_current",
        ),
        1: (
            lambda row: {"angle_b": row["angle_c"], "angle_c": row["angle_b"]},
            "miswired",
            "phase_order",
        ),
        2: (underreport_power, "tampered", "unregistered_power"),
        3: (lambda row: {"temperature": 80.0}, "faulty", "running_hot"),
        4: (lambda row: {}, "miswired", "voltage_off_rating"),
    }
    rng = random.Random(0)
    rows = [
        make_healthy_reading(rng, device, minute)
        for device in range(40)
        for minute in range(30)
    ]
    rows = [
        (
            row | injected_faults[row["device_id"]][0](row)
            if row["device_id"] in injected_faults
            else row
        )
        for row in rows
    ]
    rows[-1] |= {POWER: math.nan, "temperature": math.inf}
    heartbeats = [
        {"device_id": 99, "measure_datetime": utc("2024-01-15"), "wifi_signal": -50.0},
        {},
    ]
    zero_ratings = {
        "nominal_voltage": 0.0,
        "nominal_current": 0.0,
        "voltage_variation": 0.0,
    }
    configs_df = make_df(
        spark,
        DEVICE_CONFIG_SCHEMA,
        [{"device_id": 4, "nominal_voltage": 127}, {"device_id": 5} | zero_ratings],
    )

    ranked = faults.rank_faulty_meters(
        make_silver_df(spark, *rows),
        make_df(spark, HEARTBEAT_SCHEMA, heartbeats),
        configs_df,
    ).collect()

    assert len(ranked) == 41
    assert all(
        row.fault_rank
        == 1 + sum(other.fault_score > row.fault_score for other in ranked)
        for row in ranked
    )
    flagged = {
        row.device_id: (row.suspicion, row.evidence[0])
        for row in ranked
        if row.suspicion
    }
    assert flagged == {device: fault[1:] for device, fault in injected_faults.items()}
    assert {
        row.device_id for row in ranked if row.fault_rank <= len(injected_faults)
    } == set(injected_faults)


def collect_fault_ranking(spark, rows: list[dict]) -> list:
    empty_dfs = make_df(spark, HEARTBEAT_SCHEMA, []), make_df(
        spark, DEVICE_CONFIG_SCHEMA, []
    )
    return (
        faults.rank_faulty_meters(make_silver_df(spark, *rows), *empty_dfs)
        .orderBy("fault_rank")
        .collect()
    )


def test_stuck_power_flags_constant_meter_but_not_high_volume_meter(spark):
    rng, start = random.Random(0), utc("2024-01-15")
    reading_counts = dict.fromkeys(range(12), 50) | {0: 5000}
    rows = [
        reading(
            device,
            start + timedelta(seconds=n),
            5.0 if device == 1 else round(rng.uniform(1, 3), 2),
        )
        for device, count in reading_counts.items()
        for n in range(count)
    ]
    assert [
        (row.device_id, row.evidence)
        for row in collect_fault_ranking(spark, rows)
        if row.evidence
    ] == [(1, ["stuck_power"])]


def test_nan_does_not_mask_fault_and_extreme_faults_do_not_tie(spark):
    rng = random.Random(0)
    temperatures = {1: 500.0, 2: 600.0}
    rows = [
        make_healthy_reading(rng, device, minute)
        for device in range(30)
        for minute in range(20)
    ]
    rows = [
        row | {"temperature": temperatures.get(row["device_id"], 40.0)} for row in rows
    ]
    rows[:20] = [row | {POWER: row[POWER] / 2} for row in rows[:20]]
    rows[0][POWER] = math.nan
    flagged = [
        (row.fault_rank, row.device_id, row.evidence[0])
        for row in collect_fault_ranking(spark, rows)
        if row.evidence
    ]
    assert flagged == [
        (1, 2, "running_hot"),
        (2, 1, "running_hot"),
        (3, 0, "active_total"),
    ]
