"""Plans that run the machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.time import DAY
from wattshed.models import anomalies, faults, forecast, load_shapes, thermal
from wattshed.operators import gold
from wattshed.plans.clock import TODAY
from wattshed.sources.tables import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_readings")


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to one of four clusters based on its daily load shape."""
    return load_shapes.cluster_load_shapes(_read_silver(spark, data_dir))


def device_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's load category to fill in missing registry values and cross-check existing ones."""
    return load_shapes.predict_categories(
        _read_silver(spark, data_dir), read_table(spark, data_dir, "device_registry")
    )


def next_day_load_forecast(
    spark: SparkSession, data_dir: str, day: date = TODAY - DAY
) -> DataFrame:
    """Forecast hourly load for ``day`` from the preceding days and return predictions alongside actuals."""
    return forecast.forecast_day(gold.hourly_energy(_read_silver(spark, data_dir)), day)


def temperature_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of temperature on load for each device."""
    return thermal.fit_temperature_to_load(_read_silver(spark, data_dir))


def power_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against the baseline power for its device and hour of day."""
    return anomalies.score_power_anomalies(_read_silver(spark, data_dir))


def meter_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the meters by how likely they are to be faulty, miswired or tampered with."""
    heartbeats, configs = (
        read_table(spark, data_dir, name) for name in ("sync_records", "device_configs")
    )
    return faults.rank_faulty_meters(
        _read_silver(spark, data_dir), heartbeats, configs
    ).orderBy("fault_rank", "device_id")
