"""Streaming plans that replay historical data in chunks, restarting the query between chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.lake import ScratchLake
from wattshed.operators.cleaning import parse_lines
from wattshed.plans.staging import restore_silver
from wattshed.schemas import POWER, RAW_READING_SCHEMA, READING_KEY, select_fields
from wattshed.sources.tables import read_table
from wattshed.streaming import ingest, monitors
from wattshed.streaming.runner import (
    DEFAULT_REPLAY_CHUNKS,
    split_by_delivery_time,
    replay,
)
from wattshed.workspace import Workspace


def _read_feed(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the meter feed with only the given measures, so the replay doesn't copy unused columns."""
    return read_table(spark, data_dir, "meter_feed").select(
        "record_id", "delivered_at", *READING_KEY, *measures
    )


def stream_land(
    spark: SparkSession, data_dir: str, flush_mb: float = ingest.FLUSH_MB
) -> DataFrame:
    """Stream the feed into Bronze and summarise each partition from the written files."""
    bronze = ScratchLake(spark).bronze
    replay(
        read_table(spark, data_dir, "meter_feed"),
        lambda feed, checkpoint: ingest.start_bronze_ingest(
            feed, bronze, checkpoint, flush_every=None, flush_mb=flush_mb
        ),
    )
    by_partition = parse_lines(
        bronze.lines(), select_fields(RAW_READING_SCHEMA, "device_id", POWER)
    ).groupBy("folder")
    return by_partition.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.sum(POWER).alias("power_sum_w"),
    )


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze into Silver as a file stream and return every reading with an ``is_new`` flag."""
    lake = ScratchLake(spark)
    silver = restore_silver(lake, data_dir)
    for chunk in split_by_delivery_time(
        read_table(spark, data_dir, "bronze_lines"), DEFAULT_REPLAY_CHUNKS
    ):
        lake.bronze.land_lines(chunk)
        lake.catch_up(file_rejects=False)
    existing_keys = read_table(spark, data_dir, "silver_readings").select(
        *READING_KEY, F.lit(True).alias("was_stored")
    )
    return (
        silver.read()
        .join(existing_keys, list(READING_KEY), "left")
        .select(
            *READING_KEY,
            "measured_date",
            F.col("was_stored").isNull().alias("is_new"),
            POWER,
        )
    )


def stream_mean_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed and return the final record count and mean power."""
    monitor = monitors.MeanPower(spark, Workspace(spark).path("mean-power"))
    replay(_read_feed(spark, data_dir, POWER), monitor.start)
    return monitor.read()


def stream_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly energy per device, updated incrementally from the feed."""
    lake = ScratchLake(spark)
    monitor = monitors.HourlyEnergy(
        spark,
        lake.path("gold/hourly-energy"),
        lake.table("power_log", monitors.POWER_LOG_DEFINITION),
    )
    replay(_read_feed(spark, data_dir, POWER), monitor.start)
    return monitor.read()


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per device, updated incrementally from the feed."""
    monitor = monitors.DeviceState(spark, Workspace(spark).path("device-state"))
    replay(
        _read_feed(spark, data_dir, "voltage_a", POWER, "temperature"), monitor.start
    )
    return monitor.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions of continuous reporting."""
    lake = ScratchLake(spark)
    monitor = monitors.ReportingSessions(
        spark,
        lake.path("gold/sessions"),
        lake.table("key_log", monitors.KEY_LOG_DEFINITION),
    )
    replay(_read_feed(spark, data_dir), monitor.start)
    return monitor.read()


def stream_voltage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streamed reading whose voltage is outside the device's rated range."""
    configs = read_table(spark, data_dir, "device_configs")
    alerts = ScratchLake(spark).table("voltage_alerts", monitors.ALERTS_DEFINITION)
    replay(
        _read_feed(spark, data_dir, "voltage_a"),
        lambda feed, checkpoint: monitors.raise_voltage_alerts(
            feed, configs, alerts, checkpoint
        ),
    )
    return alerts.read().drop("measured_date")
