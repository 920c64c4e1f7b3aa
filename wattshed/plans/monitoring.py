"""Plans for monitoring data freshness, completeness and quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import availability, delivery, quality, voltage
from wattshed.plans.clock import END_OF_SILVER
from wattshed.sources.tables import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_readings")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_feed")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver row counts against producer counts with a 1% tolerance, per day and overall."""
    return delivery.reconcile_delivery_counts(
        read_table(spark, data_dir, "producer_ticks"), _read_silver(spark, data_dir)
    )


def bronze_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze lines by delivery hour and load status to identify hours that need a backfill."""
    return delivery.compute_load_coverage(
        read_table(spark, data_dir, "bronze_lines"), _read_silver(spark, data_dir)
    )


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records accepted at each tick of each producer run, with the running total."""
    return delivery.compute_progress(read_table(spark, data_dir, "producer_ticks"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts and delivery lag per hour."""
    return delivery.compute_lateness(_read_feed(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume devices that account for at least 0.2% of feed records."""
    return delivery.find_high_volume_devices(_read_feed(spark, data_dir))


def expected_sample_grid(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_SILVER
) -> DataFrame:
    """Generate the expected sample timestamps for each device and flag samples missing from Silver."""
    grid_df = availability.build_sample_grid(
        read_table(spark, data_dir, "producer_runs"), now
    )
    return availability.mark_missing(grid_df, _read_silver(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three times a device's median reporting interval."""
    return availability.find_reporting_gaps(_read_silver(spark, data_dir))


def silent_devices(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_SILVER
) -> DataFrame:
    """Find active devices with no readings in the last 24 hours and report whether they still send heartbeats."""
    registry_df, heartbeats_df = (
        read_table(spark, data_dir, name)
        for name in ("device_registry", "sync_records")
    )
    return availability.find_silent_devices(
        registry_df, _read_silver(spark, data_dir), heartbeats_df, now
    )


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings outside the meters' expected ranges, per day and data quality rule."""
    return quality.count_rule_failures(_read_silver(spark, data_dir))


def stuck_power_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a meter's power value did not change."""
    return quality.find_stuck_power_runs(_read_silver(spark, data_dir))


def phase_unbalance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-phase voltage and current unbalance per device and day."""
    return voltage.compute_daily_unbalance(_read_silver(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered records with changed values, which the first-write-wins merge ignores."""
    return quality.find_ignored_corrections(
        _read_feed(spark, data_dir), _read_silver(spark, data_dir)
    )


def voltage_excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sag and swell episodes relative to each device's rated voltage."""
    return voltage.find_excursion_episodes(
        _read_silver(spark, data_dir), read_table(spark, data_dir, "device_configs")
    )
