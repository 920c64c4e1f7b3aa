"""Standard analyst reports. Date filters on a summary are pushed down to prune Silver partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(silver: DataFrame) -> DataFrame:
    """Count the readings in Silver."""
    return silver.agg(F.count("*").alias("silver_rows"))


def last_seen(silver: DataFrame) -> DataFrame:
    """Return the timestamp of each device's latest reading, ordered by device."""
    return (
        silver.groupBy("device_id")
        .agg(F.max("measured_at").alias("last_seen"))
        .orderBy("device_id")
    )


def preview_hourly_summary(hourly: DataFrame, limit: int = 20) -> DataFrame:
    """Return a deterministic preview of the hourly summary."""
    return hourly.orderBy("device_id", "measured_date", "hour_of_day").limit(limit)


def get_hourly_rows_for_day(
    hourly: DataFrame, day: date, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` hourly rows for ``day``, ordered by device and hour."""
    return preview_hourly_summary(hourly.filter(F.col("measured_date") == day), limit)


def consumption_ranking(hourly: DataFrame, day: date) -> DataFrame:
    """Rank devices by the sum of their hourly energy on ``day``, highest first."""
    totals = (
        hourly.filter(F.col("measured_date") == day)
        .groupBy("device_id")
        .agg(F.sum("kwh").alias("kwh_total"))
    )
    return totals.orderBy(F.desc("kwh_total"), "device_id")


def get_latest_device_days(daily: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent rows of the daily summary."""
    return daily.orderBy(F.desc("measured_date"), "device_id").limit(limit)


def top_device_days(daily: DataFrame, limit: int = 10) -> DataFrame:
    """Return the device-days with the highest energy, breaking ties by lowest device ID, then earliest date."""
    return daily.orderBy(F.desc("total_kwh"), "device_id", "measured_date").limit(limit)


def voltage_out_of_band(daily: DataFrame, low: float, high: float) -> DataFrame:
    """Return device-days with phase A voltage outside the inclusive range ``[low, high]``, newest first."""
    out_of_band = daily.filter(
        (F.col("min_voltage") < low) | (F.col("max_voltage") > high)
    )
    # Including the device in the sort key lets Spark spread one date's rows across partitions.
    ordered = out_of_band.orderBy(F.desc("measured_date"), "device_id")
    return ordered.select("device_id", "measured_date", "min_voltage", "max_voltage")


def fleet_history(fleet: DataFrame) -> DataFrame:
    """Return the full fleet summary, newest first."""
    return fleet.orderBy(F.desc("measured_date"))


def fleet_trend(fleet: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return fleet energy and peak power since ``days`` before ``today``, oldest first, including future dates."""
    recent = fleet.filter(F.col("measured_date") >= today - timedelta(days=days))
    return recent.select(
        "measured_date", "fleet_total_kwh", "fleet_peak_power_w"
    ).orderBy("measured_date")
