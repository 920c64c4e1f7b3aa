"""Next-day load forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite


def forecast_day(hourly_df: DataFrame, day: date) -> DataFrame:
    """Forecast the 24 hourly loads of ``day`` for each device with history, including ``actual_w`` where known.

    Each forecast is the median of the same hour on earlier days, which is robust to spikes and minimises
    absolute error. Each day contributes one value, regardless of reporting frequency. Hours with no
    history fall back to the mean of the device's other hourly forecasts.
    """
    load = F.col("avg_active_power_w")
    is_history = F.col("measured_date") < day
    device_hours = hourly_df.filter(F.col("measured_date") <= day).groupBy(
        "device_id", "hour_of_day"
    )
    device_hours = device_hours.agg(
        F.bool_or(is_history).alias("has_history"),
        F.sort_array(F.collect_list(F.when(is_history & is_finite(load), load))).alias(
            "days"
        ),
        F.max(F.when(~is_history, load)).alias("actual"),
    )
    # For millions of small groups, indexing a sorted array is much cheaper than Spark's median.
    device_hours = device_hours.withColumn(
        "usual",
        F.expr("(get(days, (size(days) - 1) >> 1) + get(days, size(days) >> 1)) / 2"),
    )
    loads_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_of_day", F.struct("usual", "actual")))
    )
    devices = device_hours.groupBy("device_id").agg(
        F.bool_or("has_history").alias("has_history"),
        F.avg("usual").alias("level"),
        loads_by_hour.alias("by_hour"),
    )
    hour_entry = F.try_element_at("by_hour", F.col("hour_of_day").cast("bigint"))
    return (
        devices.filter("has_history")
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "device_id",
            "hour_of_day",
            F.coalesce(hour_entry["usual"], "level", F.lit(0.0)).alias("forecast_w"),
            hour_entry["actual"].alias("actual_w"),
        )
    )
