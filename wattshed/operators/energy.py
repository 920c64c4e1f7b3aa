"""Energy and demand metrics not covered by the Gold summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import floor_to, is_finite
from wattshed.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_start,
    utc_date,
)
from wattshed.operators import gold
from wattshed.operators.devices import REGISTRY_DEFAULTS
from wattshed.operators.timeline import with_next
from wattshed.schemas import POWER

# Power cannot be reliably estimated between readings further apart than this.
MAX_INTERPOLATION_GAP = 2 * HOUR


def _build_power_intervals(silver: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair each power reading with the next, in epoch microseconds. ``next_at`` is null for gaps over ``max_gap``."""
    readings = silver.filter(F.col(POWER).isNotNull()).select(
        "device_id", "measured_at", F.col(POWER).alias("watts")
    )
    ts = F.unix_micros("measured_at")
    next_ts = F.unix_micros("next_measured_at")
    return with_next(readings, ["device_id"], "measured_at", ["watts"]).select(
        "device_id",
        ts.alias("at"),
        "watts",
        F.when(next_ts - ts <= to_micros(max_gap), next_ts).alias("next_at"),
        "next_watts",
    )


def compute_time_weighted_energy(
    silver: DataFrame,
    max_gap: timedelta = MAX_INTERPOLATION_GAP,
    fallback_duration: timedelta = MINUTE,
) -> DataFrame:
    """Compute energy per device and UTC day, forward-filling each power reading until the next one.

    A device's last reading, and any reading before a gap longer than ``max_gap``, applies for
    ``fallback_duration``. Intervals are split at midnight.
    """
    day_micros = to_micros(DAY)
    start = F.col("at")
    end = F.coalesce("next_at", F.col("at") + to_micros(fallback_duration))
    day_starts = F.sequence(
        floor_to(start, day_micros), floor_to(end - 1, day_micros), F.lit(day_micros)
    )
    segments = _build_power_intervals(silver, max_gap).withColumn(
        "midnight", F.explode(day_starts)
    )
    duration = F.least(end, F.col("midnight") + day_micros) - F.greatest(
        start, F.col("midnight")
    )
    return segments.groupBy(
        "device_id", utc_date(F.timestamp_micros("midnight")).alias("energy_date")
    ).agg(
        (F.sum(duration) / to_micros(SECOND)).alias("covered_seconds"),
        (
            F.sum(F.col("watts") * duration) / (to_micros(HOUR) * gold.WATTS_PER_KW)
        ).alias("energy_kwh"),
    )


def resample_power(
    silver: DataFrame,
    step: timedelta = 15 * MINUTE,
    max_gap: timedelta = MAX_INTERPOLATION_GAP,
) -> DataFrame:
    """Resample power at multiples of ``step``, linearly interpolating gaps up to ``max_gap``. Never extrapolates."""
    step_micros = to_micros(step)
    ts = F.col("at")
    next_ts = F.col("next_at")
    grid_ts = F.col("grid")
    grid_start = floor_to(ts + step_micros - 1, step_micros)
    grid_end = F.coalesce(next_ts - 1, ts)
    intervals = _build_power_intervals(silver, max_gap).filter(grid_start <= grid_end)
    grid_points = intervals.withColumn(
        "grid", F.explode(F.sequence(grid_start, grid_end, F.lit(step_micros)))
    )
    interpolated = F.col("watts") + (F.col("next_watts") - F.col("watts")) * (
        (grid_ts - ts) / (next_ts - ts)
    )
    return grid_points.select(
        "device_id",
        F.timestamp_micros(grid_ts).alias("grid_at"),
        F.when(grid_ts == ts, F.col("watts")).otherwise(interpolated).alias("power_w"),
        (grid_ts != ts).alias("is_interpolated"),
    )


def compute_coincident_peak(hourly: DataFrame) -> DataFrame:
    """Return each day's hour of highest simultaneous demand (the earliest on a tie) and the sum of device peaks."""
    demand = F.col("avg_active_power_w")
    # Each window partition has at most 24 rows. Only the top row is marked, so each device's peak is summed once.
    demand_window = Window.partitionBy("device_id", "measured_date").orderBy(
        demand.desc(), "hour_of_day"
    )
    with_peaks = hourly.withColumn(
        "own_peak", F.when(F.row_number().over(demand_window) == 1, demand)
    )
    fleet_hourly = with_peaks.groupBy("measured_date", "hour_of_day").agg(
        F.sum(demand).alias("demand"),
        F.count("*").alias("devices"),
        F.sum("own_peak").alias("own_peaks"),
    )
    peak = F.max(
        F.struct("demand", (-F.col("hour_of_day")).alias("earliness"), "devices")
    )
    return fleet_hourly.groupBy("measured_date").agg(
        (-peak["earliness"]).cast("int").alias("peak_hour"),
        peak["demand"].alias("peak_demand_w"),
        peak["devices"].alias("devices_at_peak"),
        F.sum("own_peaks").alias("sum_of_device_peaks_w"),
    )


def compute_company_local_day_energy(
    silver: DataFrame,
    registry: DataFrame,
    default_offset: int = REGISTRY_DEFAULTS["timezone"],
) -> DataFrame:
    """Compute energy per company and calendar day in each device's registered time zone.

    UTC offsets are whole hours, so readings are pre-aggregated by hour before the registry join.
    Unregistered devices are grouped under a null ``company_id``.
    """
    hour = floor_to(F.unix_seconds("measured_at"), HOUR // SECOND).alias("hour")
    hourly = silver.filter(gold.DAILY.condition).groupBy("device_id", hour)
    hourly = hourly.agg(F.sum(POWER).alias("watt_minutes"), F.max(POWER).alias("peak"))
    device_lookup = registry.select(
        F.col("id").alias("device_id"), "company_id", "timezone"
    )
    offset = F.when(F.col("timezone").between(-12, 14), F.col("timezone")).otherwise(
        default_offset
    )
    local_date = utc_date(
        F.timestamp_seconds(F.col("hour") + offset * (HOUR // SECOND))
    )
    return (
        hourly.join(device_lookup, "device_id", "left")
        .groupBy("company_id", local_date.alias("local_date"))
        .agg(
            F.count_distinct("device_id").alias("device_count"),
            (F.sum("watt_minutes") / gold.WATT_MINUTES_PER_KWH).alias("total_kwh"),
            F.max("peak").alias("peak_power_w"),
        )
    )


def compute_monthly_demand(
    silver: DataFrame, interval: timedelta = 15 * MINUTE, tolerance_w: float = 1e-6
) -> DataFrame:
    """Compute peak demand, mean demand, load factor and power factor per device and UTC month.

    Demand is the mean finite power in an ``interval``. The peak timestamp is the start of the earliest interval
    within ``tolerance_w`` of the peak, so it does not depend on floating-point summation order. The window
    runs over a month's aggregated intervals rather than its raw readings.
    """
    apparent = F.col("threephase_apparent_power")
    has_apparent = is_finite(apparent) & (apparent > 0)
    month = F.trunc(utc_date("measured_at"), "month")
    start = period_start("measured_at", interval)
    intervals = silver.filter(is_finite(POWER)).groupBy(
        "device_id", month.alias("measured_month"), start.alias("start")
    )
    intervals = intervals.agg(
        F.avg(POWER).alias("demand"),
        F.sum(F.when(has_apparent, F.abs(POWER))).alias("active"),
        F.sum(F.when(has_apparent, apparent)).alias("apparent"),
    )
    peak, mean = F.max("demand"), F.avg("demand")
    return (
        intervals.withColumn(
            "peak", peak.over(Window.partitionBy("device_id", "measured_month"))
        )
        .groupBy("device_id", "measured_month")
        .agg(
            F.count("*").alias("quarter_count"),
            peak.alias("max_demand_w"),
            F.min(
                F.when(F.col("peak") - F.col("demand") <= tolerance_w, F.col("start"))
            ).alias("max_demand_at"),
            mean.alias("mean_demand_w"),
            F.when(peak > tolerance_w, mean / peak).alias("load_factor"),
            F.try_divide(F.sum("active"), F.sum("apparent")).alias("power_factor"),
        )
    )
