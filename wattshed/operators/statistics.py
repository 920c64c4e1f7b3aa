"""Descriptive statistics for power and fleet activity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.quantiles import compute_exact_quantiles
from wattshed.schemas import POWER

# 2^16 HyperLogLog registers: at most 64 kB per date, with a standard error of 0.4%.
_SKETCH_BITS = 16


def mean_power(df: DataFrame, *keys: str) -> DataFrame:
    """Compute record count and mean power per key, or overall. Supports batch and streaming DataFrames."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.avg(POWER).alias("mean_power_w")
    )


def describe_power(silver: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of all power values."""
    aggregates = [
        F.count(POWER).alias("value_count"),
        F.avg(POWER).alias("mean_w"),
        F.stddev_samp(POWER).alias("stddev_w"),
        F.min(POWER).alias("min_w"),
        F.max(POWER).alias("max_w"),
    ]
    quartiles = {"p25_w": 0.25, "p50_w": 0.5, "p75_w": 0.75}
    stats = compute_exact_quantiles(
        silver.select(POWER), [], POWER, quartiles, extra=aggregates
    )
    return stats.select(
        "value_count", "mean_w", "stddev_w", "min_w", *quartiles, "max_w"
    )


def approx_power_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the daily median, 95th and 99th percentiles of power, with rank error at most ``1 / accuracy``."""
    fractions = {"p50_w": 0.5, "p95_w": 0.95, "p99_w": 0.99}
    # NaN ranks above every number, but the sketch can't order it, so substitute infinity.
    percentiles = F.percentile_approx(
        F.nanvl(POWER, F.lit(math.inf)), list(fractions.values()), accuracy
    )
    daily = silver.filter(F.col(POWER).isNotNull()).groupBy("measured_date")
    daily = daily.agg(
        F.count("*").alias("value_count"),
        F.count_if(~F.isnan(POWER)).alias("numbers"),
        percentiles.alias("sketched"),
    )
    estimates = [
        F.when(fraction * F.col("value_count") > F.col("numbers"), math.nan)
        .otherwise(F.col("sketched")[i])
        .alias(name)
        for i, (name, fraction) in enumerate(fractions.items())
    ]
    return daily.select("measured_date", "value_count", *estimates)


def activity_sketches(silver: DataFrame) -> DataFrame:
    """Compute each date's ``reading_count`` and a fixed-size, mergeable HyperLogLog sketch of its ``devices``."""
    return silver.groupBy("measured_date").agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices"),
    )


def count_active_devices(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices per date and over a trailing window of ``days``, from ``activity_sketches``."""
    window_end_date = F.explode(
        F.sequence("measured_date", F.date_add("measured_date", days - 1))
    )
    trailing = sketches.select(
        window_end_date.alias("measured_date"), "devices"
    ).groupBy("measured_date")
    trailing = trailing.agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(f"devices_{days}d")
    )
    daily = sketches.select(
        "measured_date",
        "reading_count",
        F.hll_sketch_estimate("devices").alias("devices_day"),
    )
    return daily.join(trailing, "measured_date")
