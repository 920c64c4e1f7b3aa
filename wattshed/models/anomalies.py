"""Anomaly detection for power readings, using a baseline per device and hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.time import utc_hour
from wattshed.operators.joins import lookup_join
from wattshed.operators.quantiles import MAX_GROUP_VALUES, compute_exact_quantiles
from wattshed.schemas import POWER
from wattshed.workspace import materialize, materialize_measuring

# The median absolute deviation (MAD) of a standard normal distribution.
_NORMAL_MAD = 0.6745

_GROUP_KEYS = ["device_id", "hour"]


def score_power_anomalies(
    silver: DataFrame,
    threshold: float = 3.5,
    min_readings: int = 5,
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Compute the Iglewicz-Hoaglin modified z-score of each finite power reading, using exact medians.

    Groups with too few readings or zero MAD get a null score and are never flagged. Group sizes are computed
    first, so that skewed groups larger than ``max_group_values`` are never shuffled into a single partition.
    """
    readings = silver.filter(is_finite(POWER)).select(
        "device_id", "measured_at", utc_hour("measured_at").alias("hour"), POWER
    )
    sizes = readings.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("value_count"))
    large_groups, metrics = materialize_measuring(
        sizes.filter(F.col("value_count") > max_group_values), groups=F.count("*")
    )
    if metrics["groups"]:
        tagged_df = lookup_join(readings, large_groups, _GROUP_KEYS, how="left")
        baseline_df = _with_small_group_baselines(
            tagged_df.filter("value_count IS NULL")
        ).unionByName(
            _with_large_group_baselines(
                tagged_df.filter("value_count IS NOT NULL"),
                large_groups,
                max_group_values,
            )
        )
    else:
        baseline_df = _with_small_group_baselines(readings)

    is_scorable = (F.col("value_count") >= min_readings) & (F.col("spread_w") > 0)
    score = F.when(
        is_scorable, _NORMAL_MAD * _deviation_from_baseline() / F.col("spread_w")
    )
    return baseline_df.select(
        "device_id",
        "measured_at",
        "baseline_w",
        "spread_w",
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def _deviation_from_baseline() -> Column:
    return F.col(POWER) - F.col("baseline_w")


def _with_small_group_baselines(readings: DataFrame) -> DataFrame:
    """Add each group's count, median and MAD using window functions that share a single shuffle."""
    window = Window.partitionBy(*_GROUP_KEYS)
    baseline_df = readings.withColumns(
        {
            "value_count": F.count("*").over(window),
            "baseline_w": F.median(POWER).over(window),
        }
    )
    return baseline_df.withColumn(
        "spread_w", F.median(F.abs(_deviation_from_baseline())).over(window)
    )


def _with_large_group_baselines(
    readings: DataFrame, sizes: DataFrame, max_group_values: int
) -> DataFrame:
    """Aggregate the median and MAD and join them back. Large groups are few, so the joins need no shuffle."""
    for name, value in {
        "baseline_w": F.col(POWER),
        "spread_w": F.abs(_deviation_from_baseline()),
    }.items():
        values = readings.select(*_GROUP_KEYS, value.alias("value"))
        medians = compute_exact_quantiles(
            values,
            _GROUP_KEYS,
            "value",
            {name: 0.5},
            sizes=sizes,
            max_group_values=max_group_values,
        )
        readings = lookup_join(readings, materialize(medians), _GROUP_KEYS)
    return readings
