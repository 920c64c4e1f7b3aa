"""Detection of missing samples, reporting gaps and silent devices."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.time import DAY, SECOND, instant, to_micros, micros_between
from wattshed.operators.joins import lookup_join
from wattshed.operators.quantiles import compute_exact_quantiles
from wattshed.operators.timeline import asof_join, with_next
from wattshed.session import get_shuffle_partitions
from wattshed.workspace import materialize

_SAMPLES_PER_BLOCK = 4096


def build_sample_grid(runs: DataFrame, now: datetime) -> DataFrame:
    """Return the distinct expected sample timestamps: each run's start and every tick up to its end.

    Open runs end at ``now``. Runs are split into blocks and repartitioned before they are exploded,
    so a long run never has to fit in a single array or task.
    """
    duration = micros_between("started_at", F.coalesce("ended_at", instant(now)))
    step = F.col("tick_seconds").cast("bigint") * to_micros(SECOND)
    valid_runs = runs.filter((F.col("tick_seconds") >= 1) & (duration >= 0))
    longest_runs = valid_runs.groupBy("device_id", "started_at", "tick_seconds").agg(
        F.max(duration).alias("length")
    )
    blocks = longest_runs.withColumn("step", step).selectExpr(
        "device_id",
        "started_at",
        "tick_seconds",
        "step",
        "length div step AS last_sample",
        f"explode(sequence(0L, length div step, {_SAMPLES_PER_BLOCK}L)) AS first_sample",
    )
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    blocks = blocks.repartition(
        get_shuffle_partitions(runs.sparkSession),
        "device_id",
        "started_at",
        "first_sample",
    )
    indices = F.sequence(
        "first_sample",
        F.least(F.col("first_sample") + (_SAMPLES_PER_BLOCK - 1), "last_sample"),
    )
    expected_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("sample") * F.col("step")
    )
    samples = blocks.withColumn("sample", F.explode(indices))
    return samples.select(
        "device_id", expected_at.alias("expected_at"), "tick_seconds"
    ).distinct()


def mark_missing(grid: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``is_missing``, which is true if the device has no reading in the tick starting at ``expected_at``."""
    readings = silver.select("device_id", "measured_at")
    matched = asof_join(
        grid, readings, ["device_id"], "expected_at", "measured_at", forward=True
    )
    delay = micros_between("expected_at", "match.measured_at")
    is_missing = delay.isNull() | (
        delay >= F.col("tick_seconds").cast("bigint") * to_micros(SECOND)
    )
    return matched.select(*grid.columns, is_missing.alias("is_missing"))


def find_reporting_gaps(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Return the intervals between a device's readings that exceed ``factor`` times its median interval."""
    reading_pairs = with_next(silver, ["device_id"], "measured_at").filter(
        F.col("next_measured_at").isNotNull()
    )
    duration = micros_between("measured_at", "next_measured_at").alias("length")
    intervals = materialize(reading_pairs.select("device_id", "measured_at", duration))
    medians = materialize(
        compute_exact_quantiles(
            intervals, ["device_id"], "length", {"usual": 0.5}, interpolate=False
        )
    )
    gaps = lookup_join(intervals, medians, ["device_id"]).filter(
        F.col("length") > factor * F.col("usual")
    )
    return gaps.select(
        "device_id",
        F.col("measured_at").alias("gap_start"),
        F.timestamp_micros(F.unix_micros("measured_at") + F.col("length")).alias(
            "gap_end"
        ),
        (F.col("length") / to_micros(SECOND)).alias("gap_seconds"),
        (F.col("usual") / to_micros(SECOND)).alias("usual_seconds"),
    )


def find_silent_devices(
    registry: DataFrame,
    silver: DataFrame,
    heartbeats: DataFrame,
    now: datetime,
    timeout: timedelta = DAY,
) -> DataFrame:
    """Return devices that should send data but have no reading within ``timeout``, ignoring events after ``now``.

    ``silence_kind`` is 'heartbeat_only' (online but not measuring), 'offline' or 'never_seen'.
    """

    def get_last_seen(df: DataFrame, time_col: str, alias: str) -> DataFrame:
        return (
            df.filter(F.col(time_col) <= instant(now))
            .groupBy("device_id")
            .agg(F.max(time_col).alias(alias))
        )

    last_reading = F.col("last_reading_at")
    last_heartbeat = F.col("last_heartbeat_at")
    cutoff = instant(now - timeout)
    silence_kind = (
        F.when(last_heartbeat > cutoff, "heartbeat_only")
        .when(last_reading.isNull() & last_heartbeat.isNull(), "never_seen")
        .otherwise("offline")
    )
    return (
        registry.filter("status = 1 AND send_data = 1")
        .select(F.col("id").alias("device_id"), "company_id")
        .join(
            get_last_seen(silver, "measured_at", "last_reading_at"), "device_id", "left"
        )
        .filter(last_reading.isNull() | (last_reading <= cutoff))
        .join(
            get_last_seen(heartbeats, "measure_datetime", "last_heartbeat_at"),
            "device_id",
            "left",
        )
        .withColumn("silence_kind", silence_kind)
    )
