"""Power quality metrics: voltage sags and swells relative to each device's rating, and phase unbalance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.electrical import unbalance, voltage_band
from wattshed.functions.time import HOUR
from wattshed.operators.devices import DEFAULT_RATINGS, with_device_columns
from wattshed.operators.timeline import as_spans, find_runs
from wattshed.schemas import PHASES


def classify_voltage(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``kind`` ('sag', 'swell' or null) and the violated ``limit_voltage``. Values equal to a limit are in band."""
    nominal = F.lit(DEFAULT_RATINGS.nominal_voltage)
    tolerance = F.lit(DEFAULT_RATINGS.voltage_variation)
    # Rounding is expensive, so compute the limits per device rather than per reading.
    device_low, device_high = voltage_band(
        F.coalesce("nominal_voltage", nominal),
        F.coalesce("voltage_variation", tolerance),
    )
    bands = configs.select(
        "device_id", device_low.alias("_low"), device_high.alias("_high")
    )
    default_low, default_high = voltage_band(nominal, tolerance)
    low = F.coalesce("_low", default_low)
    high = F.coalesce("_high", default_high)
    is_sag = F.col("voltage_a") < low
    is_swell = F.col("voltage_a") > high
    return with_device_columns(readings, bands).select(
        *readings.columns,
        F.when(is_sag, "sag").when(is_swell, "swell").alias("kind"),
        F.when(is_sag, low).when(is_swell, high).alias("limit_voltage"),
    )


def find_excursion_episodes(
    silver: DataFrame, configs: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of consecutive sags or swells. An in-band reading ends a run; null voltages are ignored."""
    voltages = silver.filter(F.col("voltage_a").isNotNull()).select(
        "device_id", "measured_at", "voltage_a"
    )
    spans = as_spans(
        classify_voltage(voltages, configs), "measured_at", count="reading_count"
    )
    spans = spans.withColumns(
        {"lowest": F.col("voltage_a"), "highest": F.col("voltage_a")}
    )
    aggregates = {"reading_count": F.sum, "lowest": F.min, "highest": F.max}
    runs = find_runs(
        spans,
        ["device_id"],
        max_gap,
        aggregates,
        label="kind",
        having=F.col("kind").isNotNull(),
    )
    return runs.selectExpr(
        "device_id",
        "started_at",
        "ended_at",
        "kind",
        "reading_count",
        "if(kind = 'sag', lowest, highest) AS extreme_voltage",
    )


def compute_daily_unbalance(
    silver: DataFrame, voltage_limit: float = 0.02
) -> DataFrame:
    """Compute voltage and current unbalance per device and day, as fractions of the three-phase mean.

    Unlike the Gold summaries, which use only phase A, this covers readings with all three voltages.
    ``over_limit_count`` is the number of readings whose voltage unbalance exceeds ``voltage_limit``.
    """
    voltage, current = (
        unbalance(*(F.col(f"{measure}_{phase}") for phase in PHASES))
        for measure in ("voltage", "current")
    )
    readings = silver.select(
        "device_id", "measured_date", voltage.alias("voltage"), current.alias("current")
    )
    return (
        readings.filter(F.col("voltage").isNotNull())
        .groupBy("device_id", "measured_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("voltage").alias("avg_voltage_unbalance"),
            F.max("voltage").alias("max_voltage_unbalance"),
            F.count_if(F.col("voltage") > voltage_limit).alias("over_limit_count"),
            F.avg("current").alias("avg_current_unbalance"),
        )
    )
