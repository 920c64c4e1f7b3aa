"""Row-level electrical quantities derived from readings, such as those a meter model doesn't report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions import electrical, load_curves
from wattshed.functions.load_curves import LoadCurve
from wattshed.functions.numbers import clamp, round_half_up
from wattshed.operators.devices import DEFAULT_RATINGS, with_device_columns
from wattshed.schemas import MEASURE_COLUMNS, PHASES

# Decimal places that the meters report, keyed by measure name prefix.
PRECISION = {"power_factor": 3, "temperature": 1, "angle": 1}
DEFAULT_PRECISION = 2


def with_line_voltages(readings: DataFrame) -> DataFrame:
    """Add ``line_ab``, ``line_bc`` and ``line_ca`` from the phase voltages."""
    return readings.withColumns(
        {
            f"line_{x}{y}": electrical.line_voltage(
                F.col(f"voltage_{x}"), F.col(f"voltage_{y}")
            )
            for x, y in ("ab", "bc", "ca")
        }
    )


def with_power_triangle(readings: DataFrame) -> DataFrame:
    """Add ``apparent_x``, ``active_x`` and ``reactive_x`` from each phase's voltage, current and power factor."""
    triangles = {
        phase: electrical.power_triangle(
            F.col(f"voltage_{phase}"),
            F.col(f"current_{phase}"),
            F.col(f"power_factor_{phase}"),
        )
        for phase in PHASES
    }
    components = electrical.PowerTriangle._fields
    return readings.withColumns(
        {
            f"{component}_{phase}": getattr(triangles[phase], component)
            for component in components
            for phase in PHASES
        }
    )


def with_three_phase_totals(readings: DataFrame) -> DataFrame:
    """Add ``total_apparent``, ``total_active`` and ``total_reactive``. A total is null if any phase is null."""
    totals = {}
    for component in electrical.PowerTriangle._fields:
        a, b, c = (F.col(f"{component}_power_{phase}") for phase in PHASES)
        totals[f"total_{component}"] = a + b + c
    return readings.withColumns(totals)


def with_current_imbalance(
    readings: DataFrame, neutral_share: float = 0.3
) -> DataFrame:
    """Add the current ``imbalance`` of phases A and B, and ``neutral_estimate``, its assumed share on neutral."""
    imbalance = F.abs(F.col("current_a") - F.col("current_b"))
    return readings.withColumns(
        {"imbalance": imbalance, "neutral_estimate": neutral_share * imbalance}
    )


def round_to_meter_precision(readings: DataFrame) -> DataFrame:
    """Round every measure to the number of decimal places that the meters report."""

    def get_decimals(measure: str) -> int:
        return next(
            (n for prefix, n in PRECISION.items() if measure.startswith(prefix)),
            DEFAULT_PRECISION,
        )

    return readings.withColumns(
        {
            measure: round_half_up(measure, get_decimals(measure))
            for measure in MEASURE_COLUMNS
        }
    )


def with_expected_loads(
    readings: DataFrame, configs: DataFrame, curves: Mapping[str, LoadCurve]
) -> DataFrame:
    """Return one row per reading and curve, with ``profile``, ``load_factor`` (0 to 1) and ``expected_current``."""
    event_time = F.col("measured_at")
    load_factors = [
        F.struct(
            F.lit(name).alias("profile"),
            clamp(curve(event_time).cast("double"), 0.0, 1.0).alias("load_factor"),
        )
        for name, curve in curves.items()
    ]
    enriched = with_device_columns(
        readings, configs.select("device_id", "nominal_current")
    )
    expected_current = F.col("load_factor") * F.coalesce(
        "nominal_current", F.lit(DEFAULT_RATINGS.nominal_current)
    )
    per_curve = enriched.select("*", F.inline(F.array(*load_factors)))
    return per_curve.withColumn("expected_current", expected_current).drop(
        "nominal_current"
    )


def with_expected_load(
    readings: DataFrame, configs: DataFrame, curve: LoadCurve = load_curves.standard
) -> DataFrame:
    """Add ``load_factor`` and ``expected_current`` for a single load curve."""
    return with_expected_loads(readings, configs, {"curve": curve}).drop("profile")
