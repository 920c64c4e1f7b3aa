"""Plans that compute derived columns for each reading."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from wattshed.functions import load_curves
from wattshed.functions.time import utc_hour
from wattshed.operators import devices, electrical
from wattshed.schemas import MEASURE_COLUMNS, POWER, READING_KEY
from wattshed.sources.tables import read_table


def _ramp_curve(moment: Column) -> Column:
    """Example user-defined load curve that ramps linearly from zero at 04:00 to full load at 20:00 UTC."""
    return (utc_hour(moment) - 4) / 16


CUSTOM_CURVES = {
    "constant": load_curves.constant(),
    "retail": load_curves.retail,
    "ramp": _ramp_curve,
}


def _select_derived_columns(
    spark: SparkSession, data_dir: str, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``derive`` to Silver and select the reading key and the added columns."""
    silver = read_table(spark, data_dir, "silver_readings")
    derived = derive(silver)
    return derived.select(*READING_KEY, *derived.columns[len(silver.columns) :])


def line_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-to-line voltages from the phase voltages."""
    return _select_derived_columns(spark, data_dir, electrical.with_line_voltages)


def power_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute apparent, active and reactive power per phase."""
    return _select_derived_columns(spark, data_dir, electrical.with_power_triangle)


def three_phase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum apparent, active and reactive power across the three phases."""
    return _select_derived_columns(spark, data_dir, electrical.with_three_phase_totals)


def current_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current imbalance between phases A and B and use it to estimate the neutral current."""
    return _select_derived_columns(spark, data_dir, electrical.with_current_imbalance)


def meter_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the feed's measure columns to the standard meter precision."""
    return electrical.round_to_meter_precision(
        read_table(spark, data_dir, "meter_feed")
    ).selectExpr("record_id", *MEASURE_COLUMNS)


def load_profile_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's expected load factor and current from the standard daily load curve."""
    readings = read_table(spark, data_dir, "silver_readings").select(*READING_KEY)
    return electrical.with_expected_load(
        readings, read_table(spark, data_dir, "device_configs")
    )


def custom_load_profile(
    spark: SparkSession,
    data_dir: str,
    curves: Mapping[str, load_curves.LoadCurve] = CUSTOM_CURVES,
) -> DataFrame:
    """Compute each reading's expected load factor and current for every curve in ``curves``."""
    readings = read_table(spark, data_dir, "silver_readings").select(*READING_KEY)
    return electrical.with_expected_loads(
        readings, read_table(spark, data_dir, "device_configs"), curves
    )


def attach_device_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its device's identifiers and nominal ratings."""
    readings = read_table(spark, data_dir, "silver_readings").select(
        *READING_KEY, "voltage_a", "current_a", POWER
    )
    return devices.attach_config(
        readings, read_table(spark, data_dir, "device_configs")
    )
