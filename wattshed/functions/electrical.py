"""Formulas for three-phase circuits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.numbers import clamp


class PowerTriangle(NamedTuple):
    """Apparent (VA), active (W) and reactive (VAr) power for one phase."""

    apparent: Column
    active: Column
    reactive: Column


def line_voltage(voltage_a: Column, voltage_b: Column) -> Column:
    """Compute the voltage between two phases 120 degrees apart, using the law of cosines."""
    return F.sqrt(voltage_a * voltage_a + voltage_b * voltage_b + voltage_a * voltage_b)


def power_triangle(
    voltage: Column, current: Column, power_factor: Column
) -> PowerTriangle:
    """Compute the power triangle of a phase. Current is floored at 0 and the power factor clamped to [0, 1]."""
    apparent = voltage * clamp(current, 0.0)
    active = apparent * clamp(power_factor, 0.0, 1.0)
    return PowerTriangle(
        apparent, active, F.sqrt(clamp(apparent * apparent - active * active, 0.0))
    )


def voltage_band(nominal: Column, tolerance: Column) -> tuple[Column, Column]:
    """Return the lower and upper voltage limits, rounded to six decimals so that 220 V + 5% is exactly 231."""
    return F.round(nominal * (1 - tolerance), 6), F.round(nominal * (1 + tolerance), 6)


def unbalance(a: Column, b: Column, c: Column) -> Column:
    """Compute the maximum deviation from the mean of the three phase magnitudes, as a fraction of that mean.

    The result is 0 if the phases are equal, even if all are zero, and 2 if only one phase is non-zero.
    """
    a, b, c = F.abs(a), F.abs(b), F.abs(c)
    mean = (a + b + c) / 3
    deviation = F.greatest(F.abs(a - mean), F.abs(b - mean), F.abs(c - mean))
    return F.when(mean == 0, 0.0).otherwise(F.try_divide(deviation, mean))
