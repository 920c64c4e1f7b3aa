"""Numeric column expressions that preserve nulls."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float | None = None) -> Column:
    """Clamp ``value`` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clamped = F.when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step`` without casting to double."""
    return value - F.pmod(value, F.lit(step))


def round_half_up(column_name: str, places: int) -> Column:
    """Round a column to ``places`` decimals using ``floor(x * 10^places + 0.5) / 10^places``.

    Ties round towards positive infinity. ``floor`` returns a long, so it is skipped for values large enough
    to have no fractional part or to overflow a long. This also preserves NaN and infinite values.
    """
    scaled = f"(`{column_name}` * 1e{places} + 0.5D)"
    return F.expr(
        f"if(abs({scaled}) < {2**52}, floor({scaled}), {scaled}) / 1e{places}"
    )
