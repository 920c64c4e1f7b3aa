"""Load curves: the fraction of its rated current that a meter is expected to draw at a given time.

A curve is any function from a timestamp column to a numeric column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.time import utc_hour

LoadCurve = Callable[[Column], Column]

# Load factors for UTC hours 0 to 23, six hours per row.
STANDARD_DAY = (
    *(0.2, 0.2, 0.2, 0.2, 0.2, 0.2),
    *(0.5, 0.58, 0.66, 0.74, 0.82, 0.9),
    *(0.85, 0.85, 0.85, 0.85, 0.85, 0.85),
    *(0.6, 0.5, 0.4, 0.3, 0.3, 0.3),
)
RETAIL_DAY = (
    *(0.1, 0.1, 0.1, 0.1, 0.1, 0.1),
    *(0.5, 0.5, 0.5, 0.9, 0.9, 0.9),
    *(0.9, 0.9, 0.9, 0.9, 0.9, 0.9),
    *(0.9, 0.5, 0.5, 0.5, 0.1, 0.1),
)


def by_hour(factors: Sequence[float]) -> LoadCurve:
    """Build a curve from a lookup table of 24 load factors, indexed by UTC hour."""
    if len(factors) != 24:
        raise ValueError(f"a daily curve needs 24 factors, got {len(factors)}")
    return lambda ts: F.get(F.lit([float(factor) for factor in factors]), utc_hour(ts))


def constant(factor: float = 0.85) -> LoadCurve:
    """Build a constant curve, e.g. for a plant that runs around the clock."""
    return lambda ts: F.lit(float(factor))


def from_python(factor_fn: Callable[[datetime], float]) -> LoadCurve:
    """Wrap a function of an aware UTC datetime in a pandas UDF. Prefer column expressions, which are far faster."""

    @F.pandas_udf("double")
    def load_factor_udf(epoch_micros: pd.Series) -> pd.Series:
        timestamps = pd.to_datetime(epoch_micros.astype("Int64"), unit="us", utc=True)
        return pd.Series(
            [None if pd.isna(ts) else factor_fn(ts) for ts in timestamps],
            dtype="float64",
        )

    return lambda ts: load_factor_udf(F.unix_micros(ts))


standard = by_hour(STANDARD_DAY)
retail = by_hour(RETAIL_DAY)
