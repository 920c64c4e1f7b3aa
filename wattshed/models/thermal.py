"""Linear regression of meter temperature on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.operators.gold import WATTS_PER_KW
from wattshed.operators.joins import lookup_join
from wattshed.schemas import POWER
from wattshed.workspace import materialize_measuring

# Below this fraction of unexplained variance, floating-point cancellation dominates the single-pass MSE.
_NEAR_PERFECT_FIT_TOLERANCE = 1e-6


def fit_temperature_to_load(silver: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit a least-squares line of temperature on absolute power in kW for each device, and report its ``rmse``.

    All statistics come from a single aggregation. The readings are scanned again only for near-perfect
    fits, whose error must be computed directly from the residuals.
    """
    points = silver.filter(is_finite(POWER) & is_finite("temperature")).select(
        "device_id",
        (F.abs(POWER) / WATTS_PER_KW).alias("x"),
        F.col("temperature").alias("y"),
    )
    fits = points.groupBy("device_id").agg(
        F.count("*").alias("sample_count"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("y").alias("variance"),
        (F.var_pop("y") - F.regr_slope("y", "x") * F.covar_pop("y", "x")).alias(
            "unexplained"
        ),
        (F.min("x") < F.max("x")).alias("load_varies"),
    )
    is_near_perfect = F.col("unexplained") < _NEAR_PERFECT_FIT_TOLERANCE * F.col(
        "variance"
    )
    fits = fits.filter((F.col("sample_count") >= min_samples) & F.col("load_varies"))
    fits, metrics = materialize_measuring(fits, close=F.count_if(is_near_perfect))
    mse = F.col("unexplained")
    if metrics["close"]:
        residual = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
        points_by_device = lookup_join(
            points, fits.filter(is_near_perfect), ["device_id"]
        ).groupBy("device_id")
        fits = fits.join(
            points_by_device.agg(F.avg(residual * residual).alias("summed")),
            "device_id",
            "left",
        )
        mse = F.coalesce("summed", mse)
    return fits.select(
        "device_id", "sample_count", "slope", "intercept", F.sqrt(mse).alias("rmse")
    )
