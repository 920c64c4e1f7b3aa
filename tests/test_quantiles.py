"""Compare exact quantiles with NumPy, using a group size limit low enough to trigger the range-narrowing passes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df
from wattshed.operators import quantiles
from wattshed.operators.quantiles import compute_exact_quantiles

FRACTIONS = {"lowest": 0.0, "quarter": 0.25, "median": 0.5, "highest": 1.0}


def groups() -> dict[str, list[float]]:
    rng = np.random.default_rng(0)
    return {
        "heavy tails": rng.standard_cauchy(30_000).tolist(),
        "mostly equal": [5.0] * 3000 + rng.normal(5, 1, 1001).tolist(),
        "all equal": [-1.0] * 500,
        "split at the median": rng.uniform(0, 1, 400).tolist()
        + rng.uniform(1e9, 2e9, 400).tolist(),
        "small": [1.0, 2.0, 4.0, 8.0],
        "single": [3.0],
    }


def rows(spark, values_by_key):
    return make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in values_by_key.items() for x in [None, *values]],
    )


@pytest.mark.parametrize("limit", [20, 1_000_000])
@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_grouped_quantiles(spark, limit, interpolate, method):
    data = groups()
    result = compute_exact_quantiles(
        rows(spark, data),
        ["key"],
        "x",
        FRACTIONS,
        [F.count("x")],
        interpolate,
        max_group_values=limit,
    )
    expected = [
        (
            key,
            *np.quantile(values, list(FRACTIONS.values()), method=method).tolist(),
            len(values),
        )
        for key, values in data.items()
    ]
    assert_rows(result, expected)


def test_ungrouped_quantiles(spark):
    data = groups()
    result = compute_exact_quantiles(
        rows(spark, data), [], "x", FRACTIONS, max_group_values=20
    )
    all_values = [x for values in data.values() for x in values]
    assert_rows(
        result, [tuple(np.quantile(all_values, list(FRACTIONS.values())).tolist())]
    )


def test_nan_ranks_above_infinity_and_nulls_are_skipped(spark):
    finite = [float(n) for n in range(101)]
    data = {
        "finite": [-math.inf] * 30 + finite + [math.inf] * 10 + [math.nan] * 20,
        "infinite": finite + [math.inf] * 200 + [math.nan] * 20,
        "negative": finite + [-math.inf] * 200,
        "nan": finite + [math.nan] * 200,
        "empty": [],
    }
    result = compute_exact_quantiles(
        rows(spark, data), ["key"], "x", {"median": 0.5}, max_group_values=20
    )
    expected = {
        "finite": 50.0,
        "infinite": math.inf,
        "negative": -math.inf,
        "nan": math.nan,
        "empty": None,
    }
    assert_rows(result, expected.items())


def test_narrowing_limits_distinct_values_in_oversized_group(spark):
    values_df = spark.range(300_000, numPartitions=7).select(
        F.lit(0).alias("key"), F.hash("id").alias("x")
    )
    distinct_count = F.size(F.collect_set(quantiles.clamped_column_name("median")))
    result = compute_exact_quantiles(
        values_df,
        ["key"],
        "x",
        {"median": 0.5},
        [distinct_count.alias("held")],
        max_group_values=100,
    ).first()
    assert result.held <= 100
    assert result.median == np.median(values_df.toArrow()["x"])
