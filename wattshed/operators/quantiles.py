"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is only safe
for small groups. For a large group, mergeable sketches first narrow down a bracket (a lower and upper
bound) guaranteed to contain the target quantile. Clamping values to that bracket preserves the quantile
while reducing the group's cardinality enough for ``percentile`` to compute the exact result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import lookup_join
from wattshed.workspace import materialize

# Approximate limit on the number of values a task holds for one group.
MAX_GROUP_VALUES = 100_000

# Each pass splits a bracket into quantile steps, with a rank error of a tenth of a step, and keeps about five.
_QUANTILE_STEPS = 1000
_SKETCH_ACCURACY = 10 * _QUANTILE_STEPS
_SHRINK_PER_PASS = 100


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: dict[str, float],
    extra: Sequence[Column] = (),
    interpolate: bool = True,
    sizes: DataFrame | None = None,
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Return one row per group, with a quantile column for each named fraction and the ``extra`` aggregates.

    A quantile that falls between two values is interpolated, or with ``interpolate=False`` is the first
    value with at least that fraction of the group at or below it. Null values are ignored and keys must
    be non-null. Pass precomputed ``sizes`` (the keys and ``value_count``) to save a scan.
    """
    keys = list(keys)
    value = F.col(value_column).cast("double")
    if sizes is None:
        sizes = df.groupBy(*keys).agg(F.count(value).alias("value_count"))
    largest_group_size = sizes.agg(F.max("value_count")).first()[0] or 0

    source_columns = dict.fromkeys(fractions, value_column)
    if largest_group_size > max_group_values:
        large_groups = sizes.filter(F.col("value_count") > max_group_values)
        unbounded = F.struct(
            F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")
        )
        brackets = materialize(
            large_groups.select(
                *keys,
                *(unbounded.alias(_bracket_column_name(name)) for name in fractions),
            )
        )
        for _ in range(
            math.ceil(math.log(largest_group_size / max_group_values, _SHRINK_PER_PASS))
        ):
            brackets = materialize(
                _narrow_brackets(
                    _attach_brackets(df, brackets, keys, "inner"),
                    keys,
                    value,
                    fractions,
                )
            )
        source_columns = {name: clamped_column_name(name) for name in fractions}
        clamped = {
            source_columns[name]: _clamp_to_bracket(
                value, F.col(_bracket_column_name(name))
            )
            for name in fractions
        }
        df = _attach_brackets(df, brackets, keys, "left").withColumns(clamped)

    def build_quantile(index: int, name: str) -> Column:
        if interpolate:
            # Request all fractions so that quantiles of the same column share one aggregation buffer.
            return F.percentile(
                source_columns[name],
                [float(fraction) for fraction in fractions.values()],
            )[index]
        return F.expr(
            f"percentile_disc({float(fractions[name])!r}D) WITHIN GROUP (ORDER BY `{source_columns[name]}`)"
        )

    return df.groupBy(*keys).agg(
        *(build_quantile(i, name).alias(name) for i, name in enumerate(fractions)),
        *extra,
    )


def clamped_column_name(name: str) -> str:
    """Return the name of a quantile's clamped value column, which ``extra`` aggregates can reference.

    The column exists only when a group exceeds ``max_group_values``.
    """
    return f"_narrowed_{name}"


def _bracket_column_name(name: str) -> str:
    return f"_bracket_{name}"


def _attach_brackets(
    df: DataFrame, brackets: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join each row to its group's brackets. With no keys, add the single row of brackets as literals."""
    if keys:
        return lookup_join(df, brackets, keys, how)
    return df.withColumns(
        {
            name: F.struct(
                F.lit(bracket.low).alias("low"), F.lit(bracket.high).alias("high")
            )
            for name, bracket in brackets.first().asDict().items()
        }
    )


def _clamp_to_bracket(value: Column, bracket: Column) -> Column:
    """Clamp ``value`` to ``bracket``. NaN sorts above infinity, so an infinite upper bound must not clamp it."""
    low, high = bracket["low"], bracket["high"]
    return (
        F.when(value < low, low)
        .when((value > high) & (high < math.inf), high)
        .otherwise(value)
    )


def _narrow_brackets(
    df: DataFrame, keys: list[str], value: Column, fractions: dict[str, float]
) -> DataFrame:
    """Run one pass that sketches the values strictly inside each bracket and narrows it around the target rank."""
    steps = F.expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )

    def build_bracket_stats(name: str) -> Column:
        bracket = F.col(_bracket_column_name(name))
        value_in_bracket = F.when(
            (value > bracket["low"]) & (value < bracket["high"]), value
        )
        return F.struct(
            F.first(bracket["low"]).alias("low"),
            F.first(bracket["high"]).alias("high"),
            F.count_if(value <= bracket["low"]).alias("below"),
            F.count(value_in_bracket).alias("inside"),
            F.percentile_approx(value_in_bracket, steps, _SKETCH_ACCURACY).alias(
                "cuts"
            ),
        ).alias(_bracket_column_name(name))

    def narrow_bracket(name: str) -> Column:
        stats = F.col(_bracket_column_name(name))
        rank = fractions[name] * (F.col("_count") - 1) - stats["below"]
        # The margins cover both neighbours of a fractional rank, and the sketch's error.
        low_step = (
            F.floor(F.try_divide(rank - 2, stats["inside"]) * _QUANTILE_STEPS) - 1
        )
        high_step = (
            F.ceil(F.try_divide(rank + 3, stats["inside"]) * _QUANTILE_STEPS) + 1
        )
        low = F.when(
            low_step >= 0, stats["cuts"][F.least(low_step, F.lit(_QUANTILE_STEPS))]
        ).otherwise(stats["low"])
        high = F.when(
            high_step <= _QUANTILE_STEPS, stats["cuts"][F.greatest(high_step, F.lit(0))]
        ).otherwise(stats["high"])
        return F.struct(low.alias("low"), high.alias("high")).alias(
            _bracket_column_name(name)
        )

    group_stats = df.groupBy(*keys).agg(
        F.count(value).alias("_count"), *map(build_bracket_stats, fractions)
    )
    return group_stats.select(*keys, *map(narrow_bracket, fractions))
