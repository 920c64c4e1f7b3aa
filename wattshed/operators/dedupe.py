"""Deduplication by key.

These functions use aggregations, so duplicates are combined map-side before the shuffle. However
often a record is duplicated, its reducer receives at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Callable[[Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    row_struct = F.expr(f"struct({', '.join(f'`{name}`' for name in value_cols)})")
    deduped = df.groupBy(*keys).agg(
        row_selector(row_struct).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *totals])
    return deduped.selectExpr(
        *(
            f"_row.`{name}`" if name in value_cols else f"`{name}`"
            for name in output_cols
        )
    )


def any_per_key(df: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Keep one arbitrary, intact row per key. ``totals`` adds aggregates over all of the key's rows."""
    return _select_row_per_key(df, keys, F.first, totals)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **totals: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key. ``order_by`` must not be null."""
    return _select_row_per_key(df, keys, lambda row: F.min_by(row, order_by), totals)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **totals: Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` for each key. ``order_by`` must not be null."""
    return _select_row_per_key(df, keys, lambda row: F.max_by(row, order_by), totals)
