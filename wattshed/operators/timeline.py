"""Skew-tolerant window operations that avoid processing a key's entire history in one task.

A window partitioned only by device would send all rows of a high-volume meter to a single core. Instead,
each key's timeline is split into slices that are sorted independently. State crosses slice boundaries
through a pre-aggregated summary with one or two rows per slice, whose size per key depends on the time
range rather than the row count.

A burst can still skew a single slice, so time-based operations first count the rows per slice and split
hot slices (see ``find_hot_buckets``) into one-second slices. This costs an extra scan of the input's key
and timestamp columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.numbers import floor_to
from wattshed.functions.time import SECOND, to_micros, micros_between
from wattshed.operators.joins import find_hot_buckets, key_bucket

DEFAULT_SLICE_LENGTH = timedelta(minutes=15)

# Width of each sub-slice of a hot slice, which bounds the distinct positions a task must sort together.
_BURST_WIDTH = to_micros(SECOND)


def _slice_start(
    df: DataFrame, keys: Sequence[str], position: Column, width: int
) -> Column:
    """Return the start position of each row's slice. Slices span ``width``, except that hot ones are subdivided."""
    start = floor_to(position, width)
    bucket = key_bucket(*keys, start)
    if width <= _BURST_WIDTH or not (hot_buckets := find_hot_buckets(df, bucket)):
        return start
    return start + F.when(
        bucket.isin(list(hot_buckets)), floor_to(position - start, _BURST_WIDTH)
    ).otherwise(0)


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    is_source: Column,
    fill_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, a struct of ``fill_columns`` from the key's latest source row at a lower position.

    Each slice gets a seed row that sorts first and holds the last value from earlier slices. Source
    rows must have distinct positions within a key.
    """
    sliced = df.withColumn("_position", position)
    sliced = sliced.withColumn(
        "_slice", _slice_start(sliced, keys, F.col("_position"), slice_width)
    )
    source_position = F.when(is_source, F.col("_position"))
    slice_ends = sliced.groupBy(*keys, "_slice").agg(
        F.max(source_position).alias("_last_source"),
        *(F.max_by(name, source_position).alias(name) for name in fill_columns),
    )
    end_value = F.when(F.col("_last_source").isNotNull(), F.struct(*fill_columns))
    seeds = slice_ends.select(
        *keys,
        "_slice",
        F.last(end_value, ignorenulls=True)
        .over(_preceding_rows_window(keys, "_slice"))
        .alias(output_column),
    )
    with_source = sliced.withColumn(
        output_column, F.when(is_source, F.struct(*fill_columns))
    )
    seeded = with_source.unionByName(
        seeds.filter(F.col(output_column).isNotNull()), allowMissingColumns=True
    )
    fill_value = F.last(output_column, ignorenulls=True).over(
        _preceding_rows_window([*keys, "_slice"], "_position")
    )
    return (
        seeded.withColumn(output_column, fill_value)
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_slice")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str] = (),
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Select the key, time and value columns, adding the next row's time and values per key as ``next_<name>``.

    Timestamps must be non-null and distinct within a key. The last row of each slice comes from the
    slice summary, where it is paired with the first row of the next slice.
    """
    columns = [time_column, *value_columns]
    slice_start = _slice_start(
        df, keys, F.unix_micros(time_column), to_micros(slice_length)
    )
    sliced = df.select(*keys, *columns, slice_start.alias("_slice"))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    inner_rows = sliced.select(
        *keys,
        *columns,
        *(F.lead(name).over(slice_window).alias(f"next_{name}") for name in columns),
    )

    boundaries = sliced.groupBy(*keys, "_slice").agg(
        *(F.min_by(name, time_column).alias(f"_first_{name}") for name in columns),
        *(F.max_by(name, time_column).alias(name) for name in columns),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    last_rows = boundaries.select(
        *keys,
        *columns,
        *(
            F.lead(f"_first_{name}").over(key_window).alias(f"next_{name}")
            for name in columns
        ),
    )
    return inner_rows.filter(F.col(f"next_{time_column}").isNotNull()).unionByName(
        last_rows
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Add ``previous``, the key's latest non-null ``value_column`` before each row.

    Timestamps must be non-null and distinct within a key.
    """
    has_value = F.col(value_column).isNotNull()
    filled = _forward_fill(
        df,
        keys,
        F.unix_micros(time_column),
        to_micros(slice_length),
        has_value,
        [value_column],
        "previous",
    )
    return filled.withColumn("previous", F.col("previous")[value_column])


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    forward: bool = False,
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Add a ``match`` struct to each left row, holding the key's latest right row at or before it, or null.

    With ``forward``, match the earliest right row at or after it. Timestamps must be non-null, right
    timestamps must be distinct within a key, and the two sides may share only the join keys. The sides
    are unioned and forward-filled, which avoids generating candidate row pairs.
    """
    right_columns = [name for name in right.columns if name not in keys]
    if shared_columns := set(right_columns) & set(left.columns):
        raise ValueError(f"both sides have {', '.join(sorted(shared_columns))}")
    is_right = F.col(right_time).isNotNull()
    epoch_micros = F.unix_micros(F.coalesce(left_time, right_time))
    # Use two positions per microsecond so that a right row sorts before left rows with the same timestamp.
    position = (-epoch_micros if forward else epoch_micros) * 2 + (~is_right).cast(
        "int"
    )
    unioned = left.unionByName(right, allowMissingColumns=True)
    matched = _forward_fill(
        unioned,
        keys,
        position,
        2 * to_micros(slice_length),
        is_right,
        right_columns,
        "match",
    )
    return matched.filter(~is_right).select(*left.columns, "match")


def as_spans(df: DataFrame, time_column: str, count: str) -> DataFrame:
    """Convert each row to a zero-length span at ``time_column`` with a ``count`` of 1, for ``find_runs``."""
    return df.withColumns(
        {
            "started_at": F.col(time_column),
            "ended_at": F.col(time_column),
            count: F.lit(1),
        }
    )


def find_runs(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta | None,
    totals: dict[str, Callable[[str], Column]],
    label: str | None = None,
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
    having: Column | None = None,
) -> DataFrame:
    """Merge each key's consecutive spans with the same ``label`` and at most ``max_gap`` apart (gaps and islands).

    Spans have ``started_at`` and ``ended_at`` and must not overlap within a key. ``totals`` maps each
    column to an aggregate function, which must be safe to reapply to partial results, such as sum or min.
    Only complete runs that satisfy ``having`` are returned. Runs are first computed within each slice,
    then only the first and last run of each slice are considered for merging across slices.
    """
    label_columns = [label] if label else []
    having = F.lit(True) if having is None else having

    def merge_spans(
        df: DataFrame, group_column: str, can_merge: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        window = Window.partitionBy(*keys, group_column).orderBy("started_at")
        gap = micros_between(F.lag("ended_at").over(window), "started_at")
        continues_run = can_merge(window) & (
            gap.isNotNull() if max_gap is None else gap <= to_micros(max_gap)
        )
        if label:
            continues_run &= F.lag(label).over(window).eqNullSafe(F.col(label))
        is_boundary = gap.isNull() | F.lead("started_at").over(window).isNull()
        run_id = F.sum("_opens").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            df.withColumns(
                {
                    "_opens": F.when(continues_run, 0).otherwise(1),
                    "_at_edge": is_boundary,
                }
            )
            .withColumn("_run", run_id)
            .groupBy(*keys, group_column, "_run", *label_columns)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *(agg_func(name).alias(name) for name, agg_func in totals.items()),
                F.max("_at_edge").alias("_at_edge"),
            )
        )

    sliced = spans.withColumn(
        "_slice",
        _slice_start(spans, keys, F.unix_micros("started_at"), to_micros(slice_length)),
    )
    slice_runs = merge_spans(sliced, "_slice", lambda window: F.lit(True)).filter(
        F.col("_at_edge") | having
    )
    # Interior runs are complete and stay partitioned by slice. Boundary runs are merged in the key's null group.
    grouped = slice_runs.withColumn(
        "_group", F.when(~F.col("_at_edge"), F.col("_slice"))
    )
    merged_runs = merge_spans(
        grouped,
        "_group",
        lambda window: F.lag("_slice").over(window) != F.col("_slice"),
    )
    return merged_runs.filter(having).drop("_group", "_run", "_at_edge")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value_column: str,
    output_column: str,
    slice_width: int,
) -> DataFrame:
    """Add ``output_column``, the cumulative sum of ``value_column`` per key, including the current row.

    ``position`` must be a non-null integer that is distinct within a key, so a slice holds at most
    ``slice_width`` rows.
    """
    position = position.cast("bigint")
    sliced = df.withColumns(
        {
            "_position": position,
            "_slice": floor_to(position, slice_width),
            output_column: F.col(value_column),
        }
    )
    slice_sums = sliced.groupBy(*keys, "_slice").agg(
        F.sum(output_column).alias(output_column)
    )
    seeds = slice_sums.withColumn(
        output_column, F.sum(output_column).over(_preceding_rows_window(keys, "_slice"))
    )
    window = _preceding_rows_window([*keys, "_slice"], "_position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumn(output_column, F.sum(output_column).over(window))
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_slice")
    )
