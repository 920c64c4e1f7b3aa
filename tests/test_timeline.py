"""Compare sliced timeline operators with plain Python, using slices from far shorter to far longer than event gaps."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, physical_plan, collect_rows, utc
from wattshed.operators import joins, timeline

SCHEMA = "key int, at timestamp, value int"
parametrize_slice_lengths = pytest.mark.parametrize(
    "slice_length", [timedelta(seconds=1), timedelta(minutes=15), timedelta(days=999)]
)


def generate_histories(seed: int) -> dict[int, list[tuple]]:
    """Generate sorted (timestamp, value) pairs per key, covering both sides of the epoch and slice boundaries."""
    rng = random.Random(seed)

    def generate_timestamps(count: int) -> list:
        offsets = (
            timedelta(minutes=rng.randint(-90, 90), microseconds=rng.randint(-1, 1))
            for _ in range(count)
        )
        return sorted({utc("1970-01-01") + offset for offset in offsets})

    sizes = {0: 200, 1: 12, 2: 1, 10 + seed: 5}
    return {
        key: [(ts, rng.choice([None, 1, 1, 1, 2])) for ts in generate_timestamps(size)]
        for key, size in sizes.items()
    }


def make_shuffled_df(spark, events_by_key: dict[int, list[tuple]]):
    rows = [(key, *event) for key, events in events_by_key.items() for event in events]
    return make_df(spark, SCHEMA, random.Random(0).sample(rows, len(rows)))


@parametrize_slice_lengths
def test_with_next(spark, slice_length):
    data = generate_histories(1)
    result = timeline.with_next(
        make_shuffled_df(spark, data), ["key"], "at", ["value"], slice_length
    )
    expected = [
        (key, ts, *next_event)
        for key, events in data.items()
        for (ts, _), next_event in zip(events, [*events[1:], (None, None)])
    ]
    assert_rows(result.drop("value"), expected)


@parametrize_slice_lengths
def test_previous_value_skips_nulls(spark, slice_length):
    data = generate_histories(2)
    result = timeline.with_previous_value(
        make_shuffled_df(spark, data), ["key"], "at", "value", slice_length
    )
    expected = [
        (
            key,
            ts,
            value,
            next(
                (
                    previous
                    for _, previous in reversed(events[:index])
                    if previous is not None
                ),
                None,
            ),
        )
        for key, events in data.items()
        for index, (ts, value) in enumerate(events)
    ]
    assert_rows(result, expected)


@parametrize_slice_lengths
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, slice_length, forward):
    left = generate_histories(3)
    right = generate_histories(4)
    left[0] *= 2

    def find_match(key, ts):
        events = right.get(key, [])
        candidates = (
            [e for e in events if e[0] >= ts]
            if forward
            else [e for e in reversed(events) if e[0] <= ts]
        )
        return candidates[0] if candidates else (None, None)

    right_df = make_shuffled_df(spark, right).toDF("key", "other_at", "other")
    result = timeline.asof_join(
        make_shuffled_df(spark, left),
        right_df,
        ["key"],
        "at",
        "other_at",
        forward,
        slice_length,
    )
    expected = [
        (key, ts, value, *find_match(key, ts))
        for key, events in left.items()
        for ts, value in events
    ]
    assert_rows(result.select("key", "at", "value", "match.*"), expected)


@pytest.mark.parametrize("tick_ms", [5000, 10], ids=["over days", "within one slice"])
@pytest.mark.parametrize(
    "operation",
    [
        lambda df: timeline.with_next(df, ["key"], "at"),
        lambda df: timeline.with_previous_value(df, ["key"], "at", "value"),
        lambda df: timeline.asof_join(
            df, df.selectExpr("key", "at AS other_at"), ["key"], "at", "other_at"
        ),
        lambda df: timeline.find_runs(
            timeline.as_spans(df, "at", "n"), ["key"], None, {"n": F.sum}, "value"
        ),
        lambda df: timeline.with_running_total(
            df, ["key"], F.col("value"), "value", "total", 100
        ),
    ],
    ids=["next", "previous", "asof", "runs", "running total"],
)
def test_skewed_key_is_distributed_across_tasks(spark, set_conf, operation, tick_ms):
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp_expr = f"timestamp_millis({tick_ms} * id) AS at"
    skewed_df = spark.range(40_000).selectExpr(
        "int(id < 0) AS key", timestamp_expr, "id AS value"
    )
    rows_per_task = Counter(
        row[-1]
        for row in collect_rows(
            operation(skewed_df).withColumn("task", F.spark_partition_id())
        )
    )
    assert rows_per_task.total() == 40_000
    assert max(rows_per_task.values()) < 40_000 / 6


def select_sparse_events(df):
    return df.filter("value = 0").selectExpr("key", "at AS other")


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: timeline.with_next(df, ["key"], "at", ["value"]),
        lambda df: timeline.with_previous_value(df, ["key"], "at", "value"),
        lambda df: timeline.asof_join(
            df, select_sparse_events(df), ["key"], "at", "other"
        ).select("at", "match.*"),
        lambda df: timeline.asof_join(
            df, select_sparse_events(df), ["key"], "at", "other", True
        ).select("at", "match.*"),
        lambda df: timeline.find_runs(
            timeline.as_spans(df, "at", "n"), ["key"], None, {"n": F.sum}, "value"
        ),
    ],
    ids=["next", "previous", "asof", "asof forward", "runs"],
)
def test_splitting_skewed_slices_preserves_results(spark, monkeypatch, operation):
    sparse_offsets = [timedelta(minutes=7 * step + 1) for step in range(-9, 9)]
    burst_offsets = [timedelta(milliseconds=250 * step) for step in range(-100, 100)]
    timestamps = sorted(
        utc("1970-01-01") + offset for offset in sparse_offsets + burst_offsets
    )
    events = [
        (ts, [0, 1, None][index // 11 % 3]) for index, ts in enumerate(timestamps)
    ]
    events_df = make_shuffled_df(spark, {0: events}).repartition(2)
    expected = collect_rows(operation(events_df))
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    result = operation(events_df)
    assert "xxhash64" in physical_plan(result)
    assert_rows(result, expected)


def test_asof_join_rejects_conflicting_column_names(spark):
    df = make_df(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="value"):
        timeline.asof_join(
            df, df.withColumnRenamed("at", "other_at"), ["key"], "at", "other_at"
        )


@parametrize_slice_lengths
@pytest.mark.parametrize("max_gap", [timedelta(minutes=1), timedelta(minutes=20), None])
def test_find_runs(spark, slice_length, max_gap):
    data = generate_histories(5)
    expected = []
    for key, events in data.items():
        for ts, value in events:
            if (
                expected
                and expected[-1][:2] == (key, value)
                and (max_gap is None or ts - expected[-1][3] <= max_gap)
            ):
                expected[-1] = (key, value, expected[-1][2], ts, expected[-1][4] + 1)
            else:
                expected.append((key, value, ts, ts, 1))
    spans_df = timeline.as_spans(make_shuffled_df(spark, data), "at", count="rows")
    assert_rows(
        timeline.find_runs(
            spans_df, ["key"], max_gap, {"rows": F.sum}, "value", slice_length
        ),
        expected,
    )
    filtered_df = timeline.find_runs(
        spans_df,
        ["key"],
        max_gap,
        {"rows": F.sum},
        "value",
        slice_length,
        F.col("rows") == 2,
    )
    assert_rows(filtered_df, [run for run in expected if run[-1] == 2])


@pytest.mark.parametrize("slice_width", [1, 7, 10_000])
def test_running_total(spark, slice_width):
    rng = random.Random(6)
    expected = []
    for key, size in {0: 80, 1: 1}.items():
        amounts = [rng.randint(-5, 5) for _ in range(size)]
        positions = sorted(rng.sample(range(-200, 200), size))
        expected += [
            (key, *row) for row in zip(positions, amounts, accumulate(amounts))
        ]
    df = make_df(
        spark,
        "key int, position int, amount int",
        [row[:3] for row in reversed(expected)],
    )
    assert_rows(
        timeline.with_running_total(
            df, ["key"], F.col("position"), "amount", "total", slice_width
        ),
        expected,
    )
