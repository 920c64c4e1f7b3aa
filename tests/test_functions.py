"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, utc
from wattshed.functions import (
    electrical,
    json_lines,
    labels,
    load_curves,
    numbers,
    time,
)


def assert_expression_values(spark, input_type, expression, cases):
    """Assert that applying ``expression`` to column ``x`` returns the expected value for each input."""
    input_df = make_df(spark, f"x {input_type}", [(value,) for value, _ in cases])
    assert_rows(
        input_df.select(expression(F.col("x"))),
        [(expected,) for _, expected in cases],
        ordered=True,
    )


def test_valid_iso_timestamps_are_parsed_with_utc_offset(spark):
    cases = [
        ("2024-01-15T23:30:00-03:00", utc("2024-01-16 02:30")),
        ("2024-01-15T01:00:00", utc("2024-01-15 01:00")),
        ("2024-01-15 01:00:00.5", utc("2024-01-15 01:00:00.5")),
        ("2024-02-29T00:00:00.000001Z", utc("2024-02-29 00:00:00.000001")),
        ("1969-12-31T23:59:59+05:30", utc("1969-12-31 18:29:59")),
    ]
    assert_expression_values(spark, "string", time.parse_instant, cases)


def test_invalid_timestamps_parse_to_null(spark):
    malformed = [
        None,
        "",
        "junk",
        "2024",
        "10:00:00",
        "now",
        "1705312800",
        "15/01/2024 10:00:00",
    ]
    out_of_range = [
        "2023-02-29T00:00:00",
        "2024-01-15T24:00:00",
        "0000-01-01T00:00:00",
        "2024-01-15T10:00:00+25:00",
    ]
    assert_expression_values(
        spark,
        "string",
        time.parse_instant,
        [(text, None) for text in malformed + out_of_range],
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    before = utc("1969-12-31 23:59:59.999999")
    after = utc("2024-10-06 02:30")
    assert_expression_values(
        spark,
        "timestamp",
        time.utc_date,
        [(before, date(1969, 12, 31)), (after, date(2024, 10, 6)), (None, None)],
    )
    assert_expression_values(
        spark, "timestamp", time.utc_hour, [(before, 23), (after, 2)]
    )
    assert_expression_values(
        spark,
        "timestamp",
        lambda x: time.period_start(x, time.HOUR),
        [(before, utc("1969-12-31 23:00"))],
    )
    iso_cases = [
        (before, "1969-12-31T23:59:59.999999+00:00"),
        (after, "2024-10-06T02:30:00.000000+00:00"),
        (None, None),
    ]
    assert_expression_values(spark, "timestamp", time.iso_text, iso_cases)


def test_half_up_rounding(spark):
    ties = [(0.125, 0.13), (-0.125, -0.12), (1.005, 1.0), (0.13, 0.13)]
    unchanged = [
        (value, value) for value in (None, math.nan, math.inf, -math.inf, 1e300)
    ]
    assert_expression_values(
        spark, "double", lambda _: numbers.round_half_up("x", 2), ties + unchanged
    )


def test_clamp_preserves_null(spark):
    cases = [(None, None), (-1.0, 0.0), (0.5, 0.5), (2.0, 1.0), (math.nan, 1.0)]
    assert_expression_values(
        spark, "double", lambda x: numbers.clamp(x, 0.0, 1.0), cases
    )


def test_line_voltage_of_a_balanced_supply(spark):
    assert_expression_values(
        spark,
        "double",
        lambda x: electrical.line_voltage(x, x),
        [(220.0, 220 * math.sqrt(3)), (None, None)],
    )


@pytest.mark.parametrize(
    ("phase", "powers"),
    [
        ((200.0, 10.0, 0.8), (2000.0, 1600.0, 1200.0)),
        ((200.0, 10.0, 1.2), (2000.0, 2000.0, 0.0)),
        ((200.0, -10.0, 0.8), (0.0, 0.0, 0.0)),
        ((200.0, 10.0, None), (2000.0, None, None)),
        ((200.0, None, 0.8), (None, None, None)),
    ],
)
def test_power_triangle(spark, phase, powers):
    df = make_df(spark, "v double, i double, pf double", [phase])
    assert_rows(df.select(*electrical.power_triangle(df.v, df.i, df.pf)), [powers])


def test_labels_are_zero_padded_and_never_truncated(spark):
    assert_expression_values(
        spark,
        "bigint",
        labels.code,
        [(1000, "COD01000"), (1234567, "COD1234567"), (-7, "COD-0007")],
    )
    assert_expression_values(
        spark,
        "bigint",
        labels.mac_address,
        [(999, None), (1010, "aa:bb:cc:dd:ee:0a"), (1256, "aa:bb:cc:dd:ee:100")],
    )


@pytest.mark.parametrize(
    ("curve", "factors"),
    [
        (
            load_curves.standard,
            {5: 0.2, 6: 0.5, 11: 0.9, 12: 0.85, 18: 0.6, 21: 0.3, 22: 0.3},
        ),
        (
            load_curves.retail,
            {5: 0.1, 6: 0.5, 9: 0.9, 18: 0.9, 19: 0.5, 21: 0.5, 22: 0.1},
        ),
    ],
)
def test_preset_load_curves(spark, curve, factors):
    assert_expression_values(
        spark,
        "timestamp",
        curve,
        [(utc(f"2024-01-15 {hour:02}:59"), factor) for hour, factor in factors.items()],
    )


def test_load_curve_from_python_function(spark):
    weekday_curve = load_curves.from_python(lambda ts: 1 if ts.weekday() < 5 else 0.25)
    assert_expression_values(
        spark,
        "timestamp",
        weekday_curve,
        [(utc("2024-01-26 23:59"), 1.0), (utc("2024-01-27 00:00"), 0.25), (None, None)],
    )


def test_hourly_load_curve_requires_24_factors():
    with pytest.raises(ValueError, match="24"):
        load_curves.by_hour([1.0] * 23)


def test_is_object_accepts_only_a_single_complete_json_object(spark):
    valid = ["{}", '{"a": 1}', ' {"a": {"b": "}"}} ', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "1",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{}',
        '{"a": 1}] }',
    ]
    assert_expression_values(
        spark,
        "string",
        json_lines.is_object,
        [(line, line in valid) for line in valid + invalid],
    )
