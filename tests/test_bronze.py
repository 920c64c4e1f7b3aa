"""Tests for Bronze ingestion and reads. All corrupt lines and files here are synthetic."""

from __future__ import annotations

import gzip
import json

from tests.support import (
    assert_rows,
    make_feed_df,
    make_json_line,
    make_lines_df,
    local_path,
    utc,
)
from wattshed.operators import cleaning, quality
from wattshed.schemas import RAW_READING_SCHEMA
from wattshed.sources.bronze import HourRange


def test_records_land_as_gzipped_json_lines_partitioned_by_delivery_hour(spark, lake):
    record = {
        "device_id": 1,
        "measured_at": "2020-12-31T10:00:00.000001",
        "voltage_a": 0.1 + 0.2,
    }
    lake.bronze.land_records(
        make_feed_df(spark, record | {"delivered_at": utc("2024-02-01 05:59:59")})
    )
    (file,) = local_path(lake.bronze.lines_path).glob(
        "year=2024/month=02/day=01/hour=05/*.gz"
    )
    landed_record = json.loads(gzip.decompress(file.read_bytes()))
    assert list(landed_record.items()) == list(
        (dict.fromkeys(RAW_READING_SCHEMA.names) | record).items()
    )


def test_lookback_window_includes_next_hour_and_spans_midnight(spark, lake):
    timestamps = [
        "2024-01-31 19:59",
        "2024-01-31 20:00",
        "2024-02-01 00:00",
        "2024-02-01 03:59",
        "2024-02-01 04:00",
    ]
    lake.bronze.land_lines(make_lines_df(spark, *((ts, ts) for ts in timestamps)))
    lookback_df = lake.bronze.lines(HourRange.lookback(utc("2024-02-01 02:30"), 6))
    assert_rows(lookback_df.select("payload"), [(ts,) for ts in timestamps[1:4]])
    assert len(lookback_df.inputFiles()) == 3


def test_ignores_corrupt_and_missing_files(spark, lake):
    lake.bronze.land_lines(
        make_lines_df(
            spark,
            ("2024-01-30 10:00", make_json_line(1)),
            ("2024-01-30 11:00", make_json_line(2)),
        )
    )
    day_dir = local_path(lake.bronze.lines_path) / "year=2024/month=01/day=30"
    (day_dir / "hour=10/not-gzip.gz").write_text(make_json_line(3))
    (day_dir / "hour=10/empty.gz").touch()
    (day_dir / "hour=backup").mkdir()
    records_df = lake.bronze.records()
    next(day_dir.glob("hour=11/*.gz")).unlink()
    assert_rows(records_df.select("device_id"), [(1,)])


def test_ignores_subdirectories_of_hour_partitions(spark, lake):
    lake.bronze.land_lines(
        make_lines_df(spark, ("2024-01-30 10:00", make_json_line(1)))
    )
    for subdir in ("staging", "attempt=1"):
        (
            lake.bronze.lines_path
            / f"year=2024/month=01/day=30/hour=10/{subdir}/lines.json"
        ).write_text(make_json_line(2))
    assert_rows(lake.bronze.records().select("device_id"), [(1,)])
    assert lake.catch_up().rows_read == 1


def test_missing_bronze_path_reads_as_empty(lake):
    assert lake.bronze.records().schema == RAW_READING_SCHEMA
    assert lake.bronze.records().count() == lake.bronze.sequenced_records().count() == 0


def test_truncated_line_parses_to_all_nulls(spark):
    line = make_json_line(1, voltage_a="ERR", diag={"codes": [1, 2]}, temperature=30.5)
    prefixes_df = make_lines_df(
        spark, *(("2024-01-30", line[:length]) for length in range(1, len(line) + 1))
    )
    parsed_df = cleaning.parse_lines(prefixes_df).select(
        "device_id", "voltage_a", "temperature"
    )
    assert_rows(parsed_df, [(None, None, None)] * (len(line) - 1) + [(1, None, 30.5)])


def test_lines_exceeding_json_parser_limits_are_rejected_as_malformed(spark):
    """Spark's JSON parser supports up to 1,000 nesting levels and 1,000 digits per number."""
    payloads = [
        make_json_line(1)[:-1] + ', "deep": ' + "[" * 5000 + "]" * 5000 + "}",
        make_json_line(2)[:-1] + ', "voltage_a": ' + "9" * 5000 + "}",
        make_json_line(3, trace="x" * 3_000_000),
        make_json_line(4, mac_address="\ud800"),
        make_json_line(5)[:-1]
        + ', "deep": '
        + "[" * 990
        + "]" * 990
        + ', "long": '
        + "9" * 990
        + "}",
        "{" * 100_000,
        "\x00\x00\x00{\x00",
    ]
    lines_df = make_lines_df(spark, *(("2024-01-30", payload) for payload in payloads))
    valid_df = cleaning.filter_valid_records(cleaning.parse_lines(lines_df))
    assert_rows(valid_df.select("device_id"), [(3,), (4,), (5,)])
    rejected_df = cleaning.get_rejected_lines(lines_df).select("line_id", "error_type")
    assert_rows(rejected_df, [(line_id, "malformed") for line_id in (0, 1, 5, 6)])
    assert (
        quality.profile_schema_drift(lines_df).filter("field_name = 'trace'").count()
        == 1
    )


def test_quarantine_is_idempotent_and_partitions_by_first_error_type(spark, lake):
    error_by_payload = {
        make_json_line(1)[:-1]: "malformed",
        make_json_line(1) + make_json_line(2): "malformed",
        make_json_line("1", None): "missing_device",
        make_json_line(1, None): "missing_time",
        make_json_line(1, 1706601234): "bad_time",
        make_json_line(1, voltage_a="ERR", unknown=1): None,
        " ": None,
    }
    lines_df = make_lines_df(
        spark, *(("2024-02-01 23:59", payload) for payload in error_by_payload)
    )
    for _ in range(2):
        lake.bronze.quarantine(lines_df)
    quarantined_df = lake.bronze.quarantined().select("payload", "error_type")
    assert_rows(quarantined_df, [pair for pair in error_by_payload.items() if pair[1]])
    assert (
        local_path(lake.bronze.errors_path)
        / "error_type=bad_time/year=2024/month=02/day=01"
    ).is_dir()


def test_schema_drift_counts_duplicate_json_key_once_per_line(spark):
    lines_df = make_lines_df(
        spark,
        ("2024-01-30", '{"a": 1, "a": 2, "b": {"c": 1, "c": 1}, "d": "7", "e": 1e400}'),
    )
    profile_df = quality.profile_schema_drift(lines_df).select(
        "field_name", "json_type", "line_count"
    )
    assert_rows(
        profile_df,
        [
            ("a", "number", 1),
            ("b", "object", 1),
            ("d", "string", 1),
            ("e", "number", 1),
        ],
    )
