"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.schemas import POWER, SILVER_READING_SCHEMA, TABLE_SCHEMAS

Result = DataFrame | pa.Table

FEED_SCHEMA = TABLE_SCHEMAS["meter_feed"]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a timezone-aware UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def reading(
    device_id: int, at: str | datetime, power: float | None = None, **fields
) -> dict:
    """Build a Silver row as a dict."""
    at = utc(at) if isinstance(at, str) else at
    base_fields = {
        "device_id": device_id,
        "measured_at": at,
        "measured_date": at.date(),
        "_ingested_at": at,
    }
    return base_fields | {POWER: power} | fields


def make_silver_df(spark: SparkSession, *readings: dict) -> DataFrame:
    """Create a DataFrame of Silver rows."""
    return make_df(spark, SILVER_READING_SCHEMA, readings)


def make_feed_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of meter feed records."""
    return make_df(spark, FEED_SCHEMA, records)


def make_json_line(
    device_id: object,
    at: object = "2024-01-30T10:00:00",
    power: object = None,
    **fields,
) -> str:
    """Serialize a reading as a JSON line. Values are not validated, so tests can pass the wrong type."""
    return json.dumps(
        {"device_id": device_id, "measured_at": at, POWER: power} | fields
    )


def make_lines_df(spark: SparkSession, *deliveries: tuple[str, str]) -> DataFrame:
    """Create a DataFrame of Bronze lines with sequential IDs from (delivery time, payload) pairs."""
    rows = [
        (line_id, utc(delivered_at), payload)
        for line_id, (delivered_at, payload) in enumerate(deliveries)
    ]
    return make_df(spark, TABLE_SCHEMAS["bronze_lines"], rows)


def local_path(location: object) -> Path:
    """Convert a storage location to a local filesystem path."""
    return Path(str(location).removeprefix("file:"))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def running_together(
    spark: SparkSession, jobs: Mapping[Hashable, tuple[Callable, str]]
) -> Iterator[dict]:
    """Run each plan on its data directory and yield a dict of futures keyed like ``jobs``.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def submit_job(plan: Callable, data_dir: str) -> Future:
        return pool.submit(lambda: plan(spark.newSession(), data_dir).toArrow())

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {key: submit_job(*job) for key, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to timezone-aware UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _to_arrow(result).columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def assert_rows(
    result: Result, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that a result has exactly the expected rows.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual, expected = [_normalize_row(row) for row in collect_rows(result)], [
        _normalize_row(row) for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else field.type.id)
        for field in table.schema
    ]


def assert_matches_sql(
    result: Result, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that a result matches the SQL query's column names, types and rows."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, collect_rows(expected), ordered)


def assert_one_choice_per_key(
    result: Result, data_dir: str, candidates_sql: str, key_width: int
) -> None:
    """Assert that a result has exactly one of the SQL query's candidate rows for each key.

    The key is the first ``key_width`` columns.
    """
    actual = _to_arrow(result)
    expected = run_sql(data_dir, candidates_sql)
    assert _column_types(actual) == _column_types(expected)
    rows = collect_rows(actual)
    candidates = set(collect_rows(expected))
    assert set(rows) <= candidates
    assert sorted(row[:key_width] for row in rows) == sorted(
        {row[:key_width] for row in candidates}
    )
