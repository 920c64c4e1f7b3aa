"""Parsing, validation and deduplication between Bronze and Silver.

Only key columns are validated. Measures pass through unchecked, and ``timezone`` and
``daylight_saving_time`` are preserved but never applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.functions import json_lines
from wattshed.functions.time import instant, parse_instant, utc_date
from wattshed.operators.dedupe import any_per_key, first_per_key
from wattshed.schemas import RAW_READING_SCHEMA, READING_KEY, select_fields


def _prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Catalyst does not inline it into every downstream filter."""
    return F.explode(F.array(expr))


def parse_lines(lines: DataFrame, schema: StructType = RAW_READING_SCHEMA) -> DataFrame:
    """Parse each JSON ``payload`` into columns. Blank lines are dropped; malformed lines yield nulls."""
    payload = F.col("payload")
    return (
        lines.filter(~json_lines.is_blank(payload))
        .withColumn(
            "_parsed", _prevent_inlining(json_lines.parse_object(payload, schema))
        )
        .withColumn("_sound", json_lines.is_parsed_object(payload, F.col("_parsed")))
        .selectExpr(
            *lines.columns,
            *(
                f"if(_sound, _parsed.`{name}`, NULL) AS `{name}`"
                for name in schema.names
            ),
        )
    )


def parse_keys(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to the key fields only, as validation needs no others."""
    return parse_lines(lines, select_fields(RAW_READING_SCHEMA, *READING_KEY))


def drop_null_keys(records: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Drop records with a null in any key column."""
    return records.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def _with_event_time(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "measured_at", _prevent_inlining(parse_instant(F.col("measured_at")))
    )


def parse_event_time(records: DataFrame) -> DataFrame:
    """Parse ``measured_at`` and drop the records where it is not a valid ISO timestamp."""
    return _with_event_time(records).filter(F.col("measured_at").isNotNull())


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a device id and a valid timestamp, and parse that timestamp. Duplicates are retained."""
    return parse_event_time(drop_null_keys(records))


def derive_silver_columns(readings: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the event date and the ingestion timestamp."""
    return readings.withColumns(
        {"measured_date": utc_date("measured_at"), "_ingested_at": instant(loaded_at)}
    )


def dedupe_readings(readings: DataFrame, sequence_col: str | None = None) -> DataFrame:
    """Keep one row per device and timestamp: the lowest by ``sequence_col`` if given, otherwise an arbitrary one."""
    if sequence_col is None:
        return any_per_key(readings, READING_KEY)
    return first_per_key(readings, READING_KEY, sequence_col)


def clean_readings(
    records: DataFrame, loaded_at: datetime, sequence_col: str | None = None
) -> DataFrame:
    """Validate and deduplicate records, then add the Silver columns.

    Timestamps are parsed first, so the same instant written with different UTC offsets counts as one reading.
    """
    return derive_silver_columns(
        dedupe_readings(filter_valid_records(records), sequence_col), loaded_at
    )


def dedupe_with_counts(
    records: DataFrame, sequence_col: str | None = None
) -> DataFrame:
    """Deduplicate records, retaining counts and invalid records so that a load can reconcile every input line.

    ``copies`` is the number of source lines a row represents, in both the input (1 if absent) and the output.
    Invalid records are grouped under keys that contain a null.
    """
    parsed = _with_event_time(records)
    copies = F.sum("copies") if "copies" in records.columns else F.count("*")
    if sequence_col is None:
        return any_per_key(parsed, READING_KEY, copies=copies)
    return first_per_key(parsed, READING_KEY, sequence_col, copies=copies)


def compute_validation_counts(deduped: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``rows_read`` and ``rows_clean`` per ``measured_date`` from the output of ``dedupe_with_counts``.

    Rejected records are counted under a null date. ``extra_aggs`` are computed in the same pass.
    """
    measured_date = F.when(F.col("device_id").isNotNull(), utc_date("measured_at"))
    return deduped.groupBy(measured_date.alias("measured_date")).agg(
        F.sum("copies").alias("rows_read"),
        F.count(measured_date).alias("rows_clean"),
        *extra_aggs,
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the first failed check as ``error_type``."""
    null_device_error = F.when(
        json_lines.is_object(F.col("payload")), "missing_device"
    ).otherwise("malformed")
    reason = (
        F.when(F.col("device_id").isNull(), null_device_error)
        .when(F.col("measured_at").isNull(), "missing_time")
        .when(parse_instant(F.col("measured_at")).isNull(), "bad_time")
    )
    return (
        parse_keys(lines)
        .select(*lines.columns, reason.alias("error_type"))
        .filter(F.col("error_type").isNotNull())
    )
