"""JSON serialization of records for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wattshed.functions import json_lines
from wattshed.schemas import HEARTBEAT_SCHEMA, RAW_READING_SCHEMA, REGISTRY_SCHEMA


def _serialize_to_json(df: DataFrame, fields: Sequence[str]) -> Column:
    """Serialize ``fields`` to JSON, with NaN and infinite doubles unquoted.

    Spark quotes these values, so they would otherwise be parsed back as strings. The pattern cannot
    match inside a string value, where quotes are escaped.
    """
    double_fields = "|".join(
        name for name in fields if df.schema[name].dataType == DoubleType()
    )
    line = json_lines.to_json_line(fields)
    return F.regexp_replace(
        line,
        f'":"(?=NaN"|-?Infinity")(?<=[{{,]"(?:{double_fields})":")([^"]+)"',
        '":$1',
    )


def _wrap_in_envelope(
    df: DataFrame,
    record_type: str,
    id_column: str,
    time_column: str,
    fields: Sequence[str],
) -> DataFrame:
    return df.select(
        F.lit(record_type).alias("record_type"),
        F.col(id_column).alias("device_id"),
        F.col(time_column).alias("record_time"),
        _serialize_to_json(df, fields).alias("json_text"),
    )


def records_to_json(
    readings: DataFrame, heartbeats: DataFrame, registry: DataFrame
) -> DataFrame:
    """Serialize every input row losslessly to ``json_text``, with its record type, device ID and timestamp."""
    return (
        _wrap_in_envelope(
            readings, "reading", "device_id", "measured_at", RAW_READING_SCHEMA.names
        )
        .unionByName(
            _wrap_in_envelope(
                heartbeats,
                "sync",
                "device_id",
                "measure_datetime",
                HEARTBEAT_SCHEMA.names,
            )
        )
        .unionByName(
            _wrap_in_envelope(
                registry, "device", "id", "last_change", REGISTRY_SCHEMA.names
            )
        )
    )
