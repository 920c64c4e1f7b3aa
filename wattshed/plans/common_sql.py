"""Shared DuckDB SQL fragments for building the plans' expected results. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql.types import StructType

from wattshed.schemas import RAW_READING_SCHEMA

RAW_COLUMNS = ", ".join(RAW_READING_SCHEMA.names)

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

_COMPATIBLE_JSON_TYPES = {
    "bigint": "'UBIGINT', 'BIGINT'",
    "int": "'UBIGINT', 'BIGINT'",
    "double": "'UBIGINT', 'BIGINT', 'DOUBLE'",
    "string": "'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'ARRAY', 'OBJECT'",
}

# Reject trailing commas explicitly: DuckDB accepts them, but they are not valid JSON.
JSON_OBJECT = r"""CASE
    WHEN NOT json_valid(payload) THEN NULL
    WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]') THEN NULL
    WHEN json_type(payload) = 'OBJECT' THEN payload END"""


def at(utc_time: str) -> str:
    """An instant literal, from text such as ``2024-01-30 12:30``."""
    return f"TIMESTAMPTZ '{utc_time}:00+00'"


def date_of(timestamp: str) -> str:
    """Extract the UTC date from a timestamp expression."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def hour_of(timestamp: str) -> str:
    """Extract the UTC hour from a timestamp expression."""
    return f"hour(timezone('UTC', {timestamp}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp expression to the start of its UTC hour."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp})))"


def parse_time(expr: str) -> str:
    """Parse a string expression as an ISO 8601 timestamp, yielding null if it is invalid."""
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)') THEN {expr}
        WHEN regexp_full_match({expr}, '{_LOCAL_TIME_PATTERN}') THEN {expr} || '+00:00' END AS TIMESTAMPTZ)"""


PARTITION_PATH = (
    "strftime(timezone('UTC', delivered_at), 'year=%Y/month=%m/day=%d/hour=%H')"
)


def select_parsed_lines(
    start: str | None = None,
    end: str | None = None,
    schema: StructType = RAW_READING_SCHEMA,
) -> str:
    """Parse non-blank Bronze lines with ``schema``, optionally filtering to delivery times in ``[start, end)``."""
    fields = ", ".join(
        f"CASE WHEN json_type(members[{position}]) IN ({_COMPATIBLE_JSON_TYPES[field.dataType.simpleString()]})"
        f" THEN TRY_CAST(members[{position}] ->> '$' AS {field.dataType.simpleString()}) END AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    delivery_filter = (
        f"AND delivered_at >= {at(start)} AND delivered_at < {at(end)}" if start else ""
    )
    return rf"""(
        SELECT line_id, delivered_at, payload, members IS NOT NULL AS is_object, {fields}
        FROM (
            SELECT *, json_extract({JSON_OBJECT}, {[f"$.{name}" for name in schema.names]}) AS members
            FROM bronze_lines WHERE regexp_matches(payload, '\S') {delivery_filter}
        )
    )"""


def select_valid_records(records: str) -> str:
    """Parse ``measured_at`` and select the records with a device ID and a valid timestamp."""
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({parse_time("measured_at")} AS measured_at) FROM {records})
        WHERE device_id IS NOT NULL AND measured_at IS NOT NULL
    )"""


def select_valid_lines(
    start: str | None = None,
    end: str | None = None,
    schema: StructType = RAW_READING_SCHEMA,
) -> str:
    """Select the valid records from ``select_parsed_lines``."""
    return select_valid_records(select_parsed_lines(start, end, schema))


VALID_FEED = select_valid_records("meter_feed")


def select_first_per_key(records: str, order_by: str) -> str:
    """Deduplicate on device ID and event time, keeping the first record by ``order_by``."""
    return f"""(
        SELECT * FROM {records} QUALIFY row_number() OVER (PARTITION BY device_id, measured_at ORDER BY {order_by}) = 1
    )"""


def as_silver(records: str, order_by: str, ingested_at: str) -> str:
    """Keep the first record per key and project it to the Silver schema."""
    return f"""(
        SELECT {RAW_COLUMNS}, {date_of("measured_at")} AS measured_date, {at(ingested_at)} AS _ingested_at
        FROM {select_first_per_key(records, order_by)}
    )"""


CLEAN_FEED = as_silver(VALID_FEED, "record_id", "2024-02-02 15:00")


def select_new_rows(source: str) -> str:
    """Select the source rows whose key is not already in Silver."""
    return f"(SELECT * FROM {source} ANTI JOIN silver_readings USING (device_id, measured_at))"


def merge_with_silver(source: str) -> str:
    """Select the result of an insert-only merge of ``source`` into Silver."""
    return f"(SELECT * FROM silver_readings UNION ALL BY NAME SELECT * FROM {select_new_rows(source)})"


def select_hourly_summary(silver: str = "silver_readings") -> str:
    """Aggregate power and energy per device and hour."""
    return f"""(
        SELECT device_id, measured_date, {hour_of("measured_at")} AS hour_of_day,
            avg(threephase_active_power) AS avg_active_power_w, avg_active_power_w / 1000 AS kwh,
            count(threephase_active_power) AS sample_count
        FROM {silver} GROUP BY 1, 2, 3 HAVING sample_count > 0
    )"""


def select_daily_summary(silver: str = "silver_readings") -> str:
    """Aggregate voltage, power and energy per device and day."""
    return f"""(
        SELECT device_id, measured_date, min(volts) AS min_voltage, avg(volts) AS avg_voltage,
            max(volts) AS max_voltage, max(watts) AS peak_power_w, sum(watts) / 60000 AS total_kwh,
            count(*) AS measurement_count, avg(power_factor_a) AS avg_power_factor
        FROM (SELECT *, voltage_a AS volts, threephase_active_power AS watts FROM {silver})
        WHERE volts + watts IS NOT NULL GROUP BY ALL
    )"""


def select_fleet_summary(silver: str = "silver_readings") -> str:
    """Roll up the daily device summaries into one fleet-wide row per day."""
    return f"""(
        SELECT measured_date, count(*) AS device_count, sum(total_kwh) AS fleet_total_kwh,
            avg(peak_power_w) AS fleet_avg_power_w, max(peak_power_w) AS fleet_peak_power_w
        FROM {select_daily_summary(silver)} GROUP BY ALL
    )"""


def select_classified_voltages(readings: str) -> str:
    """Select readings with a non-null voltage, adding ``low`` and ``high`` thresholds and a sag/swell ``kind``."""
    return f"""(
        SELECT r.*,
            round(coalesce(nominal_voltage, 220) * (1 - coalesce(voltage_variation, 0.05)), 6) AS low,
            round(coalesce(nominal_voltage, 220) * (1 + coalesce(voltage_variation, 0.05)), 6) AS high,
            CASE WHEN voltage_a < low THEN 'sag' WHEN voltage_a > high THEN 'swell' END AS kind
        FROM {readings} r LEFT JOIN device_configs USING (device_id) WHERE voltage_a IS NOT NULL
    )"""
