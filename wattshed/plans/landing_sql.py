"""DuckDB reference queries for the landing plans with their default arguments."""

from wattshed.plans.common_sql import (
    CLEAN_FEED,
    PARTITION_PATH,
    JSON_OBJECT,
    RAW_COLUMNS,
    VALID_FEED,
    at,
    date_of,
    select_first_per_key,
    hour_start,
    parse_time,
    select_parsed_lines,
    select_valid_records,
)
from wattshed.schemas import RAW_READING_SCHEMA

_LOOKBACK_LINES = select_parsed_lines("2024-01-30 06:00", "2024-01-30 14:00")

BRONZE_LAND = f"SELECT {PARTITION_PATH} AS folder, {RAW_COLUMNS} FROM meter_feed"

BRONZE_JSON_SCAN = f"SELECT {RAW_COLUMNS} FROM {select_parsed_lines()}"

BRONZE_LOOKBACK_SCAN = f"SELECT {RAW_COLUMNS} FROM {_LOOKBACK_LINES}"

BRONZE_QUARANTINE = f"""
SELECT line_id,
    CASE WHEN NOT is_object THEN 'malformed'
        WHEN device_id IS NULL THEN 'missing_device'
        WHEN measured_at IS NULL THEN 'missing_time'
        WHEN {parse_time("measured_at")} IS NULL THEN 'bad_time' END AS error_type,
    {date_of("delivered_at")} AS delivered_date, payload
FROM {select_parsed_lines()} WHERE error_type IS NOT NULL
"""

BRONZE_SCHEMA_DRIFT = f"""
SELECT member.key AS field_name,
    CASE WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(DISTINCT line_id) AS line_count,
    min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
    field_name IN {tuple(RAW_READING_SCHEMA.names)} AS in_schema
FROM bronze_lines, json_each({JSON_OBJECT}) AS member GROUP BY 1, 2
"""

DROP_NULL_KEYS = (
    "SELECT * FROM meter_feed WHERE device_id IS NOT NULL AND measured_at IS NOT NULL"
)

PARSE_EVENT_TIME = f"SELECT * FROM {VALID_FEED}"

DERIVE_SILVER_COLUMNS = f"""
SELECT *, {date_of("measured_at")} AS measured_date, {at("2024-02-02 15:00")} AS _ingested_at FROM {VALID_FEED}
"""

DEDUPE_READINGS = f"SELECT * FROM {select_first_per_key(VALID_FEED, 'record_id')}"

CLEAN_READINGS = f"SELECT * FROM {CLEAN_FEED}"

LOAD_COUNTS = f"""
WITH lines AS {_LOOKBACK_LINES}
SELECT (SELECT count(*) FROM lines) AS rows_read,
    (SELECT count(DISTINCT (device_id, measured_at)) FROM {select_valid_records("lines")}) AS rows_clean
"""

RETENTION_SWEEP = f"""
SELECT {hour_start("delivered_at")} AS delivery_hour, count(*) AS line_count,
    delivery_hour <= {at("2024-01-24 20:00")} AS expired, if(expired, 0, line_count) AS lines_left
FROM bronze_lines GROUP BY 1
"""

STORAGE_EXPIRY_REPORT = f"""
WITH rules(prefix, area, days) AS (
    VALUES ('landing/instantaneous/', 'bronze', 7), ('landing/errors/', 'errors', 7),
        ('landing/tmp/', 'tmp', 1), ('results/query-results/', 'results', 3)
), judged AS (
    SELECT coalesce(area, 'kept') AS area, size_bytes,
        created_at + to_hours(24 * days) <= {at("2024-02-01 00:00")} AS expired
    FROM storage_objects LEFT JOIN rules ON starts_with(object_path, prefix)
)
SELECT area, count(*) AS object_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    count(*) FILTER (expired) AS expired_count,
    CAST(coalesce(sum(size_bytes) FILTER (expired), 0) AS BIGINT) AS expired_bytes
FROM judged GROUP BY area
"""
