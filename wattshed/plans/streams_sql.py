"""DuckDB reference queries for the final results of the streaming plans.

Where a plan may keep any one of several versions of a reading, ``*_CHOICES`` returns all acceptable rows.
"""

from wattshed.plans.common_sql import (
    CLEAN_FEED,
    PARTITION_PATH,
    VALID_FEED,
    date_of,
    select_hourly_summary,
    merge_with_silver,
    select_valid_lines,
    select_classified_voltages,
)

STREAM_LAND = f"""
SELECT {PARTITION_PATH} AS folder, count(*) AS line_count, count(DISTINCT device_id) AS device_count,
    sum(threephase_active_power) AS power_sum_w
FROM meter_feed GROUP BY ALL
"""

STREAM_SILVER_LOAD_CHOICES = f"""
SELECT device_id, measured_at, {date_of("measured_at")} AS measured_date, line_id IS NOT NULL AS is_new,
    threephase_active_power
FROM {merge_with_silver(select_valid_lines())}
"""

STREAM_MEAN_POWER = "SELECT count(*) AS record_count, avg(threephase_active_power) AS mean_power_w FROM meter_feed"

STREAM_HOURLY_ENERGY = f"FROM {select_hourly_summary(CLEAN_FEED)}"

STREAM_DEVICE_STATE = f"""
SELECT device_id, measured_at AS last_seen, record_id, voltage_a, threephase_active_power, temperature
FROM {VALID_FEED} QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY measured_at DESC, record_id) = 1
"""

STREAM_REPORTING_SESSIONS = f"""
WITH flagged AS (
    SELECT *, measured_at <= lag(measured_at) OVER (PARTITION BY device_id ORDER BY measured_at) + INTERVAL 10 MINUTE
        AS continues
    FROM (SELECT DISTINCT device_id, measured_at FROM {VALID_FEED})
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY measured_at) AS spell FROM flagged
)
SELECT device_id, min(measured_at) AS session_start, max(measured_at) AS session_end, count(*) AS reading_count
FROM numbered GROUP BY device_id, spell
"""

STREAM_VOLTAGE_ALERTS_CHOICES = f"""
SELECT device_id, measured_at, kind, if(kind = 'sag', low, high) AS limit_voltage, voltage_a
FROM {select_classified_voltages(VALID_FEED)} WHERE kind IS NOT NULL
"""
