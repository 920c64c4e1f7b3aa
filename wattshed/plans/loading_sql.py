"""DuckDB reference queries for the loading plans with their default arguments.

When a plan may keep any one of several versions of a reading, ``*_CHOICES`` returns all valid candidates.
"""

from pyspark.sql.types import DoubleType, LongType

from wattshed.plans.common_sql import (
    CLEAN_FEED,
    RAW_COLUMNS,
    as_silver,
    at,
    select_daily_summary,
    date_of,
    select_first_per_key,
    select_fleet_summary,
    merge_with_silver,
    select_new_rows,
    select_parsed_lines,
    select_valid_records,
    select_valid_lines,
)
from wattshed.schemas import RAW_READING_SCHEMA, with_field_types

_CLEAN_BRONZE = as_silver(select_valid_lines(), "line_id", "2024-01-31 21:00")
_LOOKBACK_LINES = select_valid_lines("2024-01-30 06:00", "2024-01-30 14:00")
_EVOLVED_LINES = select_valid_lines(
    schema=with_field_types(
        RAW_READING_SCHEMA, timezone=LongType(), thd_voltage=DoubleType()
    )
)

BRONZE_TO_FLEET_ROLLUP = f"SELECT * FROM {select_fleet_summary(_CLEAN_BRONZE)}"

FEED_TO_DAILY_SUMMARY = (
    f"SELECT * FROM {select_daily_summary(merge_with_silver(CLEAN_FEED))}"
)

INCREMENTAL_LOAD_CHOICES = f"""
WITH offered AS (
    SELECT {RAW_COLUMNS}, {date_of("measured_at")} AS measured_date, {at("2024-01-30 12:30")} AS _ingested_at
    FROM {_LOOKBACK_LINES}
)
SELECT * FROM {merge_with_silver("offered")}
"""

SCHEDULED_LOADS = f"""
WITH runs AS (
    SELECT {at("2024-01-30 12:00")} + to_hours(3 * run) AS run_at FROM range(5) AS t(run)
), seen AS (
    SELECT run_at, device_id, measured_at
    FROM runs JOIN {select_parsed_lines()} ON delivered_at >= run_at - INTERVAL 6 HOUR AND delivered_at < run_at
), keys AS (
    SELECT DISTINCT * FROM {select_valid_records("seen")}
), inserted AS (
    SELECT min(run_at) AS run_at FROM {select_new_rows("keys")} GROUP BY device_id, measured_at
)
SELECT run_at,
    (SELECT count(*) FROM seen WHERE run_at = runs.run_at) AS rows_read,
    (SELECT count(*) FROM keys WHERE run_at = runs.run_at) AS rows_clean,
    (SELECT count(*) FROM inserted WHERE run_at = runs.run_at) AS rows_inserted,
    (SELECT count(*) FROM inserted WHERE run_at <= runs.run_at) + (SELECT count(*) FROM silver_readings) AS silver_rows
FROM runs
"""

LATE_ARRIVAL_LOAD = f"""
WITH inserted AS (
    SELECT measured_at,
        if(min(delivered_at) < {at("2024-01-31 03:00")}, {at("2024-01-31 03:00")}, {at("2024-01-31 06:00")}) AS run_at
    FROM {select_new_rows(select_valid_lines("2024-01-30 21:00", "2024-01-31 06:00"))} GROUP BY device_id, measured_at
)
SELECT run_at, {date_of("measured_at")} AS measured_date,
    count(*) AS rows_inserted, min(measured_at) AS oldest_measured_at
FROM inserted GROUP BY ALL
"""

BRONZE_BACKFILL = f"SELECT * FROM {select_new_rows(_CLEAN_BRONZE)}"

MERGE_INSERT_NEW = f"SELECT * FROM {merge_with_silver(CLEAN_FEED)}"

FIRST_DEPLOYMENT = f"""
SELECT stage, loaded * (SELECT count(DISTINCT (device_id, measured_at)) FROM {_LOOKBACK_LINES}) AS silver_rows,
    CAST(views AS BIGINT) AS gold_views
FROM (VALUES ('empty', 0, 3), ('loaded', 1, 3), ('redeployed', 1, 3), ('destroyed', NULL, 0)) t(stage, loaded, views)
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT new.*,
    CASE WHEN old.device_id IS NULL THEN 'inserted'
        WHEN new.measurement_count > old.measurement_count THEN 'updated' ELSE 'unchanged' END AS refresh_action
FROM {select_daily_summary(merge_with_silver(CLEAN_FEED))} AS new LEFT JOIN {select_daily_summary()} AS old USING (device_id, measured_date)
"""

LOAD_HISTORY = """
SELECT _ingested_at AS committed_at, epoch_us(_ingested_at) AS snapshot_id, 'append' AS operation,
    count(*) AS added_records, CAST(sum(count(*)) OVER (ORDER BY _ingested_at) AS BIGINT) AS total_records,
    count(DISTINCT measured_date) AS changed_dates
FROM silver_readings GROUP BY _ingested_at ORDER BY committed_at DESC LIMIT 10
"""

SILVER_TABLE_WRITE = "SELECT * FROM silver_readings"

SILVER_PRUNED_SCAN = """
SELECT * FROM silver_readings
WHERE measured_date BETWEEN '2024-01-24' AND '2024-01-26'
    AND device_id IN (SELECT id FROM device_registry WHERE is_critical)
"""

SCHEMA_EVOLUTION = f"""
SELECT device_id, measured_at, timezone, thd_voltage, threephase_active_power
FROM {merge_with_silver(select_first_per_key(_EVOLVED_LINES, "line_id"))}
"""

SILVER_REPARTITION = """
SELECT CAST(date_trunc('month', measured_date) AS DATE) AS measured_month, device_id, count(*) AS row_count,
    min(measured_at) AS first_at, max(measured_at) AS last_at, sum(threephase_active_power) AS power_sum_w
FROM silver_readings GROUP BY ALL
"""

# Excludes snapshot_id, whose values are arbitrary unique numbers.
AUDITED_LOADS_FIGURES = f"""
WITH loads(committed_at, since, before) AS (VALUES
    ({at("2024-01-30 12:00")}, {at("2024-01-30 06:00")}, {at("2024-01-30 12:00")}),
    ({at("2024-01-30 13:00")}, NULL, {at("2024-01-30 13:00")}),
    ({at("2024-01-30 21:00")}, NULL, {at("2024-01-30 21:00")}),
    ({at("2024-01-31 21:00")}, NULL, NULL)
), first_read AS (
    SELECT line_id, device_id, measured_at, min(committed_at) AS read_at
    FROM {select_parsed_lines()} JOIN loads ON coalesce(delivered_at >= since, true) AND coalesce(delivered_at < before, true)
    GROUP BY ALL
), added AS (
    SELECT measured_at, min(read_at) AS added_at FROM {select_new_rows(select_valid_records("first_read"))} GROUP BY device_id, measured_at
), refused AS (
    SELECT read_at FROM first_read ANTI JOIN {select_valid_records("first_read")} AS accepted USING (line_id)
)
SELECT committed_at, 'append' AS operation,
    (SELECT count(*) FROM added WHERE added_at = committed_at) AS added_records,
    (SELECT count(*) FROM added WHERE added_at <= committed_at)
        + (SELECT count(*) FROM silver_readings) AS total_records,
    (SELECT count(DISTINCT {date_of("measured_at")}) FROM added WHERE added_at = committed_at) AS changed_dates,
    (SELECT count(*) FROM refused WHERE read_at <= committed_at) AS error_lines
FROM loads
"""

# Excludes file counts, which depend on the number of tasks.
SILVER_COMPACTION_CONTENTS = """
SELECT measured_date, count(*) AS row_count, count(DISTINCT device_id) AS device_count,
    count(DISTINCT _ingested_at) AS load_count, sum(threephase_active_power) AS power_sum_w,
    measured_date < '2024-01-30' AS is_past
FROM silver_readings GROUP BY ALL
"""
