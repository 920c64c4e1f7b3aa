"""DuckDB reference queries for the reporting plans with their default arguments."""

from wattshed.plans.common_sql import (
    select_daily_summary,
    date_of,
    select_fleet_summary,
    select_hourly_summary,
)

_POWER_INTERVALS = """(
    SELECT device_id, epoch_us(measured_at) AS since, threephase_active_power AS watts,
        lead(epoch_us(measured_at)) OVER in_order AS following, lead(watts) OVER in_order AS following_watts
    FROM silver_readings WHERE threephase_active_power IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY measured_at)
)"""

HOURLY_ENERGY = f"FROM {select_hourly_summary()}"

DAILY_DEVICE_SUMMARY = f"FROM {select_daily_summary()}"

FLEET_DAILY_ROLLUP = f"FROM {select_fleet_summary()}"

GOLD_VIEWS_SQL = f"""
SELECT view_name, measured_date, count(*) AS row_count, sum(kwh) AS energy_kwh
FROM (
    SELECT 'v_hourly_energy' AS view_name, measured_date, kwh FROM {select_hourly_summary()}
    UNION ALL SELECT 'v_daily_device_summary', measured_date, total_kwh FROM {select_daily_summary()}
    UNION ALL SELECT 'v_fleet_daily_rollup', measured_date, fleet_total_kwh FROM {select_fleet_summary()}
) GROUP BY ALL
"""

RESULT_EXPORT = HOURLY_ENERGY

SILVER_ROW_COUNT = "FROM silver_readings SELECT count() AS silver_rows"

DEVICE_LAST_SEEN = """
SELECT DISTINCT ON (device_id) device_id, measured_at AS last_seen FROM silver_readings ORDER BY 1, 2 DESC
"""

HOURLY_PREVIEW = f"FROM {select_hourly_summary()} ORDER BY ALL LIMIT 20"

HOURLY_TODAY = f"FROM {select_hourly_summary()} WHERE measured_date = '2024-01-30' ORDER BY ALL LIMIT 100"

CONSUMPTION_RANKING = f"""
SELECT device_id, sum(kwh) AS kwh_total FROM {select_hourly_summary()} WHERE measured_date = '2024-01-29' GROUP BY ALL ORDER BY 2 DESC
"""

DAILY_RECENT = f"FROM {select_daily_summary()} ORDER BY 2 DESC, 1 LIMIT 50"

TOP_DEVICE_DAYS = (
    f"FROM {select_daily_summary()} ORDER BY total_kwh DESC, 1, 2 LIMIT 10"
)

VOLTAGE_OUT_OF_BAND = f"""
FROM {select_daily_summary()} SELECT device_id, measured_date, min_voltage, max_voltage
WHERE NOT (min_voltage >= 209 AND max_voltage <= 231) ORDER BY 2 DESC, 1
"""

FLEET_HISTORY = f"FROM {select_fleet_summary()} ORDER BY 1 DESC"

FLEET_TREND = f"""
FROM {select_fleet_summary()} SELECT * EXCLUDE (device_count, fleet_avg_power_w) WHERE measured_date >= '2024-01-23' ORDER BY 1
"""

DEVICE_MEAN_POWER = """
SELECT device_id, count(*) AS record_count, avg(threephase_active_power) AS mean_power_w
FROM silver_readings GROUP BY ALL
"""

POWER_DESCRIBE = """
SELECT count(watts) AS value_count, avg(watts) AS mean_w, stddev_samp(watts) AS stddev_w, min(watts) AS min_w,
    quantile_cont(watts, 0.25) AS p25_w, quantile_cont(watts, 0.5) AS p50_w, quantile_cont(watts, 0.75) AS p75_w,
    max(watts) AS max_w
FROM (SELECT threephase_active_power AS watts FROM silver_readings)
"""

TIME_WEIGHTED_ENERGY = f"""
WITH spans AS (
    SELECT *, if(following - since <= 7200000000, following, since + 60000000) AS until FROM {_POWER_INTERVALS}
), pieces AS (
    SELECT *, unnest(generate_series(since // 86400000000 - 1, until // 86400000000)) AS day_number FROM spans
), held AS (
    SELECT *, least(until, (day_number + 1) * 86400000000) - greatest(since, day_number * 86400000000) AS micros
    FROM pieces
)
SELECT device_id, DATE '1970-01-01' + CAST(day_number AS INTEGER) AS energy_date,
    sum(micros) / 1e6 AS covered_seconds, sum(watts * micros) / 3.6e12 AS energy_kwh
FROM held WHERE micros > 0 GROUP BY ALL
"""

RESAMPLED_POWER = f"""
WITH candidates AS (
    SELECT *, (since // 900000000 + unnest(range(10))) * 900000000 AS grid FROM {_POWER_INTERVALS}
)
SELECT device_id, timezone('UTC', make_timestamp(grid)) AS grid_at,
    if(grid = since, watts, watts + (following_watts - watts) * (grid - since) / (following - since)) AS power_w,
    grid > since AS is_interpolated
FROM candidates WHERE grid = since OR (grid > since AND grid < following AND following - since <= 7200000000)
"""

FLEET_COINCIDENT_PEAK = f"""
WITH hours AS {select_hourly_summary()}, peaks AS (
    SELECT measured_date, CAST(hour_of_day AS INTEGER) AS peak_hour,
        sum(avg_active_power_w) AS peak_demand_w, count(*) AS devices_at_peak
    FROM hours GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY measured_date ORDER BY peak_demand_w DESC, peak_hour) = 1
), own_peaks AS (
    SELECT measured_date, sum(peak) AS sum_of_device_peaks_w
    FROM (SELECT measured_date, device_id, max(avg_active_power_w) AS peak FROM hours GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM peaks JOIN own_peaks USING (measured_date)
"""

COMPANY_LOCAL_DAY_ENERGY = f"""
SELECT company_id, {date_of("measured_at + to_hours(if(d.timezone BETWEEN -12 AND 14, d.timezone, -3))")} AS local_date,
    count(DISTINCT device_id) AS device_count, sum(threephase_active_power) / 60000 AS total_kwh,
    max(threephase_active_power) AS peak_power_w
FROM silver_readings LEFT JOIN device_registry d ON id = device_id
WHERE voltage_a + threephase_active_power IS NOT NULL GROUP BY ALL
"""

DEVICE_DRILLDOWN_SQL = f"""
WITH hours AS (
    SELECT device_id, measured_date, sum(kwh) AS hourly_kwh FROM {select_hourly_summary()} GROUP BY ALL
), top AS (
    SELECT device_id FROM hours WHERE measured_date = '2024-01-29' ORDER BY hourly_kwh DESC, device_id LIMIT 1
), readings AS (
    SELECT device_id, measured_date, count(*) AS reading_count, max(measured_at) AS last_seen
    FROM silver_readings SEMI JOIN top USING (device_id) GROUP BY ALL
)
SELECT readings.*, hourly_kwh, total_kwh, min_voltage, max_voltage
FROM readings LEFT JOIN hours USING (device_id, measured_date) LEFT JOIN {select_daily_summary()} USING (device_id, measured_date)
"""

MONTHLY_DEMAND_STATEMENT = """
WITH readings AS (
    SELECT device_id, CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS measured_month,
        timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', measured_at))) AS quarter,
        threephase_active_power AS watts, threephase_apparent_power AS apparent
    FROM silver_readings WHERE isfinite(threephase_active_power)
), quarters AS (
    SELECT device_id, measured_month, quarter, avg(watts) AS demand,
        max(avg(watts)) OVER (PARTITION BY device_id, measured_month) AS peak
    FROM readings GROUP BY 1, 2, 3
), months AS (
    SELECT device_id, measured_month, count(*) AS quarter_count, max(demand) AS max_demand_w,
        min(quarter) FILTER (peak - demand <= 1e-6) AS max_demand_at, avg(demand) AS mean_demand_w,
        CASE WHEN max_demand_w > 1e-6 THEN mean_demand_w / max_demand_w END AS load_factor
    FROM quarters GROUP BY 1, 2
), factors AS (
    SELECT device_id, measured_month, sum(abs(watts)) / sum(apparent) AS power_factor
    FROM readings WHERE isfinite(apparent) AND apparent > 0 GROUP BY ALL
)
SELECT * FROM months LEFT JOIN factors USING (device_id, measured_month)
"""
