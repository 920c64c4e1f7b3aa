"""DuckDB reference queries for the monitoring plans with their default arguments."""

from wattshed.plans.common_sql import (
    VALID_FEED,
    at,
    date_of,
    select_first_per_key,
    hour_start,
    merge_with_silver,
    parse_time,
    select_parsed_lines,
    select_classified_voltages,
)
from wattshed.schemas import MEASURE_COLUMNS

_NOW = at("2024-01-30 09:00")

RECONCILE_COUNTS = f"""
WITH both_sides AS (
    SELECT {date_of("measured_at")} AS day, sent, 0 AS kept FROM (SELECT DISTINCT * FROM producer_ticks)
    UNION ALL SELECT measured_date, 0, 1 FROM silver_readings
)
SELECT coalesce(CAST(day AS VARCHAR), 'all') AS period, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent_rows,
    CAST(coalesce(sum(kept), 0) AS BIGINT) AS silver_rows, sent_rows - silver_rows AS missing_rows,
    100 * abs(missing_rows) <= sent_rows AS within_tolerance
FROM both_sides GROUP BY ROLLUP (day)
"""

BRONZE_COVERAGE = f"""
WITH lines AS (
    SELECT {hour_start("delivered_at")} AS delivery_hour, device_id, {parse_time("measured_at")} AS measured_at
    FROM {select_parsed_lines()}
), judged AS (
    SELECT delivery_hour, CASE WHEN device_id IS NULL OR measured_at IS NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY delivery_hour, device_id, measured_at) > 1 THEN 'repeated'
        WHEN measured_date IS NULL THEN 'missing' ELSE 'stored' END AS fate
    FROM lines LEFT JOIN silver_readings USING (device_id, measured_at)
)
SELECT delivery_hour, count(*) AS line_count, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'stored') AS stored,
    count(*) FILTER (fate = 'missing') AS missing
FROM judged GROUP BY ALL
"""

DELIVERY_PROGRESS = """
SELECT *, CAST(sum(sent) OVER (PARTITION BY run_id ORDER BY tick) AS BIGINT) AS total_sent
FROM (SELECT DISTINCT * FROM producer_ticks)
"""

DELIVERY_LATENESS = f"""
WITH records AS (
    SELECT DISTINCT record_id, {hour_start("delivered_at")} AS delivery_hour,
        (epoch_us(delivered_at) - epoch_us({parse_time("measured_at")})) / 1e6 AS lag
    FROM meter_feed
)
SELECT delivery_hour, count(*) AS record_count,
    CAST(sum(count(*)) OVER (ORDER BY delivery_hour) AS BIGINT) AS running_total,
    count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 21600) AS late_count,
    median(lag) AS median_lag_s, max(lag) AS max_lag_s
FROM records GROUP BY delivery_hour
"""

APPROX_CHATTY_DEVICES = """
SELECT device_id, count(*) AS estimated_rows, (SELECT count(device_id) FROM meter_feed) AS total_rows
FROM meter_feed WHERE device_id IS NOT NULL GROUP BY device_id HAVING 500 * estimated_rows >= total_rows
"""

EXPECTED_SAMPLE_GRID = f"""
WITH grid AS (
    SELECT DISTINCT device_id,
        unnest(generate_series(started_at, coalesce(ended_at, {_NOW}), to_seconds(tick_seconds))) AS expected_at,
        tick_seconds
    FROM producer_runs WHERE tick_seconds >= 1
)
SELECT grid.*, coalesce(measured_at >= expected_at + to_seconds(tick_seconds), true) AS is_missing
FROM grid ASOF LEFT JOIN silver_readings r ON grid.device_id = r.device_id AND expected_at <= measured_at
"""

REPORTING_GAPS = """
WITH intervals AS (
    SELECT device_id, measured_at AS gap_start,
        lead(measured_at) OVER (PARTITION BY device_id ORDER BY measured_at) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS length
    FROM silver_readings
)
SELECT device_id, gap_start, gap_end, length / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM (SELECT *, quantile_disc(length, 0.5) OVER (PARTITION BY device_id) AS usual FROM intervals)
WHERE length > 3 * usual
"""

SILENT_DEVICES = f"""
WITH active AS (
    SELECT id AS device_id, company_id,
        (SELECT max(measured_at) FROM silver_readings r WHERE r.device_id = id AND measured_at <= {_NOW})
            AS last_reading_at,
        (SELECT max(measure_datetime) FROM sync_records s WHERE s.device_id = id AND measure_datetime <= {_NOW})
            AS last_heartbeat_at
    FROM device_registry WHERE status = 1 AND send_data = 1
)
SELECT *, CASE WHEN last_heartbeat_at > {_NOW} - INTERVAL 24 HOUR THEN 'heartbeat_only'
    WHEN coalesce(last_reading_at, last_heartbeat_at) IS NULL THEN 'never_seen' ELSE 'offline' END AS silence_kind
FROM active WHERE coalesce(last_reading_at <= {_NOW} - INTERVAL 24 HOUR, true)
"""

READING_QUALITY_REPORT = f"""
WITH verdicts AS (
    SELECT measured_date,
        unnest(['frequency', 'power_factor', 'temperature', 'current', 'phase_sum', 'empty']) AS rule_name,
        unnest([
            frequency_a < 59.9 OR frequency_a > 60.1,
            power_factor_a < 0 OR power_factor_a > 1,
            temperature < 30 OR temperature > 50,
            current_a < 0,
            abs(threephase_active_power - (active_power_a + active_power_b + active_power_c)) > 0.025,
            {" AND ".join(f"{measure} IS NULL" for measure in MEASURE_COLUMNS)}
        ]) AS failed
    FROM silver_readings
)
SELECT measured_date, rule_name, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts GROUP BY ALL
"""

STUCK_POWER_RUNS = """
WITH flagged AS (
    SELECT device_id, measured_at, threephase_active_power AS power_w,
        power_w = lag(power_w) OVER in_order AND measured_at <= lag(measured_at) OVER in_order + INTERVAL 2 HOUR
            AS continues
    FROM silver_readings WHERE power_w IS NOT NULL WINDOW in_order AS (PARTITION BY device_id ORDER BY measured_at)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY measured_at) AS run FROM flagged
)
SELECT device_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, power_w, count(*) AS reading_count
FROM numbered WHERE power_w <> 0 GROUP BY device_id, run, power_w HAVING count(*) >= 5
"""

PHASE_UNBALANCE_DAILY = """
WITH magnitudes AS (
    SELECT device_id, measured_date, abs(voltage_a) AS va, abs(voltage_b) AS vb, abs(voltage_c) AS vc,
        abs(current_a) AS ia, abs(current_b) AS ib, abs(current_c) AS ic
    FROM silver_readings WHERE voltage_a IS NOT NULL AND voltage_b IS NOT NULL AND voltage_c IS NOT NULL
), readings AS (
    SELECT device_id, measured_date, (va + vb + vc) / 3 AS v, (ia + ib + ic) / 3 AS i,
        if(v = 0, 0, greatest(abs(va - v), abs(vb - v), abs(vc - v)) / v) AS of_voltage,
        if(i = 0, 0, greatest(abs(ia - i), abs(ib - i), abs(ic - i)) / i) AS of_current
    FROM magnitudes
)
SELECT device_id, measured_date, count(*) AS reading_count, avg(of_voltage) AS avg_voltage_unbalance,
    max(of_voltage) AS max_voltage_unbalance, count(*) FILTER (of_voltage > 0.02) AS over_limit_count,
    avg(of_current) AS avg_current_unbalance
FROM readings GROUP BY ALL
"""

IGNORED_CORRECTIONS = f"""
SELECT DISTINCT offer.record_id, device_id, measured_at, if(kept.record_id IS NULL, 'silver', 'feed') AS kept_in,
    {" + ".join(f"CAST(offer.{m} IS DISTINCT FROM kept.{m} AS INTEGER)" for m in MEASURE_COLUMNS)} AS changed_measures,
    kept.threephase_active_power AS kept_power_w, offer.threephase_active_power AS offered_power_w
FROM {VALID_FEED} offer JOIN {merge_with_silver(select_first_per_key(VALID_FEED, "record_id"))} kept USING (device_id, measured_at)
WHERE changed_measures > 0
"""

VOLTAGE_EXCURSION_EPISODES = f"""
WITH flagged AS (
    SELECT *, kind = lag(kind) OVER in_order AND measured_at <= lag(measured_at) OVER in_order + INTERVAL 2 HOUR
        AS continues
    FROM {select_classified_voltages("silver_readings")} WINDOW in_order AS (PARTITION BY device_id ORDER BY measured_at)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY measured_at) AS episode FROM flagged
)
SELECT device_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, kind, count(*) AS reading_count,
    if(kind = 'sag', min(voltage_a), max(voltage_a)) AS extreme_voltage
FROM numbered WHERE kind IS NOT NULL GROUP BY device_id, episode, kind
"""
