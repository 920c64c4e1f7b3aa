"""DuckDB reference queries for the models that have a closed-form solution."""

from wattshed.plans.common_sql import hour_of

TEMPERATURE_LOAD_MODEL = """
WITH points AS (
    SELECT device_id, abs(threephase_active_power) / 1000 AS x, temperature AS y
    FROM silver_readings WHERE isfinite(threephase_active_power) AND isfinite(temperature)
), fits AS (
    SELECT device_id, count(*) AS sample_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY device_id HAVING count(*) >= 10 AND count(DISTINCT x) > 1
)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse FROM fits JOIN points USING (device_id) GROUP BY ALL
"""

POWER_ANOMALY_SCORES = f"""
WITH centred AS (
    SELECT device_id, measured_at, {hour_of("measured_at")} AS h, threephase_active_power AS watts,
        median(watts) OVER (PARTITION BY device_id, h) AS baseline_w, count(*) OVER (PARTITION BY device_id, h) AS n
    FROM silver_readings WHERE isfinite(threephase_active_power)
)
SELECT device_id, measured_at, baseline_w, spread_w,
    CASE WHEN n >= 5 AND spread_w > 0 THEN 0.6745 * (watts - baseline_w) / spread_w END AS score,
    coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM (SELECT *, median(abs(watts - baseline_w)) OVER (PARTITION BY device_id, h) AS spread_w FROM centred)
"""
