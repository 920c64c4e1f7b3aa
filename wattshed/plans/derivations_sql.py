"""DuckDB reference queries for the derivation plans with their default arguments."""

from wattshed.plans.common_sql import hour_of
from wattshed.schemas import MEASURE_COLUMNS, PHASES


def _format_per_phase(template: str) -> str:
    return ", ".join(template.format(x=phase) for phase in PHASES)


def _get_rounding_scale(measure: str) -> int:
    return (
        1000
        if "factor" in measure
        else 10 if "angle" in measure or measure == "temperature" else 100
    )


_READINGS_WITH_RATINGS = f"""(
    SELECT device_id, measured_at, {hour_of("measured_at")} AS h, coalesce(nominal_current, 50) AS rated
    FROM silver_readings LEFT JOIN device_configs USING (device_id)
)"""

LINE_VOLTAGES = """
SELECT device_id, measured_at, sqrt(a * a + b * b + a * b) AS line_ab, sqrt(b * b + c * c + b * c) AS line_bc,
    sqrt(c * c + a * a + c * a) AS line_ca
FROM (SELECT *, voltage_a AS a, voltage_b AS b, voltage_c AS c FROM silver_readings)
"""

POWER_TRIANGLE = f"""
SELECT device_id, measured_at,
    {_format_per_phase("voltage_{x} * if(current_{x} < 0, 0, current_{x}) AS apparent_{x}")},
    {_format_per_phase("apparent_{x} * if(pf_{x} < 0, 0, if(pf_{x} > 1, 1, pf_{x})) AS active_{x}")},
    {_format_per_phase("sqrt(apparent_{x} * apparent_{x} - active_{x} * active_{x}) AS reactive_{x}")}
FROM (SELECT *, {_format_per_phase("power_factor_{x} AS pf_{x}")} FROM silver_readings)
"""

THREE_PHASE_TOTALS = """
SELECT device_id, measured_at, apparent_power_a + apparent_power_b + apparent_power_c AS total_apparent,
    active_power_a + active_power_b + active_power_c AS total_active,
    reactive_power_a + reactive_power_b + reactive_power_c AS total_reactive
FROM silver_readings
"""

CURRENT_IMBALANCE = """
SELECT device_id, measured_at, abs(current_a - current_b) AS imbalance, 0.3 * imbalance AS neutral_estimate
FROM silver_readings
"""

METER_PRECISION = f"""
SELECT record_id, {", ".join(f"floor({m} * {_get_rounding_scale(m)} + 0.5) / {_get_rounding_scale(m)} AS {m}" for m in MEASURE_COLUMNS)} FROM meter_feed
"""

LOAD_PROFILE_FACTOR = f"""
SELECT device_id, measured_at,
    CAST(CASE WHEN h < 6 THEN 0.2 WHEN h < 12 THEN 0.5 + 0.08 * (h - 6) WHEN h < 18 THEN 0.85
        WHEN h < 22 THEN 0.6 - 0.1 * (h - 18) ELSE 0.3 END AS DOUBLE) AS load_factor,
    load_factor * rated AS expected_current
FROM {_READINGS_WITH_RATINGS}
"""

CUSTOM_LOAD_PROFILE = f"""
WITH curves AS (
    SELECT *, unnest(['constant', 'retail', 'ramp']) AS profile,
        unnest([0.85, if(h BETWEEN 9 AND 18, 0.9, if(h BETWEEN 6 AND 21, 0.5, 0.1)), (h - 4) / 16]) AS unclamped
    FROM {_READINGS_WITH_RATINGS}
)
SELECT device_id, measured_at, profile, least(greatest(unclamped, 0), 1) AS load_factor,
    load_factor * rated AS expected_current
FROM curves
"""

ATTACH_DEVICE_CONFIG = """
SELECT r.device_id, measured_at, voltage_a, current_a, threephase_active_power, c.device_id IS NOT NULL AS has_config,
    serial, product_id, c.mac_address AS config_mac_address, nominal_voltage, nominal_current,
    power_factor AS nominal_power_factor
FROM silver_readings r LEFT JOIN device_configs c ON r.device_id = c.device_id
"""
