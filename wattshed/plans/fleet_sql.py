"""DuckDB reference queries for the registry and heartbeat plans with their default arguments.

Where a plan may keep any one of several versions of a record, ``*_CHOICES`` lists all valid candidates.
"""

from pyspark.sql.types import StringType

from wattshed.plans.common_sql import select_daily_summary, date_of, parse_time
from wattshed.schemas import REGISTRY_SCHEMA

_FREE_TEXT_COLUMNS = ", ".join(
    [field.name for field in REGISTRY_SCHEMA if field.dataType == StringType()][3:]
)


def _pack_free_text_sql(registry: str) -> str:
    return f"SELECT * EXCLUDE ({_FREE_TEXT_COLUMNS}), [{_FREE_TEXT_COLUMNS}] AS other_text FROM {registry}"


def _try_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "timestamp":
        return parse_time(expr)
    pattern = {
        "boolean": "(?i)true|false",
        "int": r"[+-]?\d+",
        "bigint": r"[+-]?\d+",
    }.get(data_type, "(?s).+")
    return f"TRY_CAST(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS {data_type})"


_TYPED_FIELDS = ", ".join(
    f"{_try_cast_sql(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(REGISTRY_SCHEMA, 1)
)

_EXPORTED_RECORDS = f"""(
    SELECT record_id, {_TYPED_FIELDS}
    FROM (
        SELECT record_id, [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields FROM registry_csv
    ) WHERE len(fields) = 72 AND id IS NOT NULL
)"""

_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in REGISTRY_SCHEMA
    if field.dataType == StringType()
)

_CLOCK_SYNCED_HEARTBEATS = """(
    SELECT device_id, measure_datetime, max(bringup_at) AS boot, max(wifi_signal) AS wifi_signal,
        list(firmware_app_ver) AS firmware
    FROM sync_records WHERE device_id IS NOT NULL AND measure_datetime IS NOT NULL AND coalesce(ntp_synced, true)
    GROUP BY ALL
)"""

DEVICE_CSV_EXPORT = _pack_free_text_sql(
    f"(SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM device_registry)"
)

DEVICE_CSV_SCAN = _pack_free_text_sql(_EXPORTED_RECORDS)

REGISTRY_UPSERT = _pack_free_text_sql(f"""(
    SELECT * EXCLUDE (record_id) FROM (FROM device_registry UNION ALL BY NAME FROM {_EXPORTED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_change DESC NULLS LAST, record_id DESC NULLS FIRST) = 1
)""")

REGISTRY_FROM_CONFIG = _pack_free_text_sql("""(
    (FROM device_registry LIMIT 0) UNION ALL BY NAME
    SELECT device_id AS id, serial, product_id, mac_address, 'Medidor ' || device_id AS title, 1 AS company_id,
        1 AS status, 1 AS installation_state, 1 AS enable_bbd_home, 1 AS enable_advanced_monitoring, 1 AS send_data,
        1 AS relacao_tp, 0 AS is_virtual, 0 AS enable_bbd_pro, 0 AS enable_tseries_analytics,
        0 AS enable_gd_production, 0 AS temperature_offset, false AS is_vulnerable, false AS is_critical,
        false AS generic_data, 'ABC' AS installed_phase, 'ABC' AS phases_ordering, -3 AS timezone,
        'America/Sao_Paulo' AS olson_timezone, 'pt-BR' AS language_code, 'em operacao' AS installation_status,
        'wh' AS data_unit, 'ENERGY' AS data_type, '{}' AS extra_fields, '[]' AS category_json,
        '[]' AS generic_data_channels
    FROM device_configs
)""")

CONFIG_FROM_REGISTRY = """
SELECT id AS device_id, mac_address, serial, product_id, 220e0 AS nominal_voltage, 50e0 AS nominal_current,
    0.92e0 AS power_factor, 0.05e0 AS voltage_variation, 0.3e0 AS current_variation, 'unassigned' AS wifi_ssid,
    [-70, -30] AS wifi_signal_range
FROM device_registry
"""

DEVICE_LABELS = """
SELECT id AS device_id, 'Medidor ' || id AS title, printf('COD%05d', id) AS code, 'TE' || id AS serial,
    CASE WHEN id >= 1000 THEN printf('aa:bb:cc:dd:ee:%02x', id - 1000) END AS mac_address
FROM device_registry
"""

METER_HIERARCHY = """
WITH RECURSIVE rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM device_registry
    WHERE owner_device_id IS NULL OR owner_device_id NOT IN (SELECT id FROM device_registry)
    UNION ALL
    SELECT child.id, root_id, depth + 1 FROM rooted JOIN device_registry child ON child.owner_device_id = rooted.id
)
SELECT id AS device_id, root_id, depth, root_id IS NULL AS in_loop FROM device_registry LEFT JOIN rooted USING (id)
"""

SUBMETER_ENERGY_ROLLUP = f"""
WITH RECURSIVE below AS (
    SELECT owner_device_id AS top, id FROM device_registry
    UNION
    SELECT top, child.id FROM below JOIN device_registry child ON child.owner_device_id = below.id
), own AS (
    SELECT id, coalesce(sum(total_kwh), 0) AS kwh FROM device_registry LEFT JOIN {select_daily_summary()} ON device_id = id GROUP BY id
)
SELECT own.id AS device_id, own.kwh AS own_kwh, count(sub.id) AS submeter_count,
    coalesce(sum(sub.kwh), 0) AS submeter_kwh
FROM own LEFT JOIN (FROM below JOIN own USING (id)) sub ON sub.top = own.id AND sub.id <> own.id GROUP BY ALL
"""

DEVICE_IDENTITY_GROUPS = """
WITH RECURSIVE marks AS (
    SELECT id, kind, translate(trim(mark, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM (SELECT id, unnest([1, 2]) AS kind, unnest([mac_address, serial]) AS mark FROM device_registry)
), reached AS (
    SELECT id, id AS other FROM device_registry
    UNION
    SELECT reached.id, b.id FROM reached JOIN marks a ON a.id = other JOIN marks b USING (kind, mark) WHERE mark <> ''
)
SELECT id AS device_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

SYNC_INGEST_CHOICES = f"""
SELECT device_id, measure_datetime, {date_of("measure_datetime")} AS sync_date,
    wifi_signal, firmware_app_ver, created_at
FROM sync_records WHERE device_id IS NOT NULL AND measure_datetime IS NOT NULL
"""

DEVICE_UPTIME = """
SELECT device_id, measure_datetime,
    to_timestamp(if(bringup_at BETWEEN -62135596800 AND 253402300799, bringup_at, NULL)) AS booted_at,
    if(measure_datetime >= booted_at, (epoch_us(measure_datetime) - epoch_us(booted_at)) // 1000000, NULL)
        AS uptime_seconds,
    uptime - uptime_seconds AS counter_drift
FROM sync_records
"""

SYNC_PAYLOAD = """
SELECT device_id, measure_datetime, {
    'version': '1.0', 'device_id': device_id,
    'timestamp': strftime(timezone('UTC', measure_datetime), '%Y-%m-%dT%H:%M:%S.%f+00:00')
} AS full_sync_params
FROM sync_records
"""

DEVICE_HEALTH_DAILY = f"""
WITH compared AS (
    SELECT *, boot > lag(boot IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY measure_datetime) AS rebooted
    FROM {_CLOCK_SYNCED_HEARTBEATS}
)
SELECT device_id, {date_of("measure_datetime")} AS sync_date, count(*) AS heartbeat_count,
    count(*) FILTER (rebooted) AS reboot_count, min(wifi_signal) AS min_wifi_signal,
    avg(wifi_signal) AS avg_wifi_signal, len(list_distinct(flatten(list(firmware)))) AS firmware_count
FROM compared GROUP BY ALL
"""

FIRMWARE_HISTORY = f"""
WITH numbered AS (
    SELECT device_id, measure_datetime, list_max(firmware) AS firmware_app_ver,
        row_number() OVER (PARTITION BY device_id ORDER BY measure_datetime)
            - row_number() OVER (PARTITION BY device_id, firmware_app_ver ORDER BY measure_datetime) AS stretch
    FROM {_CLOCK_SYNCED_HEARTBEATS} WHERE firmware_app_ver IS NOT NULL
)
SELECT device_id, firmware_app_ver, min(measure_datetime) AS first_seen_at, max(measure_datetime) AS last_seen_at,
    count(*) AS heartbeat_count
FROM numbered GROUP BY device_id, firmware_app_ver, stretch
"""

READING_HEARTBEAT_ASOF = f"""
SELECT r.device_id, measured_at, max(measure_datetime) AS heartbeat_at,
    arg_max_null(wifi_signal, measure_datetime) AS wifi_signal
FROM silver_readings r LEFT JOIN {_CLOCK_SYNCED_HEARTBEATS} h
    ON r.device_id = h.device_id AND measure_datetime BETWEEN measured_at - INTERVAL 1 HOUR AND measured_at
GROUP BY ALL
"""

_NORMALISE_TEXT_TEMPLATE = "nullif(translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
_REGISTERED_VALUE = "CASE field WHEN 'mac_address' THEN mac_address WHEN 'serial' THEN serial ELSE firmware_app_ver END"

REGISTRY_RECONCILIATION = f"""
WITH sightings AS (
    SELECT device_id, measured_at AS seen_at, mac_address FROM silver_readings
    UNION ALL BY NAME
    SELECT device_id, measure_datetime AS seen_at, mac_address, serial, firmware_app_ver FROM sync_records
    WHERE device_id IS NOT NULL AND measure_datetime IS NOT NULL AND ntp_synced IS NOT FALSE
), seen AS (
    SELECT device_id, max(seen_at) AS last_seen_at FROM sightings GROUP BY ALL
), reported AS (
    SELECT device_id, field, {_NORMALISE_TEXT_TEMPLATE.format("spelt")} AS reported_value
    FROM (UNPIVOT sightings ON mac_address, serial, firmware_app_ver INTO NAME field VALUE spelt)
    WHERE reported_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, field ORDER BY seen_at DESC, reported_value DESC) = 1
), findings AS (
    SELECT device_id, field AS finding, {_NORMALISE_TEXT_TEMPLATE.format(_REGISTERED_VALUE)} AS registered_value, reported_value
    FROM reported JOIN device_registry ON id = device_id WHERE registered_value IS DISTINCT FROM reported_value
    UNION ALL
    SELECT device_id, if(id IS NULL, 'unregistered', 'after_decommissioning'), NULL, NULL
    FROM seen LEFT JOIN device_registry ON id = device_id WHERE id IS NULL OR last_seen_at > descommissioning_date
)
SELECT * FROM findings JOIN seen USING (device_id)
"""
