"""Record schemas. Field names and order must match what the meters and the registry emit."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOL = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_struct(*field_groups: tuple[DataType, str]) -> StructType:
    """Build a struct of nullable fields from (data type, space-separated field names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in field_groups
            for name in names.split()
        ]
    )


def with_field_types(schema: StructType, **field_types: DataType) -> StructType:
    """Return ``schema`` with the given field types overridden. Fields not in the schema are appended."""
    fields = {field.name: field.dataType for field in schema} | field_types
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


PHASES = ("a", "b", "c")
POWER = "threephase_active_power"
READING_KEY = ("device_id", "measured_at")

# Raw reading as sent by a meter. Units are V, A, W, VAr, VA, Hz, degrees Celsius and degrees.
RAW_READING_SCHEMA = _build_struct(
    (_LONG, "device_id"),
    (_TEXT, "measured_at mac_address"),
    (_DOUBLE, "voltage_a voltage_b voltage_c voltage_ab voltage_bc voltage_ca"),
    (_DOUBLE, "current_a current_b current_c"),
    (_DOUBLE, "active_power_a active_power_b active_power_c threephase_active_power"),
    (
        _DOUBLE,
        "reactive_power_a reactive_power_b reactive_power_c threephase_reactive_power",
    ),
    (
        _DOUBLE,
        "apparent_power_a apparent_power_b apparent_power_c threephase_apparent_power",
    ),
    (_DOUBLE, "frequency_a frequency_b frequency_c"),
    (_DOUBLE, "power_factor_a power_factor_b power_factor_c"),
    (_DOUBLE, "temperature angle_a angle_b angle_c neutral_current"),
    (_INT, "timezone daylight_saving_time"),
)

MEASURE_COLUMNS = tuple(
    field.name for field in RAW_READING_SCHEMA if field.dataType == _DOUBLE
)

_DERIVED_FIELD_TYPES = {"measured_date": _DATE, "_ingested_at": _TIME}

# Reading as stored in Silver.
SILVER_READING_SCHEMA = with_field_types(
    RAW_READING_SCHEMA, measured_at=_TIME, **_DERIVED_FIELD_TYPES
)


def to_raw_schema(silver_schema: StructType) -> StructType:
    """Derive the Bronze parsing schema from a Silver schema, including any added or widened columns."""
    source_schema = StructType(
        [field for field in silver_schema if field.name not in _DERIVED_FIELD_TYPES]
    )
    return with_field_types(source_schema, measured_at=_TEXT)


HEARTBEAT_KEY = ("device_id", "measure_datetime")

# The status record that a meter sends every five minutes.
HEARTBEAT_SCHEMA = _build_struct(
    (_LONG, "device_id"),
    (_TIME, "measure_datetime"),
    (_TEXT, "serial"),
    (_DOUBLE, "wifi_signal"),
    (_TEXT, "wifi_ssid wifi_bssid wifi_ip_address"),
    (_INT, "wifi_noise"),
    (_LONG, "uptime"),
    (_TEXT, "mac_address"),
    (_LONG, "product_id"),
    (_INT, "meter_tc_polarity meter_tc_ratio"),
    (_TEXT, "firmware_metrol_ver firmware_app_ver"),
    (_BOOL, "enable_meter_energy_interruptions enable_meter_instantaneous_values"),
    (_BOOL, "enable_meter_load_packets enable_meter_registers enable_meter_harmonics"),
    (
        _BOOL,
        "enable_meter_unified_load_packets enable_meter_recording_memory_last_register",
    ),
    (_BOOL, "enable_meter_registers_aligned_recording_memory"),
    (_TEXT, "meter_recording_memory_channels"),
    (_INT, "meter_recording_memory_period meter_recording_memory_records"),
    (
        _build_struct((_TEXT, "version"), (_LONG, "device_id"), (_TEXT, "timestamp")),
        "full_sync_params",
    ),
    (_TEXT, "timezone zonename amqp_host"),
    (_LONG, "bringup_at"),
    (_BOOL, "ntp_synced"),
    (_TIME, "created_at"),
)

# Device registry record, in the column order of the CSV exports.
REGISTRY_SCHEMA = _build_struct(
    (_LONG, "id"),
    (_TEXT, "serial title"),
    (_LONG, "product_id company_id"),
    (_TEXT, "mac_address"),
    (_INT, "status is_virtual"),
    (
        _TEXT,
        "server_access_key device_local_access_key gps_x gps_y state_code local_name",
    ),
    (_LONG, "profile_id card_profile_id owner_device_id"),
    (
        _TEXT,
        "connected_equipament installed_phase installation_local group_name phases_ordering",
    ),
    (
        _TEXT,
        "code category software_ver hardware_ver firmware_app_ver firmware_metrol_ver",
    ),
    (_INT, "timezone"),
    (_TEXT, "olson_timezone language_code"),
    (_TIME, "created_at installation_date commissioning_date descommissioning_date"),
    (_TIME, "last_change last_online"),
    (_LONG, "last_sync"),
    (_INT, "relay_state installation_state"),
    (_TEXT, "installation_status"),
    (
        _INT,
        "enable_bbd_home enable_bbd_pro enable_tseries_analytics enable_gd_production",
    ),
    (_INT, "enable_advanced_monitoring send_data"),
    (_DOUBLE, "relacao_tp area_square_meters"),
    (_TEXT, "data_source"),
    (_DOUBLE, "pulse_multiplier"),
    (_TEXT, "data_unit data_type lora_deveui esp32_mac_address sigmais_deveui"),
    (_DOUBLE, "temperature_offset"),
    (_BOOL, "is_vulnerable is_critical"),
    (_TEXT, "brand reference_kwh reference_number_of_days"),
    (_BOOL, "generic_data"),
    (_TEXT, "comment_text extra_fields category_json generic_data_channels"),
    (_TEXT, "end_user_account end_user_password"),
    (_LONG, "contrato_id water_level_config_id temperature_device_id"),
)

# Device identifiers, ratings and tolerances. Tolerances are expressed as fractions.
DEVICE_CONFIG_SCHEMA = _build_struct(
    (_LONG, "device_id"),
    (_TEXT, "mac_address serial"),
    (_LONG, "product_id"),
    (
        _DOUBLE,
        "nominal_voltage nominal_current power_factor voltage_variation current_variation",
    ),
    (_TEXT, "wifi_ssid"),
    (ArrayType(_INT), "wifi_signal_range"),
)

# Input table schemas for the built-in plans.
TABLE_SCHEMAS = {
    "meter_feed": StructType(
        [
            *_build_struct((_LONG, "record_id"), (_TIME, "delivered_at")),
            *RAW_READING_SCHEMA,
        ]
    ),
    "bronze_lines": _build_struct(
        (_LONG, "line_id"), (_TIME, "delivered_at"), (_TEXT, "payload")
    ),
    "silver_readings": SILVER_READING_SCHEMA,
    "producer_runs": _build_struct(
        (_LONG, "run_id device_id"),
        (_TIME, "started_at ended_at"),
        (_INT, "tick_seconds"),
    ),
    "producer_ticks": _build_struct(
        (_LONG, "run_id"), (_INT, "tick"), (_TIME, "measured_at"), (_INT, "sent")
    ),
    "sync_records": HEARTBEAT_SCHEMA,
    "device_configs": DEVICE_CONFIG_SCHEMA,
    "device_registry": REGISTRY_SCHEMA,
    "registry_csv": _build_struct(
        (_LONG, "record_id"), (_TIME, "exported_at"), (_TEXT, "csv_text")
    ),
    "storage_objects": _build_struct(
        (_TEXT, "object_path"), (_LONG, "size_bytes"), (_TIME, "created_at")
    ),
}
