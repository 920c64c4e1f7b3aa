"""Plans for the device registry, device configs and heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs import load, refresh
from wattshed.lake import ScratchLake
from wattshed.operators import devices, heartbeats, reconciliation, serialization
from wattshed.schemas import HEARTBEAT_KEY, READING_KEY
from wattshed.sources import registry_csv
from wattshed.sources.tables import read_table
from wattshed.workspace import Workspace


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_registry")


def _read_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_records")


def device_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as standard CSV and read it back."""
    path = Workspace(spark).path("devices")
    registry_csv.write_registry(_read_registry(spark, data_dir), path)
    return devices.pack_free_text_columns(registry_csv.read_registry(spark, path))


def device_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry CSV exports into typed rows, dropping invalid records."""
    return devices.pack_free_text_columns(
        registry_csv.parse_records(
            read_table(spark, data_dir, "registry_csv").select("record_id", "csv_text")
        )
    )


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a stored copy of the registry, keeping the latest version of each device."""
    target_table = refresh.registry_table(spark, Workspace(spark).path("registry"))
    target_table.replace(_read_registry(spark, data_dir))
    refresh.apply_registry_exports(
        target_table,
        registry_csv.parse_records(read_table(spark, data_dir, "registry_csv")),
    )
    return devices.pack_free_text_columns(target_table.read())


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting meters that are unregistered, decommissioned, or registered with different hardware or firmware."""
    silver = read_table(spark, data_dir, "silver_readings")
    return reconciliation.find_registry_discrepancies(
        _read_registry(spark, data_dir), silver, _read_heartbeats(spark, data_dir)
    )


def registry_from_config(
    spark: SparkSession, data_dir: str, company_id: int = 1
) -> DataFrame:
    """Build a registry row with default values for each configured device."""
    configs = read_table(spark, data_dir, "device_configs")
    return devices.pack_free_text_columns(
        devices.registry_from_config(configs, company_id)
    )


def config_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a config with default ratings for each registered device."""
    return devices.config_from_registry(_read_registry(spark, data_dir))


def device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the standard title, code, serial and MAC label for each device."""
    return devices.build_standard_labels(_read_registry(spark, data_dir))


def meter_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device's root meter and depth, flagging parent chains that contain a cycle."""
    return devices.build_meter_hierarchy(_read_registry(spark, data_dir))


def submeter_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's own energy and the total for all its descendant submeters."""
    return devices.roll_up_submeter_energy(
        _read_registry(spark, data_dir), read_table(spark, data_dir, "silver_readings")
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry entries that refer to the same physical device."""
    return devices.find_identity_groups(_read_registry(spark, data_dir))


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize all readings, heartbeats and registry rows to JSON."""
    readings = read_table(spark, data_dir, "silver_readings")
    return serialization.records_to_json(
        readings, _read_heartbeats(spark, data_dir), _read_registry(spark, data_dir)
    )


def sync_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the heartbeats into a dedicated table twice to exercise idempotency, then read it back."""
    table = ScratchLake(spark).table("heartbeats", load.HEARTBEAT_TABLE_DEFINITION)
    records = _read_heartbeats(spark, data_dir)
    for _ in range(2):
        load.load_heartbeats(records, table)
    return table.read().select(
        *HEARTBEAT_KEY, "sync_date", "wifi_signal", "firmware_app_ver", "created_at"
    )


def device_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device uptime at each heartbeat."""
    uptimes = heartbeats.with_uptime(_read_heartbeats(spark, data_dir))
    return uptimes.select(
        *HEARTBEAT_KEY, "booted_at", "uptime_seconds", "counter_drift"
    )


def sync_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each heartbeat's nested sync parameters in the current payload format."""
    return heartbeats.with_sync_params(_read_heartbeats(spark, data_dir)).select(
        *HEARTBEAT_KEY, "full_sync_params"
    )


def device_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Wi-Fi signal, reboots and firmware versions per device and day."""
    return heartbeats.compute_daily_health(_read_heartbeats(spark, data_dir))


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's firmware version history with first-seen and last-seen timestamps."""
    return heartbeats.build_firmware_history(_read_heartbeats(spark, data_dir))


def reading_heartbeat_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device's last reported Wi-Fi signal to each reading with an as-of join."""
    readings = read_table(spark, data_dir, "silver_readings").select(*READING_KEY)
    return heartbeats.with_last_signal(readings, _read_heartbeats(spark, data_dir))
