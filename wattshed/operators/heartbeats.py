"""Device health metrics derived from meter heartbeats."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.time import HOUR, iso_text, to_micros, micros_between, utc_date
from wattshed.operators.cleaning import drop_null_keys
from wattshed.operators.dedupe import any_per_key
from wattshed.operators.timeline import (
    as_spans,
    asof_join,
    find_runs,
    with_previous_value,
)
from wattshed.schemas import HEARTBEAT_KEY

SYNC_PARAMS_VERSION = "1.0"

# Epoch second bounds for the years 1 to 9999.
_VALID_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def clean_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Drop null keys and deduplicate by device and timestamp, as for readings, then add ``sync_date``."""
    deduplicated = any_per_key(drop_null_keys(heartbeats, HEARTBEAT_KEY), HEARTBEAT_KEY)
    return deduplicated.withColumn("sync_date", utc_date("measure_datetime"))


def filter_synced_clocks(heartbeats: DataFrame) -> DataFrame:
    """Drop heartbeats that have a null key or explicitly report an unsynchronised clock."""
    return drop_null_keys(heartbeats, HEARTBEAT_KEY).filter("ntp_synced IS NOT FALSE")


def with_uptime(heartbeats: DataFrame) -> DataFrame:
    """Add ``booted_at``, integer ``uptime_seconds`` and ``counter_drift`` (reported minus computed uptime).

    Uptime is null for a heartbeat timestamped before its boot time.
    """
    boot_epoch = F.when(
        F.col("bringup_at").between(*_VALID_EPOCH_SECONDS_RANGE), F.col("bringup_at")
    )
    elapsed = F.unix_seconds("measure_datetime") - boot_epoch
    uptime = F.when(elapsed >= 0, elapsed)
    return heartbeats.withColumns(
        {
            "booted_at": F.timestamp_seconds(boot_epoch),
            "uptime_seconds": uptime,
            "counter_drift": F.try_subtract("uptime", uptime),
        }
    )


def with_sync_params(heartbeats: DataFrame) -> DataFrame:
    """Rebuild ``full_sync_params`` in the current format, overwriting the value the meter sent."""
    params = F.struct(
        F.lit(SYNC_PARAMS_VERSION).alias("version"),
        "device_id",
        iso_text("measure_datetime").alias("timestamp"),
    )
    return heartbeats.withColumn("full_sync_params", params)


def with_last_signal(
    readings: DataFrame, heartbeats: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Add ``heartbeat_at`` and ``wifi_signal`` with an as-of join to heartbeats no older than ``max_age``."""
    signals = filter_synced_clocks(heartbeats).groupBy(
        "device_id", F.col("measure_datetime").alias("heartbeat_at")
    )
    signals = signals.agg(F.max("wifi_signal").alias("wifi_signal"))
    matched = asof_join(readings, signals, ["device_id"], "measured_at", "heartbeat_at")
    is_fresh = micros_between("match.heartbeat_at", "measured_at") <= to_micros(max_age)
    return matched.withColumn("match", F.when(is_fresh, F.col("match"))).select(
        *readings.columns, "match.*"
    )


def build_firmware_history(heartbeats: DataFrame) -> DataFrame:
    """Return each contiguous period in which a device ran one firmware version. A rollback starts a new period.

    Conflicts at the same timestamp resolve to the lexicographically greatest version.
    """
    versions = (
        filter_synced_clocks(heartbeats)
        .filter(F.col("firmware_app_ver").isNotNull())
        .groupBy(*HEARTBEAT_KEY)
    )
    versions = versions.agg(F.max("firmware_app_ver").alias("firmware_app_ver"))
    spans = as_spans(versions, "measure_datetime", count="heartbeat_count")
    runs = find_runs(
        spans, ["device_id"], None, {"heartbeat_count": F.sum}, label="firmware_app_ver"
    )
    return runs.withColumnsRenamed(
        {"started_at": "first_seen_at", "ended_at": "last_seen_at"}
    )


def compute_daily_health(heartbeats: DataFrame) -> DataFrame:
    """Aggregate heartbeat, reboot, Wi-Fi signal and firmware version metrics per device and day.

    A heartbeat counts as a reboot when its boot time is later than the device's previously reported one.
    """
    synced = filter_synced_clocks(heartbeats)
    sync_date = utc_date("measure_datetime").alias("sync_date")
    deduplicated = synced.groupBy(*HEARTBEAT_KEY).agg(
        F.max("bringup_at").alias("bringup_at"),
        F.max("wifi_signal").alias("wifi_signal"),
    )
    with_previous_boot = with_previous_value(
        deduplicated, ["device_id"], "measure_datetime", "bringup_at"
    )
    health = with_previous_boot.groupBy("device_id", sync_date).agg(
        F.count("*").alias("heartbeat_count"),
        F.count_if(F.col("bringup_at") > F.col("previous")).alias("reboot_count"),
        F.min("wifi_signal").alias("min_wifi_signal"),
        F.avg("wifi_signal").alias("avg_wifi_signal"),
    )
    firmware = synced.groupBy("device_id", sync_date).agg(
        F.count_distinct("firmware_app_ver").alias("firmware_count")
    )
    return health.join(firmware, ["device_id", "sync_date"])
