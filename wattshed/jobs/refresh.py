"""Incremental refresh of the materialised summaries and the device registry."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.time import is_in_dates
from wattshed.operators import devices, gold
from wattshed.sources.event_table import EventTable
from wattshed.sources.revised_table import VersionedTable

_DEVICE_DAY_KEYS = list(gold.DAILY.keys)


def daily_summary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that stores the daily device summary."""
    return VersionedTable(spark, path, _DEVICE_DAY_KEYS, partition_by=["measured_date"])


def refresh_daily_summary(
    summary: VersionedTable, silver: EventTable, dates: Collection[date] = ()
) -> None:
    """Refresh the summary for ``dates``, the event dates of a load. The first call aggregates all of Silver.

    Silver is append-only, so a device-day has changed if and only if its count has. Only changed rows are
    upserted. They are recomputed from Silver rather than incremented, which makes the refresh idempotent.
    """
    if not summary.exists():
        summary.replace(gold.daily_device_summary(silver.read()))
    elif dates:
        existing_df = summary.read().filter(is_in_dates("measured_date", dates))
        recomputed_df = gold.daily_device_summary(silver.read(dates))
        summary.upsert(
            recomputed_df.join(
                existing_df, [*_DEVICE_DAY_KEYS, "measurement_count"], "left_anti"
            )
        )


def with_refresh_action(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Label each daily summary row 'inserted', 'updated' or 'unchanged' relative to a previous snapshot."""
    counts_df = previous_df.select(
        *_DEVICE_DAY_KEYS, F.col("measurement_count").alias("count_before")
    )
    action = (
        F.when(F.col("count_before").isNull(), "inserted")
        .when(F.col("measurement_count") > F.col("count_before"), "updated")
        .otherwise("unchanged")
    )
    return current_df.join(counts_df, _DEVICE_DAY_KEYS, "left").select(
        *current_df.columns, action.alias("refresh_action")
    )


def registry_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that stores the device registry."""
    return VersionedTable(spark, path, ["id"])


def apply_registry_exports(registry: VersionedTable, exports_df: DataFrame) -> None:
    """Upsert new devices and newer device versions from the exports. Devices are never deleted."""
    existing_df = registry.read() if registry.exists() else exports_df.limit(0)
    registry.upsert(devices.get_registry_updates(exports_df, existing_df))
