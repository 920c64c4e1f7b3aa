"""Reconciliation of the device registry against the metadata that meters report."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED_FIELDS = ("mac_address", "serial", "firmware_app_ver")


def _normalise_text(column: str) -> Column:
    return F.nullif(
        F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )


def _get_last_seen_by_values(df: DataFrame, time_column: str) -> DataFrame:
    """Return the latest timestamp per device and combination of values, typically one or two rows per device."""
    fields = [name for name in COMPARED_FIELDS if name in df.columns]
    valid_records = df.filter(
        F.col("device_id").isNotNull() & F.col(time_column).isNotNull()
    )
    return valid_records.groupBy("device_id", *fields).agg(
        F.max(time_column).alias("seen_at")
    )


def find_registry_discrepancies(
    registry: DataFrame, silver: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Return one row per observed device and ``finding``, with the device's ``last_seen_at``.

    A finding is 'unregistered', 'after_decommissioning', or the name of a field whose latest reported value
    (the greatest on a tie) differs from the registry. Comparisons ignore ASCII case and leading or
    trailing spaces. Heartbeats that report an unsynchronised clock are excluded.
    """
    synced = heartbeats.filter(~F.col("ntp_synced").eqNullSafe(False))
    observations = _get_last_seen_by_values(silver, "measured_at").unionByName(
        _get_last_seen_by_values(synced, "measure_datetime"), allowMissingColumns=True
    )

    def get_latest(name: str) -> Column:
        value = _normalise_text(name)
        return F.max(
            F.when(value.isNotNull(), F.struct("seen_at", value.alias("value")))
        )["value"]

    def build_finding(
        name: str,
        condition: Column,
        registered: Column | None = None,
        reported: Column | None = None,
    ) -> Column:
        fields = {
            "finding": name,
            "registered_value": registered,
            "reported_value": reported,
        }
        return F.when(
            condition,
            F.struct(
                *(
                    F.lit(value).cast("string").alias(key)
                    for key, value in fields.items()
                )
            ),
        )

    def compare_field(name: str) -> Column:
        registered = _normalise_text(name)
        reported = F.col(f"reported_{name}")
        is_mismatch = (
            F.col("id").isNotNull()
            & reported.isNotNull()
            & ~reported.eqNullSafe(registered)
        )
        return build_finding(name, is_mismatch, registered, reported)

    devices = observations.groupBy("device_id").agg(
        F.max("seen_at").alias("last_seen_at"),
        *(get_latest(name).alias(f"reported_{name}") for name in COMPARED_FIELDS),
    )
    findings = F.array(
        build_finding("unregistered", F.col("id").isNull()),
        build_finding(
            "after_decommissioning",
            F.col("last_seen_at") > F.col("descommissioning_date"),
        ),
        *map(compare_field, COMPARED_FIELDS),
    )
    return devices.join(registry, F.col("device_id") == F.col("id"), "left").select(
        "device_id", F.inline(F.array_compact(findings)), "last_seen_at"
    )
