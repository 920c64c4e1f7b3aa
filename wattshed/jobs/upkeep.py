"""Partition layout migration and retention reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.time import DAY, HOUR, as_utc, instant
from wattshed.sources.bronze import BRONZE_RETENTION, BronzeLayer
from wattshed.sources.event_table import EventTable, PartitionLayout
from wattshed.sources.revised_table import VersionedTable


class LifecycleRule(NamedTuple):
    """Objects whose path starts with ``prefix`` belong to ``area`` and are kept for ``retention``."""

    area: str
    prefix: str
    retention: timedelta


# Retention period per storage area. Everything else, including Silver, is kept indefinitely.
LIFECYCLE_RULES = (
    LifecycleRule("bronze", "landing/instantaneous/", BRONZE_RETENTION),
    LifecycleRule("errors", "landing/errors/", 7 * DAY),
    LifecycleRule("tmp", "landing/tmp/", 1 * DAY),
    LifecycleRule("results", "results/query-results/", 3 * DAY),
)
RETENTION = {rule.area: rule.retention for rule in LIFECYCLE_RULES}


def copy_to_layout(
    source: EventTable, target_name: str, location: str, layout: PartitionLayout
) -> EventTable:
    """Copy a table to a new location with a different partition layout, which also compacts its small files.

    The source is not modified. Rerunning an interrupted copy resumes it.
    """
    target = EventTable(
        source.spark, target_name, location, replace(source.definition, layout=layout)
    )
    if target.definition.layout != layout:
        raise ValueError(
            f"{location} already holds a table with the layout {target.definition.layout}"
        )
    source_df = source.read()
    keys = list(source.definition.keys)
    copied_keys_df = target.read().select(*keys)
    target.append(
        source_df
        if copied_keys_df.isEmpty()
        else source_df.join(copied_keys_df, keys, "left_anti")
    )
    source_count = source_df.count()
    target_count = target.read().count()
    if target_count != source_count:
        raise RuntimeError(
            f"{target_name} has {target_count} rows after the copy, but {source.name} has {source_count}"
        )
    return target


def count_lines_per_hour(bronze: BronzeLayer) -> DataFrame:
    """Return the ``line_count`` of each stored ``delivery_hour``, including blank lines."""
    return bronze.lines().groupBy("delivery_hour").agg(F.count("*").alias("line_count"))


def retention_report(
    bronze: BronzeLayer, now: datetime, retention: timedelta = BRONZE_RETENTION
) -> DataFrame:
    """Return line counts per Bronze hour, flagging hours that ended at least ``retention`` ago as ``expired``."""
    is_expired = F.col("delivery_hour") <= instant(as_utc(now) - retention - HOUR)
    return count_lines_per_hour(bronze).withColumn("expired", is_expired)


def apply_lifecycle(
    objects_df: DataFrame,
    now: datetime,
    rules: Sequence[LifecycleRule] = LIFECYCLE_RULES,
) -> DataFrame:
    """Add ``area`` and ``expired`` columns to an object listing, using the first matching rule."""
    area, is_expired = F.lit("kept"), F.lit(False)
    for rule in reversed(rules):
        matches = F.col("object_path").startswith(rule.prefix)
        area = F.when(matches, rule.area).otherwise(area)
        is_expired = F.when(
            matches, F.col("created_at") <= instant(as_utc(now) - rule.retention)
        ).otherwise(is_expired)
    return objects_df.withColumns({"area": area, "expired": is_expired})


def expiry_report(
    objects_df: DataFrame,
    now: datetime,
    manifest: VersionedTable,
    rules: Sequence[LifecycleRule] = LIFECYCLE_RULES,
) -> DataFrame:
    """Write the expired paths to ``manifest`` and return total and expired object counts and bytes per area."""
    classified_df = apply_lifecycle(objects_df, now, rules)
    manifest.replace(
        classified_df.filter("expired").select("object_path", "area", "size_bytes")
    )
    return classified_df.groupBy("area").agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if("expired").alias("expired_count"),
        F.sum(F.when(F.col("expired"), F.col("size_bytes")).otherwise(0)).alias(
            "expired_bytes"
        ),
    )
