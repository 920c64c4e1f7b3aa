"""Plans for Bronze ingestion, Bronze scans and each step of data validation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs import upkeep
from wattshed.jobs.load import LOOKBACK_HOURS
from wattshed.jobs.retention import Retentions, drop_expired
from wattshed.lake import ScratchLake
from wattshed.operators import cleaning, quality
from wattshed.plans.clock import END_OF_BRONZE, END_OF_FEED, LOAD_TIME
from wattshed.plans.staging import restore_bronze
from wattshed.schemas import RAW_READING_SCHEMA, SILVER_READING_SCHEMA
from wattshed.sources.bronze import BRONZE_RETENTION, HourRange
from wattshed.sources.revised_table import VersionedTable
from wattshed.sources.tables import read_table
from wattshed.workspace import Workspace, materialize


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feed to Bronze without validation and read each line back with its partition path."""
    bronze = ScratchLake(spark).bronze
    bronze.land_records(read_table(spark, data_dir, "meter_feed"))
    return cleaning.parse_lines(bronze.lines()).selectExpr(
        "folder", *RAW_READING_SCHEMA.names
    )


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Bronze lines with the fixed reading schema."""
    return restore_bronze(ScratchLake(spark), data_dir).records()


def bronze_lookback_scan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Read only the delivery-hour partitions in the lookback window of a load at ``now``."""
    return restore_bronze(ScratchLake(spark), data_dir).records(
        HourRange.lookback(now, lookback_hours)
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines by error type and delivery date, then read them back."""
    bronze = ScratchLake(spark).bronze
    bronze.quarantine(read_table(spark, data_dir, "bronze_lines"))
    return bronze.quarantined()


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incoming JSON field names and types to detect drift from the fixed schema."""
    return quality.profile_schema_drift(read_table(spark, data_dir, "bronze_lines"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first validation step: drop feed records with a null device ID or event time."""
    return cleaning.drop_null_keys(read_table(spark, data_dir, "meter_feed"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation through its second step: parse event times and drop records with invalid timestamps."""
    return cleaning.parse_event_time(drop_null_keys(spark, data_dir))


def derive_silver_columns(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_FEED
) -> DataFrame:
    """Add the event date and ingestion timestamp to every valid record, including duplicates."""
    return cleaning.derive_silver_columns(parse_event_time(spark, data_dir), now)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first record per reading key."""
    return cleaning.dedupe_readings(parse_event_time(spark, data_dir), "record_id")


def clean_readings(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_FEED
) -> DataFrame:
    """Validate and deduplicate the feed to produce one Silver row per reading."""
    feed = read_table(spark, data_dir, "meter_feed")
    return cleaning.clean_readings(feed, now, "record_id").selectExpr(
        *SILVER_READING_SCHEMA.names
    )


def load_counts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Dry-run a load, counting the input lines and the readings remaining after validation and deduplication."""
    records = bronze_lookback_scan(spark, data_dir, now, lookback_hours)
    counts = cleaning.compute_validation_counts(cleaning.dedupe_with_counts(records))
    return counts.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows_read", "rows_clean")
        )
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = END_OF_BRONZE,
    retention: timedelta = BRONZE_RETENTION,
    drop: bool = True,
) -> DataFrame:
    """Report retention per Bronze partition, delete expired ones if ``drop`` is set, and count the remaining lines."""
    lake = ScratchLake(spark)
    report = materialize(
        upkeep.retention_report(restore_bronze(lake, data_dir), now, retention)
    )
    if drop:
        drop_expired(lake, lake.workspace, now, Retentions(bronze=retention))
    remaining_counts = upkeep.count_lines_per_hour(lake.bronze).withColumnRenamed(
        "line_count", "lines_left"
    )
    return report.join(remaining_counts, "delivery_hour", "left").withColumn(
        "lines_left", F.coalesce("lines_left", F.lit(0))
    )


def storage_expiry_report(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Apply the lifecycle rules to the storage inventory and report expired objects per storage area."""
    manifest = VersionedTable(spark, Workspace(spark).path("expired-paths"))
    return upkeep.expiry_report(
        read_table(spark, data_dir, "storage_objects"), now, manifest
    )
