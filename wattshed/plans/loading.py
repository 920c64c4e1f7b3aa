"""Plans for Silver ingestion and table maintenance."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from wattshed.functions.time import HOUR, instant
from wattshed.jobs import compaction, load, refresh, upkeep
from wattshed.jobs.views import DAILY_VIEW
from wattshed.lake import Lake, ScratchLake
from wattshed.operators import gold
from wattshed.plans.clock import END_OF_BRONZE, END_OF_FEED, LOAD_TIME, TODAY
from wattshed.plans.staging import (
    restore_bronze,
    restore_silver,
    restore_silver_per_load,
    create_restored_lake,
)
from wattshed.schemas import POWER, READING_KEY, SILVER_READING_SCHEMA, with_field_types
from wattshed.sources.bronze import HourRange
from wattshed.sources.event_table import EventTable, PartitionLayout
from wattshed.sources.tables import read_table
from wattshed.workspace import materialize

LOAD_INTERVAL = 3 * HOUR


def _get_inserted_rows(
    load_reports: dict[datetime, load.LoadReport], silver: EventTable, data_dir: str
) -> DataFrame:
    """Return the rows inserted by the given loads, excluding restored rows with the same ingestion timestamp."""
    matches_load_time = F.col("_ingested_at").isin(
        [instant(load_time) for load_time in load_reports]
    )
    candidates_df = silver.read(
        {day for report in load_reports.values() for day in report.event_dates}
    ).filter(matches_load_time)
    restored_df = read_table(silver.spark, data_dir, "silver_readings").filter(
        matches_load_time
    )
    return candidates_df.join(restored_df, list(READING_KEY), "left_anti")


def _replay_schedule(
    lake: Lake, first: datetime, runs: int, interval: timedelta
) -> dict[datetime, load.LoadReport]:
    """Replay scheduled loads in order, limiting each to the delivery hours that had started by its run time."""
    run_times = [first + run_index * interval for run_index in range(runs)]
    return {
        now: lake.load_hours(
            HourRange.up_to(now, load.LOOKBACK_HOURS), now, file_rejects=False
        )
        for now in run_times
    }


def bronze_to_fleet_rollup(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_BRONZE
) -> DataFrame:
    """Build Silver from raw JSON lines, keeping each reading's first delivery, and return the daily fleet rollup."""
    lake = ScratchLake(spark)
    silver = lake.silver()
    load.backfill(restore_bronze(lake, data_dir, receipts=True), silver, now)
    return gold.compute_fleet_daily_rollup(gold.daily_device_summary(silver.read()))


def feed_to_daily_summary(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_FEED
) -> DataFrame:
    """Ingest the feed through Bronze into the existing Silver table and query the daily Gold view."""
    lake = ScratchLake(spark)
    lake.bronze.land_records(
        read_table(spark, data_dir, "meter_feed"), sequence="record_id"
    )
    silver = restore_silver(lake, data_dir)
    load.backfill(lake.bronze, silver, now)
    lake.views.publish(silver.name)
    return lake.views.query(f"SELECT * FROM {DAILY_VIEW}")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LOAD_TIME,
    lookback_hours: int = load.LOOKBACK_HOURS,
) -> DataFrame:
    """Run one incremental load and return the full Silver table."""
    lake, silver = create_restored_lake(spark, data_dir)
    load.run_load(
        spark,
        lake.landing,
        *lake.address(lake.silver_table),
        lookback_hours,
        now,
        lake.audit,
    )
    return silver.read()


def scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 1, 30, 12),
    runs: int = 5,
    interval: timedelta = LOAD_INTERVAL,
) -> DataFrame:
    """Run loads with overlapping lookback windows and return each run's metrics from the audit log."""
    lake, _ = create_restored_lake(spark, data_dir)
    _replay_schedule(lake, first_run, runs, interval)
    return lake.audit.history(
        "rows_read", "rows_clean", "added_records", "total_records"
    ).selectExpr(
        "committed_at AS run_at",
        "rows_read",
        "rows_clean",
        "added_records AS rows_inserted",
        "total_records AS silver_rows",
    )


def late_arrival_load(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 1, 31, 3),
    runs: int = 2,
    interval: timedelta = LOAD_INTERVAL,
) -> DataFrame:
    """Run loads and count inserted rows per run and event date, including late-arriving data of any age."""
    lake, silver = create_restored_lake(spark, data_dir)
    return (
        _get_inserted_rows(
            _replay_schedule(lake, first_run, runs, interval), silver, data_dir
        )
        .groupBy(F.col("_ingested_at").alias("run_at"), "measured_date")
        .agg(
            F.count("*").alias("rows_inserted"),
            F.min("measured_at").alias("oldest_measured_at"),
        )
    )


def audited_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled load, a backfill and two streaming loads, and return each commit with the quarantine count."""
    lake = ScratchLake(spark)
    restore_silver(lake, data_dir)
    pending_df = read_table(spark, data_dir, "bronze_lines")
    schedule = {
        datetime(2024, 1, 30, 12): lambda now: lake.load_hours(
            HourRange.up_to(now, load.LOOKBACK_HOURS), now
        ),
        datetime(2024, 1, 30, 13): lake.backfill,
        datetime(2024, 1, 30, 21): lake.catch_up,
        END_OF_BRONZE: lake.catch_up,
    }
    error_lines = F.lit(None)
    for now, run_job in schedule.items():
        is_due = F.lit(now == max(schedule)) | (F.col("delivered_at") < instant(now))
        lake.bronze.land_lines(pending_df.filter(is_due))
        pending_df = pending_df.filter(~is_due)
        run_job(now)
        quarantined_count = lake.bronze.quarantined().count()
        error_lines = F.when(
            F.col("committed_at") == instant(now), quarantined_count
        ).otherwise(error_lines)
    history_df = lake.audit.history("added_records", "total_records", "changed_dates")
    return history_df.withColumn("error_lines", error_lines.cast("bigint"))


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    now: datetime = END_OF_BRONZE,
    hours: HourRange | None = None,
) -> DataFrame:
    """Backfill the Bronze readings missing from Silver and return the inserted rows."""
    lake, silver = create_restored_lake(spark, data_dir, receipts=True)
    return _get_inserted_rows(
        {now: load.backfill(lake.bronze, silver, now, hours)}, silver, data_dir
    )


def merge_insert_new(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_FEED
) -> DataFrame:
    """Merge the feed into Silver twice to exercise idempotency, and return the table."""
    silver = restore_silver(ScratchLake(spark), data_dir)
    feed_df = read_table(spark, data_dir, "meter_feed")
    for _ in range(2):
        load.merge_records(feed_df, silver, now, sequence="record_id")
    return silver.read()


def first_deployment(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Count Silver rows and Gold views after an empty deployment, the initial load, a redeployment and teardown."""
    lake = ScratchLake(spark)
    table_name, _ = lake.address(lake.silver_table)
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        row_count = (
            spark.table(table_name).count()
            if spark.catalog.tableExists(table_name)
            else None
        )
        stage_metrics.append(
            {
                "stage": stage,
                "silver_rows": row_count,
                "gold_views": len(lake.views.published()),
            }
        )

    def deploy(stage: str) -> None:
        lake.load(now, file_rejects=False)
        lake.views.publish(table_name)
        record_metrics(stage)

    deploy("empty")
    restore_bronze(lake, data_dir)
    deploy("loaded")
    deploy("redeployed")
    for _ in range(2):
        lake.tear_down()
    record_metrics("destroyed")
    return spark.createDataFrame(pa.Table.from_pylist(stage_metrics))


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_FEED
) -> DataFrame:
    """Load the feed, refresh the materialized daily summary, and return each row with its refresh action.

    The incremental refresh runs twice to exercise idempotency.
    """
    lake = ScratchLake(spark)
    silver = restore_silver(lake, data_dir)
    summary_table = refresh.daily_summary_table(
        spark, lake.path("gold/daily_device_summary")
    )
    refresh.refresh_daily_summary(summary_table, silver)
    before_df = summary_table.read()
    report = load.merge_records(
        read_table(spark, data_dir, "meter_feed"), silver, now, sequence="record_id"
    )
    for _ in range(2):
        refresh.refresh_daily_summary(summary_table, silver, report.event_dates)
    return refresh.with_refresh_action(summary_table.read(), before_df)


def load_history(spark: SparkSession, data_dir: str, commits: int = 10) -> DataFrame:
    """Rebuild Silver's commit history in the audit log and return the latest commits."""
    audit_log = ScratchLake(spark).audit
    audit_log.rebuild_from(read_table(spark, data_dir, "silver_readings"))
    return audit_log.history("added_records", "total_records", "changed_dates").limit(
        commits
    )


def silver_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings using Silver's partition layout and read them all back."""
    return restore_silver(ScratchLake(spark), data_dir).read()


def silver_pruned_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 24),
    last: date = date(2024, 1, 26),
    devices_where: str = "is_critical",
) -> DataFrame:
    """Return the readings in a date range for the registered devices that match a SQL predicate."""
    devices_df = (
        read_table(spark, data_dir, "device_registry")
        .filter(devices_where)
        .selectExpr("id AS device_id")
    )
    return restore_silver(ScratchLake(spark), data_dir).read_devices(
        devices_df, first, last
    )


def schema_evolution(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_BRONZE
) -> DataFrame:
    """Add ``thd_voltage`` to Silver and widen ``timezone``, load Bronze, and read old and new rows together."""
    lake, silver = create_restored_lake(spark, data_dir, receipts=True)
    silver.evolve(
        with_field_types(
            SILVER_READING_SCHEMA, timezone=LongType(), thd_voltage=DoubleType()
        )
    )
    load.backfill(lake.bronze, silver, now)
    return silver.read().select(*READING_KEY, "timezone", "thd_voltage", POWER)


def silver_repartition(
    spark: SparkSession,
    data_dir: str,
    layout: PartitionLayout = PartitionLayout("month", 16),
) -> DataFrame:
    """Copy Silver to a new partition layout and aggregate the copy by month and device."""
    lake = ScratchLake(spark)
    target_table = upkeep.copy_to_layout(
        restore_silver(lake, data_dir), *lake.address("relaid_measurements"), layout
    )
    by_month = target_table.read().groupBy(
        F.trunc("measured_date", "month").alias("measured_month"), "device_id"
    )
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
        F.sum(POWER).alias("power_sum_w"),
    )


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    target_rows: int = compaction.TARGET_ROWS,
) -> DataFrame:
    """Compact small files in past date partitions and return row and file counts per date."""
    silver = restore_silver_per_load(ScratchLake(spark), data_dir)

    def count_files_per_date(alias: str) -> DataFrame:
        return (
            compaction.count_rows_per_file(silver)
            .groupBy("measured_date")
            .agg(F.count("*").alias(alias))
        )

    files_before_df = materialize(count_files_per_date("files_before"))
    compaction.compact(silver, today, target_rows)
    by_date = silver.read().groupBy("measured_date")
    daily_stats_df = by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.count_distinct("_ingested_at").alias("load_count"),
        F.sum(POWER).alias("power_sum_w"),
        (F.col("measured_date") < today).alias("is_past"),
    )
    return daily_stats_df.join(files_before_df, "measured_date").join(
        count_files_per_date("files_after"), "measured_date"
    )
