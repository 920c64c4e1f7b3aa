"""Plans for Gold summaries and analytical reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.time import DAY
from wattshed.jobs.views import DAILY_VIEW, FLEET_VIEW, HOURLY_VIEW
from wattshed.lake import SILVER_TABLE, ScratchLake
from wattshed.operators import energy, gold, reports, statistics
from wattshed.plans.clock import TODAY
from wattshed.plans.staging import restore_silver
from wattshed.sources.revised_table import VersionedTable
from wattshed.sources.tables import read_table
from wattshed.workspace import Workspace


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_readings")


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power and energy per device and hour."""
    return gold.hourly_energy(_read_silver(spark, data_dir))


def daily_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voltage range, peak power, energy and power factor per device and day."""
    return gold.daily_device_summary(_read_silver(spark, data_dir))


def fleet_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide device count, energy and peak values per day."""
    return gold.compute_fleet_daily_rollup(daily_device_summary(spark, data_dir))


def gold_views_sql(
    spark: SparkSession,
    data_dir: str,
    silver_namespace: str | None = None,
    gold_namespace: str | None = None,
    silver_table: str = SILVER_TABLE,
) -> DataFrame:
    """Publish the Gold views twice to exercise idempotency, then query each view's row count and energy per date."""
    lake = ScratchLake(spark, silver_namespace, gold_namespace, silver_table)
    silver = restore_silver(lake, data_dir)
    for _ in range(2):
        lake.views.publish(silver.name)
    energy_column_by_view = {
        HOURLY_VIEW: "kwh",
        DAILY_VIEW: "total_kwh",
        FLEET_VIEW: "fleet_total_kwh",
    }
    view_queries = [
        f"SELECT '{view}' AS view_name, measured_date, count(*) AS row_count, sum({column}) AS energy_kwh"
        f" FROM {view} GROUP BY measured_date"
        for view, column in energy_column_by_view.items()
    ]
    return lake.views.query(" UNION ALL ".join(view_queries))


def result_export(
    spark: SparkSession,
    data_dir: str,
    sql: str = f"SELECT * FROM {HOURLY_VIEW}",
    name: str = "hourly_energy",
    file_format: str = "parquet",
) -> DataFrame:
    """Run a SQL query against the Gold views, export the full result as ``name``, and read it back."""
    lake = ScratchLake(spark)
    lake.views.publish(restore_silver(lake, data_dir).name)
    return lake.export(sql, name, file_format)


def device_drilldown_sql(
    spark: SparkSession, data_dir: str, day: date = TODAY - DAY
) -> DataFrame:
    """Find the top-consuming device on ``day`` and query its Silver and Gold history with bucket pruning."""
    lake = ScratchLake(spark)
    silver = restore_silver(lake, data_dir)
    lake.views.publish(silver.name)
    top_device = lake.views.query(
        f"SELECT device_id FROM {HOURLY_VIEW} WHERE measured_date = DATE'{day}'"
        " GROUP BY device_id ORDER BY sum(kwh) DESC, device_id"
    ).first()
    device_filter = f"device_id = {top_device.device_id if top_device else 'NULL'}"
    return lake.views.query(f"""
        WITH readings AS (
            SELECT device_id, measured_date, count(*) AS reading_count, max(measured_at) AS last_seen
            FROM {silver.name} WHERE {device_filter} GROUP BY ALL
        ), hours AS (
            SELECT measured_date, sum(kwh) AS hourly_kwh FROM {HOURLY_VIEW} WHERE {device_filter} GROUP BY ALL
        ), days AS (
            SELECT measured_date, total_kwh, min_voltage, max_voltage FROM {DAILY_VIEW} WHERE {device_filter}
        )
        SELECT device_id, measured_date, reading_count, last_seen, hourly_kwh, total_kwh, min_voltage, max_voltage
        FROM readings LEFT JOIN hours USING (measured_date) LEFT JOIN days USING (measured_date)
    """)


def silver_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in Silver."""
    return reports.row_count(_read_silver(spark, data_dir))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each device's latest reading."""
    return reports.last_seen(_read_silver(spark, data_dir))


def hourly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of the hourly summary."""
    return reports.preview_hourly_summary(hourly_energy(spark, data_dir))


def hourly_today(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the first 100 rows of today's hourly summary."""
    return reports.get_hourly_rows_for_day(hourly_energy(spark, data_dir), today)


def consumption_ranking(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rank all devices by yesterday's energy consumption."""
    return reports.consumption_ranking(hourly_energy(spark, data_dir), today - DAY)


def daily_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent rows of the daily summary."""
    return reports.get_latest_device_days(daily_device_summary(spark, data_dir))


def top_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten device-days with the highest energy consumption."""
    return reports.top_device_days(daily_device_summary(spark, data_dir))


def voltage_out_of_band(
    spark: SparkSession, data_dir: str, low: float = 209.0, high: float = 231.0
) -> DataFrame:
    """Find device-days with phase A voltage outside the allowed range, by default 220 V plus or minus 5%."""
    return reports.voltage_out_of_band(daily_device_summary(spark, data_dir), low, high)


def fleet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's full daily history, newest first."""
    return reports.fleet_history(fleet_daily_rollup(spark, data_dir))


def fleet_trend(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the fleet's daily energy and peak power, starting seven days before ``today``."""
    return reports.fleet_trend(fleet_daily_rollup(spark, data_dir), today)


def device_mean_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record count and mean power per device."""
    return statistics.mean_power(_read_silver(spark, data_dir), "device_id")


def power_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for power across all readings."""
    return statistics.describe_power(_read_silver(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of power per day."""
    return statistics.approx_power_quantiles(_read_silver(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active device counts from one persisted sketch per date."""
    sketch_table = VersionedTable(
        spark, Workspace(spark).path("activity-sketches"), ["measured_date"]
    )
    sketch_table.upsert(statistics.activity_sketches(_read_silver(spark, data_dir)))
    return statistics.count_active_devices(sketch_table.read())


def time_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily energy per device, without assuming a fixed sampling interval."""
    return energy.compute_time_weighted_energy(_read_silver(spark, data_dir))


def resampled_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's power readings to a common 15-minute grid."""
    return energy.resample_power(_read_silver(spark, data_dir))


def fleet_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of coincident peak demand for each day."""
    return energy.compute_coincident_peak(hourly_energy(spark, data_dir))


def company_local_day_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per company and local calendar day."""
    return energy.compute_company_local_day_energy(
        _read_silver(spark, data_dir), read_table(spark, data_dir, "device_registry")
    )


def monthly_demand_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak 15-minute demand, load factor and power factor per meter and month."""
    return energy.compute_monthly_demand(_read_silver(spark, data_dir))
