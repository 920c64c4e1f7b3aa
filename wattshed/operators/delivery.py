"""Delivery metrics: producer volume, reconciliation, load coverage and lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.time import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    parse_instant,
    period_start,
    utc_date,
)
from wattshed.operators.cleaning import drop_null_keys, parse_keys
from wattshed.operators.quality import prune_silver_to_readings
from wattshed.operators.quantiles import compute_exact_quantiles
from wattshed.operators.timeline import with_running_total
from wattshed.schemas import READING_KEY
from wattshed.workspace import materialize

_TICKS_PER_SLICE = 2**14


def _dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate the producer log, whose repeated rows are identical in every column."""
    return ticks.select("run_id", "tick", "measured_at", "sent").distinct()


def compute_progress(ticks: DataFrame) -> DataFrame:
    """Return each tick of each producer run with ``total_sent``, the running total including that tick."""
    return with_running_total(
        _dedupe_ticks(ticks),
        ["run_id"],
        F.col("tick"),
        "sent",
        "total_sent",
        _TICKS_PER_SLICE,
    )


def reconcile_delivery_counts(
    ticks: DataFrame, silver: DataFrame, tolerance_percent: float = 1
) -> DataFrame:
    """Compare sent and stored reading counts per UTC date, with a grand total row for the period 'all'."""
    sent = _dedupe_ticks(ticks).select(
        utc_date("measured_at").alias("day"), "sent", F.lit(0).alias("stored")
    )
    stored = silver.select(
        F.col("measured_date").alias("day"),
        F.lit(0).alias("sent"),
        F.lit(1).alias("stored"),
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("sent", "stored")
    ]
    daily_counts = sent.unionByName(stored).groupBy("day").agg(*sum_exprs)
    period_counts = daily_counts.selectExpr(
        "string(day) AS period", "sent", "stored"
    ).unionByName(daily_counts.agg(F.lit("all").alias("period"), *sum_exprs))
    missing_count = F.col("sent") - F.col("stored")
    return period_counts.select(
        "period",
        F.col("sent").alias("sent_rows"),
        F.col("stored").alias("silver_rows"),
        missing_count.alias("missing_rows"),
        (100 * F.abs(missing_count) <= tolerance_percent * F.col("sent")).alias(
            "within_tolerance"
        ),
    )


def compute_load_coverage(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile each delivery hour's lines against Silver to find the hours that have not been loaded.

    Each non-blank line counts as ``rejected`` (failed validation), ``repeated`` (a duplicate within its hour),
    ``stored`` (in Silver) or ``missing`` (not in Silver). Hours with missing readings need a backfill.
    """
    keys = list(READING_KEY)
    key_counts = parse_keys(lines).groupBy(
        period_start("delivered_at", HOUR).alias("delivery_hour"),
        "device_id",
        parse_instant(F.col("measured_at")).alias("measured_at"),
    )
    key_counts = materialize(key_counts.agg(F.count("*").alias("lines")))
    valid = drop_null_keys(key_counts)
    stored = prune_silver_to_readings(silver, valid)
    missing = (
        valid.join(stored, keys, "left_anti")
        .groupBy("delivery_hour")
        .agg(F.count("*").alias("missing"))
    )
    is_valid = F.col("device_id").isNotNull() & F.col("measured_at").isNotNull()
    hourly_counts = key_counts.groupBy("delivery_hour").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("lines"))).alias("rejected"),
        F.count_if(is_valid).alias("readings"),
    )
    return hourly_counts.join(missing, "delivery_hour", "left").selectExpr(
        "delivery_hour",
        "line_count",
        "rejected",
        "line_count - rejected - readings AS repeated",
        "readings - coalesce(missing, 0) AS stored",
        "coalesce(missing, 0) AS missing",
    )


def compute_lateness(
    feed: DataFrame, late_threshold: timedelta = 6 * HOUR
) -> DataFrame:
    """Per delivery hour: the records, their running total, and how far delivery lagged behind measuring."""
    lag = micros_between(
        parse_instant(F.col("measured_at")), "delivered_at"
    ) / to_micros(SECOND)
    records = feed.select(
        "record_id",
        period_start("delivered_at", HOUR).alias("delivery_hour"),
        lag.alias("lag"),
    )
    hourly_stats = compute_exact_quantiles(
        materialize(records.distinct().drop("record_id")),
        ["delivery_hour"],
        "lag",
        {"median_lag_s": 0.5},
        extra=[
            F.count("*").alias("record_count"),
            F.count_if(F.col("lag") < 0).alias("early_count"),
            F.count_if(F.col("lag") > late_threshold.total_seconds()).alias(
                "late_count"
            ),
            F.max("lag").alias("max_lag_s"),
        ],
    )
    sort_key = F.unix_micros("delivery_hour")
    return with_running_total(
        hourly_stats, [], sort_key, "record_count", "running_total", to_micros(30 * DAY)
    ).select(
        "delivery_hour",
        "record_count",
        "running_total",
        "early_count",
        "late_count",
        "median_lag_s",
        "max_lag_s",
    )


def find_high_volume_devices(feed: DataFrame, share_divisor: int = 500) -> DataFrame:
    """Return the devices that sent at least ``1 / share_divisor`` of the records.

    The count uses partial aggregation and scans one column once, so it is exact yet as cheap as a sketch.
    """
    counts = (
        feed.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("estimated_rows") * share_divisor >= F.col("total_rows")
    )
