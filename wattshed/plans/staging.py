"""Helpers for populating scratch lakes from a directory of input tables."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattshed.lake import Lake, ScratchLake
from wattshed.schemas import READING_KEY
from wattshed.session import get_shuffle_partitions
from wattshed.sources.bronze import BronzeLayer
from wattshed.sources.event_table import EventTable
from wattshed.sources.tables import read_table


def restore_bronze(lake: Lake, data_dir: str, receipts: bool = False) -> BronzeLayer:
    """Write ``bronze_lines`` to the lake's Bronze layer. Set ``receipts`` when delivery order matters."""
    lake.bronze.land_lines(
        read_table(lake.spark, data_dir, "bronze_lines"),
        "line_id" if receipts else None,
    )
    return lake.bronze


def restore_silver(lake: Lake, data_dir: str) -> EventTable:
    """Create the lake's Silver table as a copy of ``silver_readings``."""
    silver = lake.silver()
    silver.append(read_table(lake.spark, data_dir, "silver_readings"))
    return silver


def restore_silver_per_load(lake: Lake, data_dir: str) -> EventTable:
    """Restore Silver in its uncompacted state, using separate write tasks so each load gets its own files."""
    readings_df = read_table(lake.spark, data_dir, "silver_readings")
    ingested_micros = F.unix_micros("_ingested_at")
    load_times = [
        ts for (ts,) in readings_df.select(ingested_micros).distinct().collect()
    ] or [0]
    partitions_per_load = math.ceil(
        get_shuffle_partitions(lake.spark) / len(load_times)
    )
    load_index = (
        F.array_position(
            F.expr(f"array({', '.join(f'{ts}L' for ts in load_times)})"),
            ingested_micros,
        )
        - 1
    )
    partition_id = load_index * partitions_per_load + F.pmod(
        F.xxhash64(*READING_KEY), F.lit(partitions_per_load)
    )
    silver = lake.silver()
    silver.append(
        readings_df.repartitionById(
            len(load_times) * partitions_per_load, partition_id.cast("int")
        ),
        rebalance=False,
    )
    return silver


def create_restored_lake(
    spark: SparkSession, data_dir: str, receipts: bool = False
) -> tuple[ScratchLake, EventTable]:
    """Create a scratch lake, restore Bronze and Silver concurrently, and return the lake and its Silver table."""
    lake = ScratchLake(spark)
    with ThreadPoolExecutor(max_workers=1) as pool:
        bronze_future = pool.submit(
            inheritable_thread_target(spark)(restore_bronze), lake, data_dir, receipts
        )
        silver = restore_silver(lake, data_dir)
        bronze_future.result()
    return lake, silver
