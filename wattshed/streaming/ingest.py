"""Streaming ingestion from the live feed into Bronze, and from Bronze into Silver."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.time import SECOND
from wattshed.sources.bronze import (
    HOUR_PARTITION_COLUMNS,
    BronzeLayer,
    file_options,
    record_payload,
    rebalance_by_delivery_partition,
)
from wattshed.streaming.runner import (
    BATCH_MB_PER_CORE,
    get_max_batch_bytes,
    create_checkpointed_writer,
)

FLUSH_INTERVAL = 300 * SECOND
FLUSH_MB = 128


def start_bronze_ingest(
    feed_df: DataFrame,
    bronze: BronzeLayer,
    checkpoint: str,
    flush_every: timedelta | None = FLUSH_INTERVAL,
    flush_mb: float = FLUSH_MB,
) -> StreamingQuery:
    """Append the feed to Bronze, rolling to a new file at each flush or after about ``flush_mb`` of text.

    The sink's commit log guarantees exactly-once writes across failures and restarts. Readers rely on
    that log, so its entries never expire and every file still in storage stays readable.
    """
    lines_df = rebalance_by_delivery_partition(feed_df).select(
        record_payload(), *HOUR_PARTITION_COLUMNS
    )
    writer = (
        create_checkpointed_writer(lines_df, checkpoint, flush_every)
        .format("text")
        .partitionBy(*HOUR_PARTITION_COLUMNS)
    )
    return writer.options(**file_options(flush_mb)).start(str(bronze.lines_path))


def consume_bronze_files(
    bronze: BronzeLayer,
    load_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    mb_per_core: float = BATCH_MB_PER_CORE,
) -> StreamingQuery:
    """Pass the lines of each new Bronze file to ``load_batch``, with no lookback window that could miss files.

    The stream is stateless. A micro-batch is replayed after a crash, so ``load_batch`` must be idempotent.
    """
    lines_df = bronze.stream_lines(get_max_batch_bytes(bronze.spark, mb_per_core))
    return (
        create_checkpointed_writer(lines_df, checkpoint, trigger_interval)
        .foreachBatch(lambda batch_df, _batch_id: load_batch(batch_df))
        .start()
    )
