"""Helpers for starting streaming queries and replaying historical data through them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattshed.workspace import Workspace

# Default micro-batch input per core, so that batch size scales with the cluster.
BATCH_MB_PER_CORE = 128

DEFAULT_REPLAY_CHUNKS = 3


def get_max_batch_bytes(
    spark: SparkSession, mb_per_core: float = BATCH_MB_PER_CORE
) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return int(mb_per_core * 2**20 * spark.sparkContext.defaultParallelism)


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_path: str, trigger_interval: timedelta | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``checkpoint_path``.

    It runs a micro-batch every ``trigger_interval`` or, if that is ``None``, processes all available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    )


def split_by_delivery_time(history_df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split ``history_df`` into ``num_chunks`` consecutive, equal-length ranges of ``delivered_at``."""
    delivered_micros = F.unix_micros("delivered_at")
    min_micros, max_micros = history_df.agg(
        F.min(delivered_micros), F.max(delivered_micros)
    ).first()
    if min_micros is None:
        return [history_df]
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * i // num_chunks
        for i in range(num_chunks + 1)
    ]
    return [
        history_df.filter(
            f"delivered_at >= timestamp_micros({start}) AND delivered_at < timestamp_micros({end})"
        )
        for start, end in pairwise(boundaries)
    ]


def replay(
    history_df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_chunks: int = DEFAULT_REPLAY_CHUNKS,
    mb_per_core: float = BATCH_MB_PER_CORE,
) -> None:
    """Replay historical data through a streaming query as a file source, in chunks ordered by ``delivered_at``.

    ``start_query(stream_df, checkpoint_path)`` must start a query that stops once it has caught up. The query
    is resumed from its checkpoint for each chunk, like a scheduled streaming job.
    """
    spark = history_df.sparkSession
    workspace = Workspace(spark)
    input_path = workspace.path("inbox")
    reader = spark.readStream.schema(history_df.schema).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark, mb_per_core)
    )
    for chunk_df in split_by_delivery_time(history_df, num_chunks):
        chunk_df.write.parquet(input_path, mode="append")
        start_query(
            reader.parquet(input_path), workspace.path("checkpoint")
        ).awaitTermination()
