"""Spark session configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    # The writers rely on adaptive query execution to size output files and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # HotSpot doesn't JIT-compile larger methods, which makes an expression over all 32 measures five times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches of long strings sent to Python would otherwise reach 64 MB, with several copies in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Unlike the INT96 default, this encoding has the min/max statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects with duplicate keys must still parse, so they appear in the schema drift profile.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state is never evicted, so it must be stored on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, running more tasks than cores only adds overhead.
_LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# A small write to many partitions is dominated by opening files, so it should still use every core.
_LOCAL_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process and share its filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults without overriding anything already set on the session."""
    settings = dict(DEFAULTS)
    if is_local(spark):
        settings |= _LOCAL_DEFAULTS | dict.fromkeys(
            _LOCAL_PARALLELISM_KEYS, str(spark.sparkContext.defaultParallelism)
        )
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def build_session(app_name: str = "wattshed") -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())
