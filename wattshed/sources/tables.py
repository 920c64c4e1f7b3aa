"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.schemas import TABLE_SCHEMAS
from wattshed.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's default session settings, then read the table ``name`` from ``data_dir``."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
