"""Audit log of commits to the Silver table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.files import StoragePath, filter_existing_paths
from wattshed.functions.time import DAY, instant, to_micros
from wattshed.operators.timeline import with_running_total
from wattshed.sources.catalog import identifier, string_literal

_SCHEMA = "committed_at timestamp, snapshot_id bigint, operation string, summary map<string,string>"


class AuditLog:
    """An append-only table with one row per commit. ``summary`` maps metric names to their values."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    def _append(
        self,
        source: DataFrame,
        committed_at: Column,
        snapshot_id: Column,
        metrics: dict[str, Column],
    ) -> None:
        summary = F.create_map(
            *(
                expr
                for name, value in metrics.items()
                for expr in (F.lit(name), value.cast("string"))
            )
        )
        source.select(
            committed_at.alias("committed_at"),
            snapshot_id.alias("snapshot_id"),
            F.lit("append").alias("operation"),
            summary.alias("summary"),
        ).write.parquet(str(self.path), mode="append")

    def record(self, committed_at: datetime, **metrics: int) -> None:
        """Log a commit. The snapshot ID is the wall-clock time, to distinguish runs with the same ``committed_at``."""
        single_row = self.spark.range(0, 1, numPartitions=1)
        metric_columns = {name: F.lit(value) for name, value in metrics.items()}
        self._append(
            single_row,
            instant(committed_at),
            F.unix_micros(F.current_timestamp()),
            metric_columns,
        )

    def rebuild_from(self, silver: DataFrame) -> None:
        """Backfill missing commits, such as those that predate the log, from Silver's ingestion timestamps."""
        commits = silver.groupBy(F.col("_ingested_at").alias("committed_at")).agg(
            F.count("*").alias("added_records"),
            F.count_distinct("measured_date").alias("changed_dates"),
        )
        commit_micros = F.unix_micros("committed_at")
        commits = with_running_total(
            commits,
            [],
            commit_micros,
            "added_records",
            "total_records",
            to_micros(30 * DAY),
        )
        if self.path.exists():
            commits = commits.join(self.read(), "committed_at", "left_anti")
        metrics = {
            name: F.col(name)
            for name in ("added_records", "total_records", "changed_dates")
        }
        self._append(commits, F.col("committed_at"), commit_micros, metrics)

    def register(self, name: str) -> None:
        """Register the log in the catalog as an external table."""
        self.path.make_folder()
        location = string_literal(str(self.path.qualified()))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier(name)} ({_SCHEMA}) USING parquet LOCATION {location}"
        )
        self.spark.catalog.refreshTable(identifier(name))

    def read(self) -> DataFrame:
        """Read all commits."""
        return self.spark.read.schema(_SCHEMA).parquet(
            *filter_existing_paths(self.path)
        )

    def history(self, *metric_names: str) -> DataFrame:
        """Return the commits, newest first, with the named ``summary`` metrics as columns."""
        metric_columns = [
            F.try_element_at("summary", F.lit(name)).cast("bigint").alias(name)
            for name in metric_names
        ]
        commits = self.read().select(
            "committed_at", "snapshot_id", "operation", *metric_columns
        )
        return commits.orderBy(F.desc("committed_at"), F.desc("snapshot_id"))
