"""Bronze layer: all raw meter data, stored as gzip JSON Lines and partitioned by delivery hour.

::

    instantaneous/year=YYYY/month=MM/day=DD/hour=HH/   raw lines, unmodified
    receipts/delivered_date=YYYY-MM-DD/                delivery order of the lines
    errors/error_type=T/year=YYYY/month=MM/day=DD/     quarantined lines that failed validation
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import StoragePath, filter_existing_paths
from wattshed.functions import json_lines
from wattshed.functions.time import (
    DAY,
    HOUR,
    as_utc,
    instant,
    period_start,
    utc_date,
    utc_hour,
)
from wattshed.operators.cleaning import parse_lines, get_rejected_lines
from wattshed.operators.dedupe import any_per_key
from wattshed.operators.joins import fits_broadcast
from wattshed.schemas import RAW_READING_SCHEMA
from wattshed.workspace import cached

BRONZE_RETENTION = 7 * DAY

DAY_PARTITION_COLUMNS = ("year", "month", "day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour")

# Gzip isn't splittable, so each file must be small enough for one task. A line is about 1 kB.
_LINES_PER_MB = 1024
_FILE_MB = 32

_DAY_PARTITION_FORMAT = "year=%Y/month=%m/day=%d"
_HOUR_PARTITION_FORMAT = f"{_DAY_PARTITION_FORMAT}/hour=%H"
_HOUR_PARTITION_SPARK_PATTERN = "'year='yyyy'/month='MM'/day='dd'/hour='HHX"
_RECEIPT_PARTITION_FORMAT = "delivered_date=%Y-%m-%d"

_LINE_SCHEMA = "payload string"
_RECEIPT_SCHEMA = (
    "delivery_hour timestamp, digest binary, sequence bigint, delivered_date date"
)
_ERROR_SCHEMA = (
    "line_id bigint, payload string, error_type string, year int, month int, day int"
)
_LINE_READ_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
    "recursiveFileLookup": "true",
}
_MAX_RECEIPT_SEQUENCE = 2**63 - 1


@dataclass(frozen=True)
class HourRange:
    """A range of delivery hours whose start times are between ``start`` (inclusive) and ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def lookback(cls, now: datetime, hours: int) -> HourRange:
        """Return the range from ``hours`` ago through the next hour, to allow for clock skew at ingestion."""
        current_hour = as_utc(now).replace(minute=0, second=0, microsecond=0)
        return cls(current_hour - hours * HOUR, current_hour + 2 * HOUR)

    @classmethod
    def up_to(cls, now: datetime, hours: int) -> HourRange:
        """Return the lookback hours that started before ``now``, for replaying a past run."""
        return cls(cls.lookback(now, hours).start, now)

    def __contains__(self, hour: datetime) -> bool:
        return as_utc(self.start) <= hour < as_utc(self.end)

    def days(self) -> list[datetime]:
        """Return one datetime per UTC day from ``start`` through ``end``."""
        start, end = as_utc(self.start), as_utc(self.end)
        return [
            start + offset * DAY
            for offset in range((end.date() - start.date()).days + 1)
        ]

    def covers(self, hour: Column) -> Column:
        """Return a predicate that is true when the hour starting at ``hour`` is in the range."""
        return (hour >= instant(self.start)) & (hour < instant(self.end))


def rebalance_by_delivery_partition(
    df: DataFrame, partition_columns: tuple[str, ...] = HOUR_PARTITION_COLUMNS
) -> DataFrame:
    """Derive zero-padded partition columns from ``delivered_at`` and rebalance by them.

    Rebalancing coalesces small partitions into one task and splits a skewed partition across several.
    """
    delivery_date = utc_date("delivered_at").cast("string")
    partition_values = {
        "year": delivery_date.substr(1, 4),
        "month": delivery_date.substr(6, 2),
        "day": delivery_date.substr(9, 2),
        "hour": F.lpad(utc_hour("delivered_at").cast("string"), 2, "0"),
    }
    return df.withColumns(
        {name: partition_values[name] for name in partition_columns}
    ).hint("rebalance", *partition_columns)


def file_options(file_mb: float = _FILE_MB) -> dict[str, str]:
    """Return writer options for gzip files that hold about ``file_mb`` MB of uncompressed text."""
    return {
        "compression": "gzip",
        # Bronze is only retained for a week, so 40% less write time is worth 20% larger files.
        "zlib.compress.level": "FOUR",
        "maxRecordsPerFile": str(max(1, int(file_mb * _LINES_PER_MB))),
    }


def record_payload() -> Column:
    """Serialise a row's raw reading fields into a JSON ``payload`` column."""
    return json_lines.to_json_line(RAW_READING_SCHEMA.names).alias("payload")


def _parse_partition_times(
    partition_paths: list[StoragePath], pattern: str
) -> Iterator[tuple[datetime, StoragePath]]:
    """Yield (start time, path) for each partition, skipping paths whose suffix doesn't match ``pattern``."""
    depth = pattern.count("/") + 1
    for path in partition_paths:
        with suppress(ValueError):
            yield as_utc(
                datetime.strptime("/".join(path.uri.split("/")[-depth:]), pattern)
            ), path


def _get_partitions_ended_by(
    partition_paths: list[StoragePath],
    pattern: str,
    duration: timedelta,
    cutoff: datetime,
) -> list[StoragePath]:
    return [
        path
        for start, path in _parse_partition_times(partition_paths, pattern)
        if start <= as_utc(cutoff) - duration
    ]


def _with_source_metadata(lines: DataFrame) -> DataFrame:
    """Add each line's source file, partition and delivery hour. Files not directly in an hourly partition are pruned."""
    file_path = F.substring_index("_metadata.file_path", "/", -5)
    partition_path = F.substring_index(file_path, "/", 4)
    hour = F.try_to_timestamp(
        F.concat(partition_path, F.lit("Z")), F.lit(_HOUR_PARTITION_SPARK_PATTERN)
    )
    with_metadata = lines.select(
        "payload",
        partition_path.alias("folder"),
        hour.alias("delivery_hour"),
        file_path.alias("file"),
    )
    return with_metadata.filter(F.col("delivery_hour").isNotNull())


def _digest(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256)).substr(1, 16).alias("digest")


class BronzeLayer:
    """Reader and writer for the Bronze landing zone under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines_path = StoragePath(spark, root) / "instantaneous"
        self.receipts_path = StoragePath(spark, root) / "receipts"
        self.errors_path = StoragePath(spark, root) / "errors"

    def land_lines(self, lines: DataFrame, sequence: str | None = None) -> None:
        """Append each ``payload`` to its ``delivered_at`` partition without validation.

        Pass a ``sequence`` column name to also write receipts, which let a load determine delivery order.
        """
        self._land(lines, F.col("payload"), sequence)

    def land_records(self, records: DataFrame, sequence: str | None = None) -> None:
        """Like ``land_lines``, for rows that hold the raw reading fields as columns."""
        self._land(records, record_payload(), sequence)

    def _land(self, df: DataFrame, payload: Column, sequence: str | None) -> None:
        if self._is_stream_sink():
            raise ValueError(
                f"{self.lines_path} is written by a stream, whose log would hide these files"
            )
        if sequence is not None:
            # Write receipts first: if writing the lines fails, orphaned receipts are harmless.
            receipts = df.groupBy(
                period_start("delivered_at", HOUR).alias("delivery_hour"),
                _digest(payload),
            )
            (
                receipts.agg(F.min(sequence).cast("bigint").alias("sequence"))
                .withColumn("delivered_date", utc_date("delivery_hour"))
                .hint("rebalance", "delivered_date")
                .write.parquet(
                    str(self.receipts_path), mode="append", partitionBy="delivered_date"
                )
            )
        (
            rebalance_by_delivery_partition(df)
            .select(payload, *HOUR_PARTITION_COLUMNS)
            .write.mode("append")
            .partitionBy(*HOUR_PARTITION_COLUMNS)
            .options(**file_options())
            .text(str(self.lines_path))
        )

    def _is_stream_sink(self) -> bool:
        return (self.lines_path / "_spark_metadata").exists()

    def folders(self, hours: HourRange | None = None) -> dict[datetime, StoragePath]:
        """Return existing partition paths in ``hours`` (default all), keyed by hour. Only days in range are listed."""
        day_globs = (
            ["year=*/month=*/day=*"]
            if hours is None
            else [f"{day:{_DAY_PARTITION_FORMAT}}" for day in hours.days()]
        )
        partition_paths = [
            path
            for day_glob in day_globs
            for path in self.lines_path.glob(f"{day_glob}/hour=*")
        ]
        return {
            hour: path
            for hour, path in _parse_partition_times(
                partition_paths, _HOUR_PARTITION_FORMAT
            )
            if hours is None or hour in hours
        }

    def line_folders_ended_by(self, cutoff: datetime) -> list[StoragePath]:
        """Return the raw line partitions whose hour ended at or before ``cutoff``."""
        return _get_partitions_ended_by(
            list(self.folders().values()), _HOUR_PARTITION_FORMAT, HOUR, cutoff
        )

    def receipt_folders_ended_by(self, cutoff: datetime) -> list[StoragePath]:
        """Return the receipt partitions whose day ended at or before ``cutoff``."""
        return _get_partitions_ended_by(
            self.receipts_path.glob("delivered_date=*"),
            _RECEIPT_PARTITION_FORMAT,
            DAY,
            cutoff,
        )

    def error_folders_ended_by(self, cutoff: datetime) -> list[StoragePath]:
        """Return the quarantine partitions whose day ended at or before ``cutoff``."""
        return _get_partitions_ended_by(
            self.errors_path.glob("*/year=*/month=*/day=*"),
            _DAY_PARTITION_FORMAT,
            DAY,
            cutoff,
        )

    def lines(self, hours: HourRange | None = None) -> DataFrame:
        """Read each line's ``payload``, ``folder``, ``delivery_hour`` and ``file``. Unreadable files are skipped."""
        # Reading a streaming sink from its root uses the metadata log, which excludes files from failed tasks.
        if not self._is_stream_sink():
            return self.lines_in(list(self.folders(hours).values()))
        lines = self.lines_in([self.lines_path])
        return (
            lines
            if hours is None
            else lines.filter(hours.covers(F.col("delivery_hour")))
        )

    def lines_in(self, paths: list[StoragePath]) -> DataFrame:
        """Read raw lines from the given directories, with the same columns as ``lines``."""
        return _with_source_metadata(
            self.spark.read.schema(_LINE_SCHEMA)
            .options(**_LINE_READ_OPTIONS)
            .text([*map(str, paths)])
        )

    def sequenced_records(
        self, hours: HourRange | None = None, schema: StructType = RAW_READING_SCHEMA
    ) -> DataFrame:
        """Return ``records`` with their earliest delivery ``sequence``. Each row represents ``copies`` identical lines.

        Lines are parsed in the scan stage, so any shuffle carries a digest instead of the raw payload. Lines
        ingested without a receipt sort last.
        """
        receipts = self.spark.read.schema(_RECEIPT_SCHEMA).parquet(
            *filter_existing_paths(self.receipts_path)
        )
        if hours is not None:
            partition_filter = F.col("delivered_date").between(
                as_utc(hours.start).date(), as_utc(hours.end).date()
            )
            receipts = receipts.filter(
                partition_filter & hours.covers(F.col("delivery_hour"))
            )
        first_deliveries = receipts.groupBy("digest").agg(
            F.min("sequence").alias("sequence")
        )
        records = parse_lines(
            self.lines(hours).select("payload", _digest("payload")), schema
        ).drop("payload")
        if fits_broadcast(receipts.select("digest", "sequence")):
            joined = records.withColumn("copies", F.lit(1)).join(
                F.broadcast(first_deliveries), "digest", "left"
            )
        else:
            joined = any_per_key(records, ["digest"], copies=F.count("*")).join(
                first_deliveries.hint("merge"), "digest", "left"
            )
        return joined.withColumn(
            "sequence", F.coalesce("sequence", F.lit(_MAX_RECEIPT_SEQUENCE))
        ).drop("digest")

    def records(
        self, hours: HourRange | None = None, schema: StructType = RAW_READING_SCHEMA
    ) -> DataFrame:
        """Parse each non-blank line using ``schema``, without schema inference or validation."""
        return parse_lines(self.lines(hours).select("payload"), schema).drop("payload")

    def stream_lines(self, max_batch_bytes: int) -> DataFrame:
        """Read ``lines`` as a stream, limiting each micro-batch by compressed size."""
        self.lines_path.make_folder()
        reader = self.spark.readStream.schema(_LINE_SCHEMA).options(
            **_LINE_READ_OPTIONS
        )
        return _with_source_metadata(
            reader.option("maxBytesPerTrigger", max_batch_bytes).text(
                str(self.lines_path)
            )
        )

    def quarantine(self, lines: DataFrame) -> None:
        """Quarantine the rows of ``lines`` (``line_id``, ``delivered_at``, ``payload``) that fail validation."""
        self._file(get_rejected_lines(lines))

    def file_rejects(self, lines: DataFrame) -> None:
        """Quarantine invalid Bronze lines that aren't already quarantined. ``lines`` must contain complete files.

        ``line_id`` is a hash of the source file, the payload and the line's index among duplicates in that file.
        """
        rejected = get_rejected_lines(
            lines.select(
                "file", "payload", F.col("delivery_hour").alias("delivered_at")
            )
        )
        with cached(rejected.groupBy(*rejected.columns).count()) as rejected_counts:
            (delivery_dates,) = rejected_counts.agg(
                F.collect_set(utc_date("delivered_at"))
            ).first()
            already_quarantined = self.quarantined(
                [
                    path
                    for day in delivery_dates
                    for path in self.errors_path.glob(
                        f"*/{day:{_DAY_PARTITION_FORMAT}}"
                    )
                ]
            )
            exploded = rejected_counts.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "count"))
            )
            with_line_ids = exploded.withColumn(
                "line_id", F.xxhash64("file", "payload", "copy")
            )
            self._file(
                with_line_ids.join(
                    already_quarantined, ["line_id", "payload"], "left_anti"
                )
            )

    def _file(self, rejected: DataFrame) -> None:
        (
            rebalance_by_delivery_partition(rejected, DAY_PARTITION_COLUMNS)
            .select("line_id", "payload", "error_type", *DAY_PARTITION_COLUMNS)
            .write.partitionBy("error_type", *DAY_PARTITION_COLUMNS)
            .options(**file_options())
            .json(str(self.errors_path), mode="append")
        )

    def quarantined(
        self, partition_paths: list[StoragePath] | None = None
    ) -> DataFrame:
        """Read quarantined lines from the given partitions (default all), dropping duplicates written by reruns."""
        paths = (
            filter_existing_paths(self.errors_path)
            if partition_paths is None
            else [*map(str, partition_paths)]
        )
        reader = self.spark.read.schema(_ERROR_SCHEMA)
        errors = (
            reader.option("basePath", str(self.errors_path)) if paths else reader
        ).json(paths)
        delivered_date = F.make_date(*DAY_PARTITION_COLUMNS).alias("delivered_date")
        return errors.select(
            "line_id", "error_type", delivered_date, "payload"
        ).distinct()
