"""Streaming views of the feed. Results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from wattshed.functions.time import DAY, HOUR, MINUTE, to_micros, period_start, utc_date
from wattshed.operators import gold, statistics
from wattshed.operators.cleaning import filter_valid_records
from wattshed.operators.dedupe import first_per_key, last_per_key
from wattshed.operators.joins import BROADCAST_KEYS, lookup_join
from wattshed.operators.timeline import find_runs
from wattshed.operators.voltage import classify_voltage
from wattshed.schemas import (
    POWER,
    READING_KEY,
    SILVER_READING_SCHEMA,
    select_fields,
    with_field_types,
)
from wattshed.sources.event_table import EventTable, PartitionLayout, TableDefinition
from wattshed.sources.footprint import Footprint
from wattshed.sources.revised_table import VersionedTable
from wattshed.streaming.runner import create_checkpointed_writer
from wattshed.workspace import cached

_DATED_KEY_SCHEMA = select_fields(SILVER_READING_SCHEMA, *READING_KEY, "measured_date")

ALERTS_DEFINITION = TableDefinition(
    with_field_types(
        _DATED_KEY_SCHEMA,
        kind=StringType(),
        limit_voltage=DoubleType(),
        voltage_a=DoubleType(),
    ),
    (*READING_KEY, "kind"),
    "measured_date",
    PartitionLayout(buckets=1),
)
POWER_LOG_DEFINITION = TableDefinition(
    with_field_types(_DATED_KEY_SCHEMA, record_id=LongType(), **{POWER: DoubleType()}),
    (*READING_KEY, "record_id"),
    "measured_date",
    PartitionLayout(buckets=1),
)
KEY_LOG_DEFINITION = TableDefinition(
    _DATED_KEY_SCHEMA, READING_KEY, "measured_date", PartitionLayout(buckets=1)
)


def _select_dated_records(stream_df: DataFrame, *columns: str) -> DataFrame:
    measured_date = utc_date("measured_at").alias("measured_date")
    return filter_valid_records(stream_df).select(*READING_KEY, measured_date, *columns)


def _read_affected_rows(
    log_table: EventTable, batch_df: DataFrame, footprint: Footprint, period: timedelta
) -> DataFrame:
    """Read the log rows that match the batch on device and time ``slot``. ``period`` must evenly divide an hour."""
    slot = period_start("measured_at", period).alias("slot")
    slots_df = batch_df.select("device_id", slot).distinct()
    can_broadcast = sum(footprint.rows_per_date.values()) <= BROADCAST_KEYS
    return lookup_join(
        log_table.read_near(footprint).select("*", slot),
        slots_df,
        ["device_id", "slot"],
        fits=can_broadcast,
    )


class MeanPower:
    """Maintains the running record count and mean power of the whole feed at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the streaming query. Its state is one sum and two counts."""
        writer = create_checkpointed_writer(
            statistics.mean_power(stream_df), checkpoint_path, trigger_interval
        ).outputMode("complete")
        return writer.foreachBatch(
            lambda totals_df, _batch_id: self._table.replace(totals_df)
        ).start()

    def read(self) -> DataFrame:
        """Return a single row of aggregates, as of the last batch."""
        return self._table.read()


class DeviceState:
    """Maintains each device's latest reading at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["device_id"])

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, with one state row per device. Timestamp ties go to the lowest ``record_id``."""
        readings_df = filter_valid_records(stream_df).select(
            "device_id",
            F.col("measured_at").alias("last_seen"),
            "record_id",
            "voltage_a",
            POWER,
            "temperature",
        )
        latest_df = last_per_key(
            readings_df,
            ["device_id"],
            F.struct("last_seen", F.bitwise_not("record_id")),
        )
        writer = create_checkpointed_writer(
            latest_df, checkpoint_path, trigger_interval
        ).outputMode("update")
        return writer.foreachBatch(
            lambda updates_df, _batch_id: self._table.upsert(updates_df)
        ).start()

    def read(self) -> DataFrame:
        """Return one row per device, as of the last batch."""
        return self._table.read()


class ReportingSessions:
    """Maintains per-device sessions at ``path``, in which consecutive readings are at most ``max_gap`` apart.

    Spark's session windows would put a whole device in one task and, with no watermark, rewrite every
    session in every batch. Instead, readings are aggregated into fixed time slots no longer than ``max_gap``,
    so a slot never spans two sessions, and adjacent slots are merged into sessions on read. Reading keys are
    written to ``log_table``, defined by ``KEY_LOG_DEFINITION``, and the query itself is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log_table: EventTable,
        max_gap: timedelta = 10 * MINUTE,
    ):
        self._tallies = VersionedTable(spark, path, ["device_id", "slot"])
        self._log = log_table
        self._max_gap = max_gap
        self._slot = timedelta(
            microseconds=math.gcd(to_micros(max_gap), to_micros(HOUR))
        )

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, deduplicating readings by device and timestamp."""
        return (
            create_checkpointed_writer(
                _select_dated_records(stream_df), checkpoint_path, trigger_interval
            )
            .foreachBatch(self._absorb)
            .start()
        )

    def _absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Log new keys and recompute the affected slots from the log, so replaying a batch is idempotent."""
        with cached(batch_df.distinct()) as deduped_df:
            footprint = self._log.footprint(deduped_df)
            self._log.insert_new(deduped_df, footprint)
            grouped_by_slot = _read_affected_rows(
                self._log, deduped_df, footprint, self._slot
            ).groupBy("device_id", "slot")
            self._tallies.upsert(
                grouped_by_slot.agg(
                    F.min("measured_at").alias("started_at"),
                    F.max("measured_at").alias("ended_at"),
                    F.count("*").alias("reading_count"),
                )
            )

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions, as of the last batch."""
        slots_df = self._tallies.read()
        sessions_df = find_runs(
            slots_df,
            ["device_id"],
            self._max_gap,
            {"reading_count": F.sum},
            slice_length=DAY,
        )
        return sessions_df.withColumnsRenamed(
            {"started_at": "session_start", "ended_at": "session_end"}
        )


class HourlyEnergy:
    """Maintains the feed's hourly summary at ``path``. Readings are deduplicated, keeping the first record.

    The original record of a reading can arrive after a duplicate and supersede it, which a running sum
    can't undo. Instead, records are written to ``log_table``, defined by ``POWER_LOG_DEFINITION``, and
    each batch reads back and recomputes only the affected hours.
    """

    def __init__(self, spark: SparkSession, path: str, log_table: EventTable):
        self._table = VersionedTable(spark, path, list(gold.HOURLY.keys))
        self._log = log_table

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the streaming query."""
        return (
            create_checkpointed_writer(
                _select_dated_records(stream_df, "record_id", POWER),
                checkpoint_path,
                trigger_interval,
            )
            .foreachBatch(self._absorb)
            .start()
        )

    def _absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Log the batch and recompute the affected hours. Replays log duplicates, which don't change the result."""
        with cached(first_per_key(batch_df, READING_KEY, "record_id")) as deduped_df:
            self._log.append(deduped_df)
            affected_df = _read_affected_rows(
                self._log, deduped_df, self._log.footprint(deduped_df), HOUR
            )
            # A late original record with null power can leave an hour with no samples, so upsert empty hours too.
            self._table.upsert(
                replace(gold.HOURLY, required=()).of(
                    first_per_key(affected_df, READING_KEY, "record_id")
                )
            )

    def read(self) -> DataFrame:
        """Return one row per device and hour, as of the last batch."""
        return self._table.read().filter(F.col("sample_count") > 0)


def raise_voltage_alerts(
    stream_df: DataFrame,
    configs_df: DataFrame,
    alerts_table: EventTable,
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each voltage sag and swell once to ``alerts_table``, defined by ``ALERTS_DEFINITION``.

    Alerts are deduplicated against the table, so resent records and replayed batches add no rows.
    """

    def insert_new_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        alerts_df = classify_voltage(batch_df, configs_df).filter(
            F.col("kind").isNotNull()
        )
        alerts_table.insert_new(
            first_per_key(alerts_df, ALERTS_DEFINITION.keys, "record_id")
        )

    return (
        create_checkpointed_writer(
            _select_dated_records(stream_df, "record_id", "voltage_a"),
            checkpoint_path,
            trigger_interval,
        )
        .foreachBatch(insert_new_alerts)
        .start()
    )
