"""Append-only Parquet tables of per-device events: Silver, heartbeats and the alert log.

Rows are partitioned by event date and by a hash bucket of the device ID. The bucket is a partition
column rather than a Spark ``CLUSTERED BY`` bucket, because Spark reads each of those in a single task:
a full-table aggregation would run in eight tasks, one of them holding all rows of the busiest meter.

SQL users query a view that exposes only the declared columns. The view includes the bucket expression
as a predicate, which lets Spark prune a filter such as ``device_id = 7`` to a single bucket.

Plain Parquet has no transactions, so a lease enforces a single writer. A failed write leaves only
complete, valid rows, and retrying it inserts exactly the missing ones.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType, TimestampType

from wattshed.files import StoragePath
from wattshed.functions.time import is_in_dates, utc_date, utc_now
from wattshed.operators.joins import (
    fits_broadcast,
    lookup_join,
    prune_to_candidate_matches,
)
from wattshed.schemas import READING_KEY, SILVER_READING_SCHEMA, with_field_types
from wattshed.sources.catalog import (
    create_namespace,
    identifier,
    string_literal,
    unregister_table,
)
from wattshed.sources.file_swap import FileSwap
from wattshed.sources.footprint import Footprint, footprint_measures
from wattshed.sources.lease import WriterLease
from wattshed.workspace import cached

BUCKET_COLUMN = "device_bucket"

# Hadoop stages every write under this attempt ID, 0 by default, and commits whatever it finds there.
# A unique ID keeps a write from also committing task output left behind by a killed application.
_STAGING_ID_KEY = "mapreduce.job.application.attempt.id"

# Type widenings that the Parquet reader applies to existing files on read.
_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}

_PARTITIONS_PER_STATEMENT = 500


class WriteResult(NamedTuple):
    """The number of rows a write added and the dates it affected."""

    rows: int
    dates: tuple[date, ...]


@dataclass(frozen=True)
class PartitionLayout:
    """One partition per ``period`` (day, month or year) and device bucket."""

    period: str = "day"
    buckets: int = 8

    def __post_init__(self) -> None:
        if self.period not in ("day", "month", "year") or self.buckets < 1:
            raise ValueError(f"unsupported layout: {self}")

    def start_of(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        return {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }[self.period]


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, keys and partition layout.

    ``keys`` include ``device_id`` and one timestamp column, whose UTC date is ``date_column``.
    """

    schema: StructType
    keys: tuple[str, ...]
    date_column: str
    layout: PartitionLayout = PartitionLayout()

    @property
    def time_column(self) -> str:
        """The name of the timestamp key column."""
        return next(
            key for key in self.keys if self.schema[key].dataType == TimestampType()
        )

    @property
    def file_order(self) -> list[str]:
        """The sort columns within a file. Time comes first so that reading a few hours skips most Parquet pages."""
        return sorted(self.keys, key=lambda key: key != self.time_column)

    @property
    def period_column(self) -> str:
        """The name of the top-level partition column, such as ``measured_date`` or ``measured_month``."""
        if self.layout.period == "day":
            return self.date_column
        return f"{self.date_column.removesuffix('_date')}_{self.layout.period}"

    @property
    def stored_schema(self) -> StructType:
        """The schema including the partition columns."""
        return with_field_types(
            self.schema,
            **{self.period_column: DateType(), BUCKET_COLUMN: IntegerType()},
        )

    def period_of(self, day: Column) -> Column:
        """Return the first day of the period containing ``day``."""
        return day if self.layout.period == "day" else F.trunc(day, self.layout.period)

    def bucket_of(self, device_id: Column) -> Column:
        """Return the hash bucket for ``device_id``."""
        return F.pmod(F.hash(device_id.cast("bigint")), F.lit(self.layout.buckets))

    def to_json(self) -> str:
        """Serialize the definition to the JSON stored alongside the data."""
        return json.dumps(
            vars(self)
            | {"schema": self.schema.jsonValue(), "layout": asdict(self.layout)}
        )

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialize a definition produced by ``to_json``."""
        parsed = json.loads(text)
        schema = StructType.fromJson(parsed["schema"])
        return cls(
            schema,
            tuple(parsed["keys"]),
            parsed["date_column"],
            PartitionLayout(**parsed["layout"]),
        )


SILVER_DEFINITION = TableDefinition(SILVER_READING_SCHEMA, READING_KEY, "measured_date")


def get_external_table_name(name: str) -> str:
    """Return the name of the external table behind the view ``name``. That table also exposes the partition columns."""
    return f"{name}_files"


def unregister_event_table(spark: SparkSession, name: str) -> None:
    """Drop the view and its external table from the catalog, if they exist. Data files are kept."""
    unregister_table(spark, name)
    unregister_table(spark, get_external_table_name(name))


class EventTable:
    """An append-only event table registered as ``name`` and stored at ``location``.

    The constructor creates the table from ``definition`` if none exists at the location. Otherwise it uses
    the stored definition, and registers the table with all its partitions if it is missing from the catalog.
    Each instance is a separate writer, whose lease uses ``clock`` for expiry.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        definition: TableDefinition = SILVER_DEFINITION,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.name = name
        self.location = StoragePath(spark, location).qualified()
        self.lease = WriterLease(self.location / "_writers", clock)
        self._identifier = identifier(get_external_table_name(name))
        self._tally = self.location / "_row-count"
        is_registered = self._is_registered()
        if definition_files := self._definition_files():
            self.definition = TableDefinition.from_json(
                definition_files[-1].read_text()
            )
        else:
            self._store_definition(definition)
            self._note_row_count(0)
        if not is_registered:
            self._register(find_partitions=bool(definition_files))

    def _definition_files(self) -> list[StoragePath]:
        return self.location.glob("_definition-*.json")

    def _store_definition(self, definition: TableDefinition) -> None:
        version = len(self._definition_files()) + 1
        (self.location / f"_definition-{version:06d}.json").write_text(
            definition.to_json()
        )
        self.definition = definition

    def _is_registered(self) -> bool:
        """Return whether the view, which is created last, is in the catalog. Raise ``ValueError`` on a name conflict."""
        has_view = self.spark.catalog.tableExists(identifier(self.name))
        if self.spark.catalog.tableExists(self._identifier):
            details = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {self._identifier} AS JSON").first()[
                    0
                ]
            )
            registered_location = details.get("location")
            if (
                registered_location
                and StoragePath(self.spark, unquote(registered_location)).qualified()
                == self.location
            ):
                return has_view
        elif not has_view:
            return False
        raise ValueError(
            f"{self.name} already exists and is not stored at {self.location}"
        )

    def _register(self, find_partitions: bool) -> None:
        if namespace := self.name.rpartition(".")[0]:
            create_namespace(self.spark, namespace, str(self.location.parent))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} ({self.definition.stored_schema.toDDL()})"
            f" USING parquet OPTIONS (compression 'zstd') PARTITIONED BY ({self.definition.period_column}, {BUCKET_COLUMN})"
            f" LOCATION {string_literal(str(self.location))}"
        )
        if find_partitions:
            self.spark.catalog.recoverPartitions(self._identifier)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {identifier(self.name)} AS"
            f" SELECT {', '.join(map(identifier, self.definition.schema.names))} FROM {self._identifier}"
            f" WHERE {BUCKET_COLUMN} = pmod(hash(bigint(device_id)), {self.definition.layout.buckets})"
        )

    def refresh(self) -> None:
        """Refresh this session's cached table metadata so that SQL queries see the current files."""
        self.spark.catalog.refreshTable(self._identifier)

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(identifier, self.definition.schema.names))

    def _period_folders(self, dates: Collection[date]) -> list[StoragePath]:
        periods = ",".join({str(self.definition.layout.start_of(day)) for day in dates})
        return self.location.glob(f"{self.definition.period_column}={{{periods}}}")

    def scan(self, dates: Collection[date] | None = None) -> DataFrame:
        """Like ``read``, but include the partition columns. Reads files directly, so a stale catalog has no effect."""
        definition = self.definition
        reader = self.spark.read.schema(definition.stored_schema).option(
            "basePath", str(self.location)
        )
        if dates is None:
            return reader.parquet(str(self.location))
        df = reader.parquet(*map(str, self._period_folders(dates)))
        return (
            df
            if definition.layout.period == "day"
            else df.filter(is_in_dates(definition.date_column, dates))
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``dates``. Only matching partitions are listed and scanned."""
        return self._declared_columns(self.scan(dates))

    def read_devices(
        self, devices: DataFrame | Collection[int], start_date: date, end_date: date
    ) -> DataFrame:
        """Read rows for ``devices`` from ``start_date`` to ``end_date``, inclusive, scanning only their buckets.

        ``devices`` is a list of IDs, or a DataFrame of any size with a ``device_id`` column.
        """
        df = self.scan(
            [
                start_date + timedelta(offset)
                for offset in range((end_date - start_date).days + 1)
            ]
        )
        if isinstance(devices, DataFrame):
            device_ids_df = devices.select("device_id")
            (buckets,) = device_ids_df.agg(
                F.collect_set(self.definition.bucket_of(F.col("device_id")))
            ).first()
            df = lookup_join(
                df,
                device_ids_df.distinct(),
                ["device_id"],
                fits=fits_broadcast(device_ids_df),
            )
        else:
            buckets = [
                self.definition.bucket_of(F.lit(device_id)) for device_id in devices
            ]
            df = df.filter(F.col("device_id").isin(list(devices)))
        return self._declared_columns(df.filter(F.col(BUCKET_COLUMN).isin(buckets)))

    def footprint_measures(self) -> list[Column]:
        """Return the per-date aggregate expressions used to build a ``Footprint`` for this table."""
        return footprint_measures(
            self.definition.time_column, self.definition.bucket_of(F.col("device_id"))
        )

    def footprint(self, df: DataFrame) -> Footprint:
        """Compute the dates, hours and buckets of this table that the keys in ``df`` map to."""
        by_date = df.groupBy(utc_date(self.definition.time_column).alias("day"))
        return Footprint(
            by_date.agg(
                F.count("*").alias("rows"), *self.footprint_measures()
            ).collect()
        )

    def _folders(self, footprint: Footprint) -> set[tuple[str, str]]:
        return {
            (str(self.definition.layout.start_of(day)), str(bucket))
            for day, bucket in footprint.buckets
        }

    def read_near(self, footprint: Footprint) -> DataFrame:
        """Read a superset of the rows that share a device and hour with a batch row. Other partitions are pruned."""
        partitions_sql = (
            ", ".join(
                f"'{start}/{bucket}'"
                for start, bucket in sorted(self._folders(footprint))
            )
            or "NULL"
        )
        partition_filter = F.expr(
            f"concat({self.definition.period_column}, '/', {BUCKET_COLUMN}) IN ({partitions_sql})"
        )
        df = self.scan(footprint.rows_per_date).filter(
            partition_filter & footprint.covers(self.definition.time_column)
        )
        return self._declared_columns(df)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the writer lease for the duration of a block, or raise ``TableBusyError`` immediately.

        Any interrupted write is recovered first. The whole table is listed only when recovery is needed.
        """
        with self.lease:
            if FileSwap.finish_interrupted(self.location):
                self.refresh()
            if self._noted_row_count() is None:
                self.spark.catalog.recoverPartitions(self._identifier)
                self._note_row_count(self.read().count())
            yield

    def _noted_row_count(self) -> int | None:
        """Return the persisted row count, or None while a write is in progress or after one has failed."""
        count_text = self._tally.read_text() if self._tally.exists() else ""
        return int(count_text) if count_text.endswith("\n") else None

    def _note_row_count(self, count: int | None) -> None:
        self._tally.rewrite(b"" if count is None else f"{count}\n".encode())

    def row_count(self) -> int:
        """Return the row count. Data files are scanned only if a write is incomplete."""
        stored_count = self._noted_row_count()
        return self.read().count() if stored_count is None else stored_count

    def append(self, df: DataFrame, rebalance: bool = True) -> WriteResult:
        """Append rows whose keys are known to be new.

        Rebalancing produces few, full-sized files per table partition and splits skewed partitions across tasks.
        Without it, each partition of ``df`` writes its own files. Rows are counted in the write
        stage, where Spark counts a retried task only once.
        """
        definition = self.definition
        partition_cols = {
            definition.period_column: definition.period_of(
                F.col(definition.date_column)
            ),
            BUCKET_COLUMN: definition.bucket_of(F.col("device_id")),
        }
        output_df = (
            self._declared_columns(df).to(definition.schema).withColumns(partition_cols)
        )
        partition_and_date = F.array(
            *(
                F.col(name).cast("string")
                for name in [*partition_cols, definition.date_column]
            )
        )
        observation = Observation()
        with self.writing():
            self.lease.confirm()
            count_before = self.row_count()
            self._note_row_count(None)
            (
                (
                    output_df.hint("rebalance", *partition_cols)
                    if rebalance
                    else output_df
                )
                .observe(
                    observation,
                    F.count("*").alias("rows"),
                    F.collect_set(partition_and_date).alias("places"),
                )
                .sortWithinPartitions(*partition_cols, *definition.file_order)
                .write.option(_STAGING_ID_KEY, secrets.randbits(31))
                .parquet(
                    str(self.location),
                    mode="append",
                    partitionBy=list(partition_cols),
                    compression="zstd",
                )
            )
            count = observation.get["rows"]
            written_partitions = observation.get["places"]
            self._add_partitions(
                {(start, bucket) for start, bucket, _ in written_partitions}
            )
            self._note_row_count(count_before + count)
        return WriteResult(
            count,
            tuple(sorted({date.fromisoformat(day) for *_, day in written_partitions})),
        )

    def _add_partitions(self, partitions: Collection[tuple[str, str]]) -> None:
        period = self.definition.period_column
        for batch in batched(sorted(partitions), _PARTITIONS_PER_STATEMENT):
            specs = " ".join(
                f"PARTITION ({period} = '{start}', {BUCKET_COLUMN} = {bucket})"
                for start, bucket in batch
            )
            self.spark.sql(f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {specs}")

    def insert_new(
        self, df: DataFrame, footprint: Footprint | None = None
    ) -> WriteResult:
        """Insert the rows of ``df`` whose keys are not yet in the table. Keys must be unique within ``df``.

        Existing rows are never updated. Only their keys are read, and only for the batch's partitions and hours.
        Pass the ``footprint`` of ``df``, or of a superset, if it has already been computed.
        """
        keys = list(self.definition.keys)
        date_column = self.definition.date_column
        if footprint is None:
            with cached(df):
                return self.insert_new(df, self.footprint(df))
        if not footprint.rows_per_date:
            return WriteResult(0, ())
        with self.writing():
            if not self._period_folders(footprint.rows_per_date):
                return self.append(df)
            existing_keys_df = self.read_near(footprint).select(*keys, date_column)
            candidates_df = prune_to_candidate_matches(
                existing_keys_df, df, keys, date_column, footprint.rows_per_date
            )
            result = self.append(
                df.join(candidates_df.select(*keys), keys, "left_anti")
            )
            # An application using a different catalog may already have written part of the batch.
            self._add_partitions(self._folders(footprint))
        return result

    def evolve(self, schema: StructType) -> None:
        """Add columns or widen types without rewriting files. Existing rows are null-filled or widened on read."""
        new_types = {field.name: field.dataType.simpleString() for field in schema}
        for field in self.definition.schema:
            old_type = field.dataType.simpleString()
            new_type = new_types.get(field.name)
            if new_type != old_type and (old_type, new_type) not in _TYPE_WIDENINGS:
                raise ValueError(
                    f"can't change {field.name} from {old_type} to {new_type or 'absent'}"
                )
        # Unregister first so that a crash never leaves the catalog with an older schema than the stored definition.
        unregister_event_table(self.spark, self.name)
        self._store_definition(replace(self.definition, schema=schema))
        self._register(find_partitions=True)
