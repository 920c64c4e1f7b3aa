"""Bronze-to-Silver load jobs.

A load rereads a window of delivery hours and inserts only the keys missing from Silver. Loads are
therefore idempotent, windows can overlap, and late-arriving readings of any age are accepted if they
were delivered within the window. A load fails if another one is already writing to the same table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from wattshed.functions.time import utc_now
from wattshed.operators import cleaning
from wattshed.operators.heartbeats import clean_heartbeats
from wattshed.schemas import (
    HEARTBEAT_SCHEMA,
    HEARTBEAT_KEY,
    to_raw_schema,
    with_field_types,
)
from wattshed.sources.audit import AuditLog
from wattshed.sources.bronze import BronzeLayer, HourRange
from wattshed.sources.event_table import EventTable, TableDefinition
from wattshed.sources.footprint import Footprint
from wattshed.workspace import cached

LOOKBACK_HOURS = 6

HEARTBEAT_TABLE_DEFINITION = TableDefinition(
    with_field_types(HEARTBEAT_SCHEMA, sync_date=DateType()), HEARTBEAT_KEY, "sync_date"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts and affected dates for a load.

    ``rows_read`` includes malformed and duplicate lines. ``rows_clean`` counts distinct valid keys, whether
    new or already stored, and ``event_dates`` lists their dates. ``changed_dates`` lists the dates with inserts.
    """

    rows_read: int
    rows_clean: int
    rows_inserted: int
    event_dates: tuple[date, ...]
    changed_dates: tuple[date, ...]

    @classmethod
    def total(cls, reports: Sequence[LoadReport]) -> LoadReport:
        """Combine per-batch reports into a single report."""
        return cls(
            sum(report.rows_read for report in reports),
            sum(report.rows_clean for report in reports),
            sum(report.rows_inserted for report in reports),
            tuple(sorted({day for report in reports for day in report.event_dates})),
            tuple(sorted({day for report in reports for day in report.changed_dates})),
        )

    def figures(self) -> dict[str, int]:
        """Return the load metrics, keyed by their audit log names."""
        return {
            "rows_read": self.rows_read,
            "rows_clean": self.rows_clean,
            "added_records": self.rows_inserted,
            "changed_dates": len(self.changed_dates),
        }


def merge_records(
    records_df: DataFrame,
    silver: EventTable,
    now: datetime,
    sequence: str | None = None,
    on_rejects: Callable[[], None] | None = None,
) -> LoadReport:
    """Validate and deduplicate raw records, then insert the new ones with ``now`` as their load timestamp.

    The input is read and parsed once: the counts, the footprint and the insert share one cached batch.
    ``on_rejects`` is called after the insert if any record failed validation.
    """
    with silver.writing(), cached(
        cleaning.dedupe_with_counts(records_df, sequence)
    ) as batch_df:
        counts = cleaning.compute_validation_counts(
            batch_df, *silver.footprint_measures()
        )
        counts = counts.withColumnsRenamed(
            {"measured_date": "day", "rows_clean": "rows"}
        ).collect()
        footprint = Footprint(row for row in counts if row.rows)
        write_result = silver.insert_new(
            cleaning.derive_silver_columns(cleaning.drop_null_keys(batch_df), now),
            footprint,
        )
        if on_rejects and not all(row.rows for row in counts):
            on_rejects()
    rows_read = sum(row.rows_read for row in counts)
    rows_clean = sum(row.rows for row in counts)
    log.info(
        "%s: read %d, clean %d, inserted %d",
        silver.name,
        rows_read,
        rows_clean,
        write_result.rows,
    )
    return LoadReport(
        rows_read,
        rows_clean,
        write_result.rows,
        tuple(footprint.rows_per_date),
        write_result.dates,
    )


def merge_lines(
    lines_df: DataFrame,
    silver: EventTable,
    now: datetime,
    reject_sink: BronzeLayer | None = None,
) -> LoadReport:
    """Parse JSON lines with the table's current schema and load them with ``merge_records``.

    Pass the Bronze layer the lines came from as ``reject_sink`` to quarantine rejected lines in its error area.
    """
    records_df = cleaning.parse_lines(
        lines_df.select("payload"), to_raw_schema(silver.definition.schema)
    ).drop("payload")
    return merge_records(
        records_df,
        silver,
        now,
        on_rejects=reject_sink and partial(reject_sink.file_rejects, lines_df),
    )


def load_hours(
    bronze: BronzeLayer,
    silver: EventTable,
    hours: HourRange | None,
    now: datetime,
    file_rejects: bool = False,
) -> LoadReport:
    """Load the given delivery hours, or all if None. If new rows share a key, an arbitrary one is kept intact."""
    return merge_lines(
        bronze.lines(hours), silver, now, bronze if file_rejects else None
    )


def backfill(
    bronze: BronzeLayer,
    silver: EventTable,
    now: datetime,
    hours: HourRange | None = None,
    file_rejects: bool = False,
) -> LoadReport:
    """Load ``hours`` (all of Bronze by default), keeping each key's earliest delivery as incremental loads would.

    Delivery order comes from the receipts. If there are none, the order is unknown and the receipt join is skipped.
    """
    if not bronze.receipts_path.exists():
        return load_hours(bronze, silver, hours, now, file_rejects)
    records_df = bronze.sequenced_records(
        hours, to_raw_schema(silver.definition.schema)
    )
    on_rejects = (
        (lambda: bronze.file_rejects(bronze.lines(hours))) if file_rejects else None
    )
    return merge_records(records_df, silver, now, "sequence", on_rejects)


def run_with_audit(
    silver: EventTable,
    audit: AuditLog | None,
    now: datetime,
    load_fn: Callable[[], LoadReport],
) -> LoadReport:
    """Run a load and record its commit in the audit log, even if empty, while holding Silver's write lease."""
    with silver.writing():
        report = load_fn()
        if audit:
            audit.record(now, total_records=silver.row_count(), **report.figures())
    return report


def run_load(
    spark: SparkSession,
    bronze_path: str,
    table_name: str,
    location: str,
    lookback_hours: int = LOOKBACK_HOURS,
    now: datetime | None = None,
    audit: AuditLog | None = None,
    file_rejects: bool = False,
) -> LoadReport:
    """Run the scheduled incremental load. Silver is created first, so it exists even when Bronze is empty."""
    now = now or utc_now()
    bronze = BronzeLayer(spark, bronze_path)
    silver = EventTable(spark, table_name, location)
    hours = HourRange.lookback(now, lookback_hours)
    return run_with_audit(
        silver,
        audit,
        now,
        partial(load_hours, bronze, silver, hours, now, file_rejects),
    )


def load_heartbeats(records_df: DataFrame, table: EventTable) -> int:
    """Insert new heartbeats into a table defined by ``HEARTBEAT_TABLE_DEFINITION`` and return the number inserted."""
    footprint = table.footprint(cleaning.drop_null_keys(records_df, HEARTBEAT_KEY))
    return table.insert_new(clean_heartbeats(records_df), footprint).rows
