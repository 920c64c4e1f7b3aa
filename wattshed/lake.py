"""A data lake deployment: the storage locations and catalog names of its layers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.files import StoragePath
from wattshed.functions.time import utc_now
from wattshed.jobs.load import (
    LOOKBACK_HOURS,
    LoadReport,
    run_with_audit,
    backfill,
    load_hours,
    merge_lines,
)
from wattshed.jobs.views import GoldViews
from wattshed.session import configure
from wattshed.sources.audit import AuditLog
from wattshed.sources.bronze import BronzeLayer, HourRange
from wattshed.sources.catalog import unregister_table
from wattshed.sources.event_table import (
    SILVER_DEFINITION,
    EventTable,
    TableDefinition,
    unregister_event_table,
)
from wattshed.sources.results import ResultStore
from wattshed.streaming.ingest import consume_bronze_files
from wattshed.workspace import Workspace

SILVER_TABLE = "instantaneous_measurements"


class Lake:
    """A data lake with ``landing``, ``silver``, ``gold``, ``audit`` and ``results`` directories under ``root``.

    Pass ``landing`` if Bronze is delivered elsewhere. Every load holds Silver's write lease while it runs,
    quarantines rejected lines unless ``file_rejects`` is False, and appends one row to the audit log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_namespace: str = "silver",
        gold_namespace: str = "gold",
        silver_table: str = SILVER_TABLE,
        landing: str | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = configure(spark)
        self.root = StoragePath(spark, root).qualified()
        self.clock = clock
        self.silver_namespace = silver_namespace
        self.silver_table = silver_table
        self.landing = landing or self.path("landing")
        self.bronze = BronzeLayer(spark, self.landing)
        self.views = GoldViews(spark, gold_namespace, self.path("gold"))
        self.results = ResultStore(spark, self.path("results"))
        self.audit = AuditLog(spark, self.path(f"audit/{silver_table}"))
        self.audit_table = f"{silver_namespace}.{silver_table}_history"

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return str(self.root / relative_path)

    def address(self, table_name: str) -> tuple[str, str]:
        """Return the catalog name and storage location of a Silver table."""
        return f"{self.silver_namespace}.{table_name}", self.path(
            f"silver/{table_name}"
        )

    def table(self, table_name: str, definition: TableDefinition) -> EventTable:
        """Open a Silver table, creating it if it doesn't exist."""
        return EventTable(self.spark, *self.address(table_name), definition, self.clock)

    def silver(self) -> EventTable:
        """Open the Silver readings table, creating it if it doesn't exist."""
        return self.table(self.silver_table, SILVER_DEFINITION)

    def _commit(
        self, now: datetime, load_fn: Callable[[EventTable], LoadReport]
    ) -> LoadReport:
        silver = self.silver()
        report = run_with_audit(silver, self.audit, now, lambda: load_fn(silver))
        self.audit.register(self.audit_table)
        return report

    def load(
        self,
        now: datetime | None = None,
        lookback_hours: int = LOOKBACK_HOURS,
        file_rejects: bool = True,
    ) -> LoadReport:
        """Run the incremental Bronze-to-Silver load once."""
        now = now or self.clock()
        return self.load_hours(
            HourRange.lookback(now, lookback_hours), now, file_rejects
        )

    def load_hours(
        self, hours: HourRange, now: datetime, file_rejects: bool = True
    ) -> LoadReport:
        """Load a range of delivery hours, e.g. to replay a past run."""
        return self._commit(
            now,
            lambda silver: load_hours(self.bronze, silver, hours, now, file_rejects),
        )

    def backfill(
        self,
        now: datetime | None = None,
        hours: HourRange | None = None,
        file_rejects: bool = True,
    ) -> LoadReport:
        """Load ``hours`` (all of Bronze by default). If receipts exist, keep each reading's earliest delivery."""
        now = now or self.clock()
        return self._commit(
            now, lambda silver: backfill(self.bronze, silver, now, hours, file_rejects)
        )

    def _follow(
        self,
        process_batch: Callable[[DataFrame], object],
        every: timedelta | None = None,
    ) -> StreamingQuery:
        return consume_bronze_files(
            self.bronze,
            process_batch,
            self.path(f"checkpoints/{self.silver_table}"),
            every,
        )

    def catch_up(
        self, now: datetime | None = None, file_rejects: bool = True
    ) -> LoadReport:
        """Stream all Bronze files added since the last checkpoint as a single commit, then stop."""
        now, reject_sink = now or self.clock(), self.bronze if file_rejects else None

        def load_backlog(silver: EventTable) -> LoadReport:
            reports = []
            self._follow(
                lambda df: reports.append(merge_lines(df, silver, now, reject_sink))
            ).awaitTermination()
            return LoadReport.total(reports)

        return self._commit(now, load_backlog)

    def stream(self, every: timedelta, file_rejects: bool = True) -> StreamingQuery:
        """Like ``catch_up``, but keep running and commit any new files at the trigger interval ``every``."""

        def commit_batch(df: DataFrame) -> None:
            now = self.clock()
            self._commit(
                now,
                lambda silver: merge_lines(
                    df, silver, now, self.bronze if file_rejects else None
                ),
            )

        self.silver()
        return self._follow(commit_batch, every)

    def deploy(self) -> None:
        """Register Silver, its audit history and the Gold views in the catalog. This is idempotent."""
        self.views.publish(self.silver().name)
        self.audit.register(self.audit_table)

    def export(
        self,
        sql: str,
        name: str,
        file_format: str = "parquet",
        now: datetime | None = None,
    ) -> DataFrame:
        """Query the Gold views, save the result as ``name`` (replacing any previous one), and read it back."""
        export_path = self.results.folder(name)
        self.results.save(name, self.views.query(sql), file_format, now or self.clock())
        return self.results.read(export_path)

    def tear_down(self) -> None:
        """Drop the views, then the tables, from the catalog. Data files are kept, so ``deploy`` can restore them."""
        self.views.drop()
        unregister_event_table(self.spark, self.address(self.silver_table)[0])
        unregister_table(self.spark, self.audit_table)


class ScratchLake(Lake):
    """An empty lake in a new workspace, for working on a copy of the data. Uses unique namespaces by default."""

    def __init__(
        self,
        spark: SparkSession,
        silver_namespace: str | None = None,
        gold_namespace: str | None = None,
        silver_table: str = SILVER_TABLE,
    ):
        self.workspace = Workspace(spark)
        root = str(self.workspace.root)
        token = self.workspace.token
        namespaces = (
            silver_namespace or f"silver_{token}",
            gold_namespace or f"gold_{token}",
        )
        super().__init__(spark, root, *namespaces, silver_table)
