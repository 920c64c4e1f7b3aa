"""Publishing the Gold summaries as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import gold
from wattshed.sources.catalog import create_namespace, identifier

HOURLY_VIEW = "v_hourly_energy"
DAILY_VIEW = "v_daily_device_summary"
FLEET_VIEW = "v_fleet_daily_rollup"

# In dependency order: each view comes after those it reads from.
VIEW_NAMES = (HOURLY_VIEW, DAILY_VIEW, FLEET_VIEW)


class GoldViews:
    """The Gold views in ``namespace``. They are not materialised, so they always reflect current Silver data."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        self.location = location

    def _identifier(self, view: str) -> str:
        return identifier(f"{self.namespace}.{view}")

    def publish(self, silver_table: str) -> None:
        """Create the namespace if it doesn't exist, then create or replace the views."""
        create_namespace(self.spark, self.namespace, self.location)
        queries = {
            HOURLY_VIEW: gold.HOURLY.sql(identifier(silver_table)),
            DAILY_VIEW: gold.DAILY.sql(identifier(silver_table)),
            FLEET_VIEW: gold.FLEET.sql(self._identifier(DAILY_VIEW)),
        }
        for view, query in queries.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._identifier(view)} AS {query}"
            )

    def published(self) -> list[str]:
        """Return the names of the Gold views that exist in the catalog."""
        return [
            view
            for view in VIEW_NAMES
            if self.spark.catalog.tableExists(self._identifier(view))
        ]

    def drop(self) -> None:
        """Drop all published views."""
        for view in reversed(self.published()):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._identifier(view)}")

    def query(self, sql: str) -> DataFrame:
        """Run SQL in the Gold namespace, so that it can use unqualified view names."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(identifier(self.namespace))
        try:
            return self.spark.sql(sql)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)
