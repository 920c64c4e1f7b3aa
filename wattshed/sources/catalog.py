"""Helpers for safely using caller-supplied names and paths in DDL."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def identifier(name: str) -> str:
    """Validate and quote an optionally qualified name. Each part may contain only letters, digits and underscores."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid catalog name")
    return ".".join(f"`{part}`" for part in name.split("."))


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it doesn't exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(name)} LOCATION {string_literal(location)}"
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog if it exists. Data files are not deleted."""
    if spark.catalog.tableExists(identifier(name)):
        table_type = spark.catalog.getTable(identifier(name)).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"{name} is not an external table, so dropping it would delete its data"
            )
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {identifier(name)}"
        )
