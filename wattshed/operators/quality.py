"""Data quality checks on records that pass validation. These only report issues and never drop data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions import json_lines
from wattshed.functions.time import HOUR, utc_date
from wattshed.operators.cleaning import filter_valid_records
from wattshed.operators.dedupe import first_per_key
from wattshed.operators.joins import (
    lookup_join,
    prune_to_candidate_matches,
    rows_per_date,
)
from wattshed.operators.timeline import as_spans, find_runs
from wattshed.schemas import MEASURE_COLUMNS, POWER, RAW_READING_SCHEMA, READING_KEY
from wattshed.session import configure
from wattshed.workspace import materialize


class QualityRule(NamedTuple):
    """A SQL failure predicate, evaluated on rows where every column in ``uses`` is non-null."""

    uses: tuple[str, ...]
    fails: str


# Expected ranges for a healthy meter on a 60 Hz grid.
METER_RULES = {
    "frequency": QualityRule(
        ("frequency_a",), "frequency_a NOT BETWEEN 59.9D AND 60.1D"
    ),
    "power_factor": QualityRule(
        ("power_factor_a",), "power_factor_a NOT BETWEEN 0 AND 1"
    ),
    "temperature": QualityRule(("temperature",), "temperature NOT BETWEEN 30 AND 50"),
    "current": QualityRule(("current_a",), "current_a < 0"),
    "phase_sum": QualityRule(
        (POWER, "active_power_a", "active_power_b", "active_power_c"),
        f"abs({POWER} - (active_power_a + active_power_b + active_power_c)) > 0.025D",
    ),
    "empty": QualityRule((), f"coalesce({', '.join(MEASURE_COLUMNS)}) IS NULL"),
}

# Maps Spark type name prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def count_rule_failures(
    silver: DataFrame, rules: Mapping[str, QualityRule] = METER_RULES
) -> DataFrame:
    """Count checked and failed rows per date and rule in a single scan."""

    def build_rule_counts(name: str, rule: QualityRule) -> Column:
        is_applicable = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in rule.uses) or "true"
        )
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(is_applicable).alias("checked_rows"),
            F.count_if(is_applicable & F.expr(rule.fails)).alias("failed_rows"),
        )

    counts = F.array(*(build_rule_counts(name, rule) for name, rule in rules.items()))
    return (
        silver.groupBy("measured_date")
        .agg(counts.alias("tallies"))
        .select("measured_date", F.inline("tallies"))
    )


def find_stuck_power_runs(
    silver: DataFrame, min_readings: int = 5, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of identical non-zero power per device, which indicate a stuck sensor rather than a real load."""
    readings = silver.filter(F.col(POWER).isNotNull()).select(
        "device_id", "measured_at", F.col(POWER).alias("power_w")
    )
    spans = as_spans(readings, "measured_at", count="reading_count")
    is_stuck = (F.col("reading_count") >= min_readings) & (F.col("power_w") != 0)
    stuck_runs = find_runs(
        spans,
        ["device_id"],
        max_gap,
        {"reading_count": F.sum},
        label="power_w",
        having=is_stuck,
    )
    return stuck_runs.select(
        "device_id", "started_at", "ended_at", "power_w", "reading_count"
    )


def prune_silver_to_readings(silver: DataFrame, readings: DataFrame) -> DataFrame:
    """Prune Silver to a superset of the rows whose key is in ``readings``."""
    batch = readings.withColumn("measured_date", utc_date("measured_at"))
    return prune_to_candidate_matches(
        silver,
        batch,
        READING_KEY,
        "measured_date",
        rows_per_date(batch, "measured_date"),
    )


def find_ignored_corrections(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Find feed records whose measures differ from the version retained by deduplication.

    The retained version is the existing Silver row, or otherwise the first record in the feed.
    Only the feed's event dates are read from Silver, and only duplicate keys are compared.
    """
    keys = list(READING_KEY)
    measures = F.expr(f"array({', '.join(MEASURE_COLUMNS)})")
    incoming = filter_valid_records(feed).select(
        "record_id", *keys, measures.alias("offered")
    )
    existing = prune_silver_to_readings(silver, incoming).select(
        *keys, measures.alias("stored")
    )
    retained = (
        first_per_key(incoming, keys, "record_id", last_record_id=F.max("record_id"))
        .join(existing, keys, "left")
        .filter("stored IS NOT NULL OR last_record_id > record_id")
        .selectExpr(
            *keys,
            "if(stored IS NULL, 'feed', 'silver') AS kept_in",
            "coalesce(stored, offered) AS kept",
        )
    )
    power_index = MEASURE_COLUMNS.index(POWER)
    change_flags = F.zip_with("kept", "offered", lambda old, new: ~old.eqNullSafe(new))
    return (
        lookup_join(incoming, materialize(retained), keys)
        .select(
            "record_id",
            *keys,
            "kept_in",
            F.size(F.array_remove(change_flags, False)).alias("changed_measures"),
            F.col("kept")[power_index].alias("kept_power_w"),
            F.col("offered")[power_index].alias("offered_power_w"),
        )
        .filter("changed_measures > 0")
        .distinct()
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, with counts and first and last delivery times."""
    configure(lines.sparkSession)
    payload = F.col("payload")
    objects = lines.filter(json_lines.is_single_object(payload))
    fields = objects.select(
        "delivered_at",
        F.explode(F.try_parse_json(payload).try_cast("map<string,variant>")),
    )
    by_spark_type = fields.groupBy(
        "key", F.schema_of_variant("value").alias("spark_type")
    ).agg(
        F.count("*").alias("lines"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    json_type = F.coalesce(
        *(
            F.when(F.col("spark_type").startswith(prefix), name)
            for prefix, name in _JSON_TYPES.items()
        ),
        F.lit("number"),
    )
    profile = by_spark_type.groupBy(
        F.col("key").alias("field_name"), json_type.alias("json_type")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.min("first").alias("first_delivered_at"),
        F.max("last").alias("last_delivered_at"),
    )
    return profile.withColumn(
        "in_schema", F.col("field_name").isin(RAW_READING_SCHEMA.names)
    )
