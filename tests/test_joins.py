"""Lookup joins match a plain join with both the broadcast and salted strategies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    collect_rows,
)
from wattshed.operators import joins
from wattshed.plans import (
    derivations,
    derivations_sql,
    fleet,
    fleet_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
)


@pytest.fixture
def nothing_fits(monkeypatch, set_conf):
    """Disable broadcast joins and treat every frequent key as a hot key."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def skewed_tables(spark):
    """Return a skewed DataFrame (1/3 one hot key, 1/6 null keys) and a lookup table missing some keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 1000 END AS key"
    skewed_df = spark.range(6000, numPartitions=32).selectExpr(key_expr)
    return skewed_df, spark.range(900).selectExpr("int(id) AS key", "-id AS detail")


def test_small_lookup_table_is_broadcast(spark):
    skewed_df, lookup_df = skewed_tables(spark)
    assert "BroadcastHashJoin" in physical_plan(
        joins.lookup_join(skewed_df, lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, nothing_fits, how):
    skewed_df, lookup_df = skewed_tables(spark)
    result = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in physical_plan(result)
    assert_rows(result, collect_rows(skewed_df.join(lookup_df, "key", how)))


def test_salting_spreads_hot_key_across_partitions(spark, nothing_fits, set_conf):
    set_conf("spark.sql.shuffle.partitions", "24")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df, lookup_df = skewed_tables(spark)
    partition_counts = (
        joins.lookup_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts.collect()) < 6000 / 10


def test_merge_pruning_keeps_full_partition_only_for_dense_dates(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 5)
    target_df = spark.range(400).selectExpr(
        "id", "date_from_unix_date(int(id div 100)) AS day"
    )
    batch_df = target_df.filter("id IN (1, 2, 101) OR id BETWEEN 300 AND 350")
    result = joins.prune_to_candidate_matches(
        target_df, batch_df, ["id"], "day", joins.rows_per_date(batch_df, "day")
    )
    assert_rows(result.select("id"), [(key,) for key in (1, 2, 101, *range(300, 400))])


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", "é" * 600),
        ("array<double>", [0.0] * 200),
        ("array<string>", ["x" * 1200]),
        ("struct<text: string>", {"text": "x" * 1200}),
    ],
)
def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch, kind, value):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(make_df(spark, f"value {kind}", [(None,)]))
    assert not joins.fits_broadcast(make_df(spark, f"value {kind}", [(value,)]))


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (derivations.attach_device_config, derivations_sql.ATTACH_DEVICE_CONFIG),
        (loading.merge_insert_new, loading_sql.MERGE_INSERT_NEW),
        (monitoring.ignored_corrections, monitoring_sql.IGNORED_CORRECTIONS),
        (monitoring.reporting_gaps, monitoring_sql.REPORTING_GAPS),
        (fleet.meter_hierarchy, fleet_sql.METER_HIERARCHY),
        (fleet.submeter_energy_rollup, fleet_sql.SUBMETER_ENERGY_ROLLUP),
        (fleet.device_identity_groups, fleet_sql.DEVICE_IDENTITY_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plans_match_sql_with_broadcast_disabled(
    spark, nothing_fits, awkward_dir, plan, sql
):
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, sql)
