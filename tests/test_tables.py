"""Tests for table storage: partitioning, pruning, schema evolution, versioning and temporary storage."""

from __future__ import annotations

import csv
import math
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tests.support import (
    assert_rows,
    make_df,
    local_path,
    physical_plan,
    reading,
    make_silver_df,
    utc,
)
from wattshed.jobs import refresh, upkeep
from wattshed.schemas import REGISTRY_SCHEMA, SILVER_READING_SCHEMA, with_field_types
from wattshed.sources import footprint, registry_csv, revised_table
from wattshed.sources.event_table import (
    SILVER_DEFINITION,
    EventTable,
    PartitionLayout,
    get_external_table_name,
)
from wattshed.sources.formats import LOSSLESS_OPTIONS
from wattshed.sources.revised_table import VersionedTable
from wattshed.workspace import materialize

DAYS = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]


@pytest.fixture
def silver(spark, lake) -> EventTable:
    table = lake.silver()
    rows = [
        reading(device, f"{day} 10:00", 60.0, voltage_a=220.0, timezone=-3)
        for device in range(40)
        for day in DAYS
    ]
    table.append(make_silver_df(spark, *rows))
    return table


def list_data_files(table) -> set:
    return set(local_path(table.location).rglob("*.parquet"))


def test_silver_has_one_zstd_file_per_date_and_bucket(silver):
    partitions = sorted("/".join(file.parts[-3:-1]) for file in list_data_files(silver))
    assert partitions == [
        f"measured_date={day}/device_bucket={bucket}"
        for day in DAYS
        for bucket in range(8)
    ]
    assert (
        pq.read_metadata(list_data_files(silver).pop())
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
    assert silver.read().schema == SILVER_READING_SCHEMA


def test_sql_schema_matches_declared_schema(spark, silver):
    assert spark.sql(f"SELECT * FROM {silver.name}").schema == SILVER_READING_SCHEMA


def test_reads_and_merges_prune_date_and_bucket_partitions(spark, lake, silver):
    (bucket,) = (
        spark.table(get_external_table_name(silver.name))
        .filter("device_id = 7")
        .select("device_bucket")
        .first()
    )
    for file in list_data_files(silver):
        if file.parts[-3:-1] != (f"measured_date={DAYS[1]}", f"device_bucket={bucket}"):
            file.write_text("made-up damage, so that opening this file fails the test")
    for devices in ([7], make_df(spark, "device_id int", [(7,), (7,)])):
        assert_rows(
            silver.read_devices(devices, DAYS[1], DAYS[1]).select(
                "device_id", "measured_date"
            ),
            [(7, DAYS[1])],
        )

    late_df = make_silver_df(
        spark, reading(7, f"{DAYS[1]} 10:00"), reading(7, f"{DAYS[1]} 10:01", 180.0)
    )
    assert silver.insert_new(late_df) == (1, (DAYS[1],)) and silver.row_count() == 121
    lake.deploy()
    hourly_df = lake.views.query(
        f"SELECT kwh FROM v_hourly_energy WHERE device_id = 7 AND measured_date = '{DAYS[1]}'"
    )
    assert_rows(hourly_df, [(0.12,)])


def test_merge_pushes_down_batch_time_range(spark, silver):
    scan_df = silver.read_near(
        silver.footprint(make_silver_df(spark, reading(7, f"{DAYS[1]} 11:00")))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(measured_at.*LessThan\(measured_at",
        physical_plan(scan_df),
    )
    assert (
        all(str(DAYS[1]) in file for file in scan_df.inputFiles()) and scan_df.isEmpty()
    )


def test_footprint_limits_time_ranges_by_merging_shortest_gaps(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(footprint, "MAX_TIME_RANGES", 2)
    last_second = F.timestamp_seconds(3600 * F.col("id") + 3599)
    hours_df = spark.range(-30, 30).withColumns(
        {"device_id": F.lit(1), "measured_at": last_second}
    )
    covered_df = hours_df.filter(
        lake.silver()
        .footprint(hours_df.filter("id IN (-1, 0, 2, 23, 25)"))
        .covers("measured_at")
    )
    assert_rows(
        covered_df.select("id"), [(hour,) for hour in (-1, 0, 1, 2, 23, 24, 25)]
    )


def test_row_count_is_recomputed_after_failed_write(spark, silver):
    with pytest.raises(PySparkException):
        silver.append(
            silver.read().withColumn("timezone", F.expr("int(raise_error('lost'))"))
        )
    list_data_files(silver).pop().unlink()
    assert silver.row_count() == silver.read().count() < 120


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "1L AS device_id",
        "timestamp_seconds(id) AS measured_at",
        "DATE'1970-01-01' AS measured_date",
    )
    table = lake.silver()
    assert table.append(skewed_df.to(SILVER_READING_SCHEMA)).rows == 40_000
    assert len(list_data_files(table)) >= 4


def test_schema_evolution_rewrites_no_files_and_survives_catalog_teardown(
    spark, lake, silver
):
    old_files = list_data_files(silver)
    widened_schema = with_field_types(
        SILVER_READING_SCHEMA, timezone=LongType(), thd_voltage=DoubleType()
    )
    silver.evolve(widened_schema)
    assert list_data_files(silver) == old_files
    lake.tear_down()
    lake.silver().append(
        make_df(
            spark,
            widened_schema,
            [reading(1, "2024-01-30 11:00", timezone=2**40, thd_voltage=2.5)],
        )
    )
    assert_rows(
        spark.table(silver.name).select("timezone", "thd_voltage").distinct(),
        [(-3, None), (2**40, 2.5)],
    )


def test_schema_evolution_rejects_narrowed_types_and_dropped_columns(lake):
    for schema in (
        with_field_types(SILVER_READING_SCHEMA, device_id=IntegerType()),
        SILVER_READING_SCHEMA[:-1],
    ):
        with pytest.raises(ValueError, match="can't change"):
            lake.silver().evolve(schema)


def test_rejects_existing_table_name_with_different_location(spark, lake):
    with pytest.raises(ValueError, match="already exists"):
        EventTable(spark, lake.silver().name, lake.path("elsewhere"))


def test_copy_to_layout_preserves_rows_and_deduplicates_later_inserts(lake, silver):
    for _ in range(2):
        upkeep.copy_to_layout(
            silver, *lake.address("monthly"), PartitionLayout("month", 2)
        )
    migrated = lake.table("monthly", SILVER_DEFINITION)
    assert {file.parts[-3] for file in list_data_files(migrated)} == {
        "measured_month=2024-01-01",
        "measured_month=2024-02-01",
    }
    assert migrated.read().exceptAll(silver.read()).isEmpty()
    assert migrated.read([DAYS[1]]).count() == 40
    assert migrated.insert_new(silver.read()).rows == 0


def test_refresh_writes_only_changed_rows(spark, lake, silver):
    summary = refresh.daily_summary_table(spark, lake.path("summary"))
    refresh.refresh_daily_summary(summary, silver)
    silver.append(
        make_silver_df(spark, reading(3, "2024-01-30 11:00", 120.0, voltage_a=230.0))
    )
    for _ in range(2):
        refresh.refresh_daily_summary(summary, silver, [DAYS[0]])
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in local_path(summary.path).rglob("*.parquet")
        )
        == 121
    )
    changed_df = summary.read().filter("measurement_count > 1")
    assert_rows(changed_df, [(3, DAYS[0], 220.0, 225.0, 230.0, 120.0, 0.003, 2, None)])


def test_upserts_are_merged_and_compacted(spark, lake, monkeypatch):
    monkeypatch.setattr(revised_table, "MAX_PENDING_UPSERTS", 2)
    table = VersionedTable(spark, lake.path("table"), ["key"])
    expected = {}
    for step in range(5):
        changes = {step: step, step + 1: None}
        table.upsert(make_df(spark, "key int, value int", changes.items()))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert [folder.name.rpartition("-")[2] for folder in table.superseded()] == [
        "full",
        *["changes"] * 3,
    ]


def test_failed_write_preserves_previous_version(spark, lake):
    table = VersionedTable(spark, lake.path("table"))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4, numPartitions=4).selectExpr(
                "if(id < 3, id, raise_error('lost')) AS id"
            )
        )
    assert_rows(table.read(), [(0,)])
    table.replace(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])


@pytest.mark.parametrize("file_format", LOSSLESS_OPTIONS)
def test_export_round_trips_and_overwrites_only_same_name(spark, lake, file_format):
    rows = [
        (' a,"b"\r\n', 0.1 + 0.2, utc("2024-01-30 10:00:00.000001")),
        ("", math.nan, None),
        (None, None, None),
    ]
    make_df(
        spark, "text string, number double, at timestamp", rows
    ).createOrReplaceTempView("odd_values")
    lake.deploy()
    other_df = lake.export("SELECT 1 AS one", "other", file_format)
    lake.export("SELECT * FROM v_fleet_daily_rollup", "answer")
    assert_rows(lake.export("SELECT * FROM odd_values", "answer", file_format), rows)
    assert_rows(other_df, [(1,)])


def test_spark_and_pyarrow_read_only_latest_successful_export(spark, lake):
    lake.deploy()
    for start in (0, 10):
        lake.export(f"SELECT id FROM range({start}, {start + 2})", "answer")
    with pytest.raises(PySparkException):
        lake.export(
            "SELECT if(id < 3, id, raise_error('lost')) AS id FROM range(4)", "answer"
        )
    folder = local_path(lake.results.folder("answer"))
    for actual in (spark.read.parquet(str(folder)), pq.read_table(folder)):
        assert_rows(actual, [(10,), (11,)])


def test_save_does_not_overwrite_non_export_directory(spark, lake):
    (lake.results.folder("notes") / "mine.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        lake.results.save("notes", spark.range(1), "csv", utc("2024-01-30"))


def test_export_rejects_path_traversal_in_result_name(lake):
    with pytest.raises(ValueError, match="result name"):
        lake.export("SELECT 1", "../silver")


def test_registry_export_is_readable_by_stdlib_csv(spark, tmp_path):
    device = {
        "id": 1,
        "serial": " 007 ",
        "title": 'a "b",\r\nc\\',
        "last_change": utc("2024-01-30 10:00:00.000001"),
    }
    registry_csv.write_registry(
        make_df(spark, REGISTRY_SCHEMA, [device]).coalesce(1), str(tmp_path / "export")
    )
    with next(tmp_path.glob("export/*.csv")).open(newline="", encoding="utf-8") as file:
        (record,) = csv.DictReader(file)
    expected = device | {"id": "1", "last_change": "2024-01-30T10:00:00.000001+00:00"}
    assert list(record.items()) == list(
        (dict.fromkeys(REGISTRY_SCHEMA.names, "") | expected).items()
    )


def test_read_registry_parses_stdlib_csv_and_drops_malformed_records(spark, tmp_path):
    valid_record = dict.fromkeys(REGISTRY_SCHEMA.names) | {
        "id": 1,
        "title": "two\nlines",
        "status": "n/d",
        "is_critical": True,
    }
    fields = list(valid_record.values())
    with (tmp_path / "devices.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                REGISTRY_SCHEMA.names,
                fields,
                fields[:-1],
                [*fields, 0],
                ["x", *fields[1:]],
            ]
        )
    devices_df = registry_csv.read_registry(spark, str(tmp_path), line_separator="\r\n")
    assert_rows(
        devices_df.select("id", "title", "status", "is_critical"),
        [(1, "two\nlines", None, True)],
    )


def test_malformed_csv_record_is_dropped_without_affecting_next_record(spark):
    valid_record = "7" + "," * (len(REGISTRY_SCHEMA) - 1)
    # Synthetic malformed records.
    malformed = [
        "",
        "\n",
        '1,"unclosed',
        '1,a"b"c',
        "," * 30_000,
        f"1,{chr(0xFFFF)},x",
        "#1",
        "1" * 100_000,
    ]
    records_df = make_df(
        spark,
        "csv_text string",
        [(text,) for record in malformed for text in (record, valid_record)],
    )
    assert_rows(
        registry_csv.parse_records(records_df.coalesce(1)).select("id", "serial"),
        [(7, None)] * len(malformed),
    )


@pytest.mark.parametrize(
    "serial",
    ['a,"' * 50_000, "a\uffff\ufdd01\ufdd0\uffff0"],
    ids=["long", "noncharacters"],
)
def test_csv_parsing_preserves_long_fields_and_noncharacters(spark, serial):
    record = '7,"' + serial.replace('"', '""') + '"' + "," * (len(REGISTRY_SCHEMA) - 2)
    assert_rows(
        registry_csv.parse_records(
            make_df(spark, "csv_text string", [(record,)])
        ).select("serial"),
        [(serial,)],
    )


def test_audit_history_rebuild_is_idempotent(lake, silver):
    for _ in range(2):
        lake.audit.rebuild_from(silver.read())
    assert_rows(
        lake.audit.history("total_records").select("total_records"),
        [(120,), (80,), (40,)],
        ordered=True,
    )


def test_materialize_uses_session_checkpoint_dir(spark, set_conf, tmp_path):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_workspace_remove_rejects_root_and_outside_paths(lake):
    for path in (lake.workspace.root, lake.workspace.root / "inner/../../other"):
        with pytest.raises(ValueError, match="outside the workspace"):
            lake.workspace.remove(path)
