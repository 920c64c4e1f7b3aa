"""Tests for compaction and retention."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    make_lines_df,
    local_path,
    reading,
    collect_rows,
    make_silver_df,
    utc,
)
from wattshed.files import StoragePath
from wattshed.functions.time import DAY, utc_now
from wattshed.jobs import compaction, retention, upkeep
from wattshed.lake import Lake
from wattshed.sources.revised_table import VersionedTable

TODAY = date(2024, 1, 30)


@pytest.fixture
def fragmented(spark, lake):
    """Return a single-device Silver table with files of 2, 3, 4 and 5 rows for both yesterday and today."""
    silver = lake.silver()
    for size in range(2, 6):
        rows = [
            reading(1, f"2024-01-{day} 0{size}:0{n}", float(n))
            for day in (29, 30)
            for n in range(size)
        ]
        silver.append(make_silver_df(spark, *rows))
    return silver


def row_counts_by_file(table, day: int) -> dict[str, int]:
    files = local_path(table.location).glob(f"measured_date=2024-01-{day}/*/*.parquet")
    return {file.name: pq.read_metadata(file).num_rows for file in files}


def test_compacts_only_small_files_in_past_date_partitions(spark, fragmented):
    rows = collect_rows(spark.table(fragmented.name))
    yesterday = row_counts_by_file(fragmented, 29)
    today = row_counts_by_file(fragmented, 30)
    assert [compaction.compact(fragmented, TODAY, target_rows=5) for _ in range(2)] == [
        3,
        0,
    ]
    assert Counter(row_counts_by_file(fragmented, 29).values()) == {5: 2, 4: 1}
    assert (
        max(yesterday, key=yesterday.get) in row_counts_by_file(fragmented, 29)
        and row_counts_by_file(fragmented, 30) == today
    )
    assert_rows(spark.table(fragmented.name), rows)


@pytest.mark.parametrize("moves_before_death", [0, 2])
def test_next_writer_completes_interrupted_compaction(
    lake, fragmented, monkeypatch, moves_before_death
):
    rows = collect_rows(fragmented.read())
    original_move = StoragePath.move_to
    allowed_moves = iter(range(moves_before_death))

    def failing_move(source: StoragePath, target: StoragePath) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("a made-up failure")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(StoragePath, "move_to", failing_move)
        compaction.compact(fragmented, TODAY)
    assert set(collect_rows(fragmented.read())) == set(rows)
    assert compaction.compact(lake.silver(), TODAY) == 0
    assert list(row_counts_by_file(fragmented, 29).values()) == [14]
    assert_rows(fragmented.read(), rows)


def test_drop_expired_measures_retention_from_end_of_partition_hour(spark, lake):
    lake.bronze.land_lines(
        make_lines_df(spark, ("2024-01-24 20:59", "old"), ("2024-01-24 21:00", "young"))
    )
    now = utc("2024-01-31 21:00")
    assert upkeep.retention_report(lake.bronze, now).filter("expired").count() == 1
    assert [retention.drop_expired(lake, lake.workspace, now) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(lake.bronze.lines().select("payload"), [("young",)])


def test_retention_period_is_applied_per_storage_area(spark, lake):
    lines_df = make_lines_df(spark, ("2024-01-24 10:00", "PING"))
    lake.bronze.land_lines(lines_df, sequence="line_id")
    lake.bronze.quarantine(lines_df)
    for day in ("2024-01-29", "2024-01-31"):
        lake.results.save("answer", spark.range(1), "csv", utc(day))
    (lake.root / "tmp/deep/note").write_text("scratch")
    os.utime(
        local_path(lake.root) / "tmp/deep/note", (0, utc("2024-01-31").timestamp())
    )

    def count_expired(now: str) -> dict[str, int]:
        return {
            area: len(paths)
            for area, paths in retention.find_expired(lake, utc(now)).items()
            if paths
        }

    assert count_expired("2024-01-31 23:59") == {"bronze": 1}
    assert count_expired("2024-02-01") == dict.fromkeys(
        ["bronze", "receipts", "errors", "results", "tmp"], 1
    )
    assert [
        retention.drop_expired(lake, lake.workspace, utc("2024-02-01"))
        for _ in range(2)
    ] == [5, 0]
    assert lake.results.read(lake.results.folder("answer")).count() == 1


def test_writer_deletes_only_its_own_old_versions_and_retention_deletes_the_rest(
    spark, lake
):
    previous_writer, table = (
        VersionedTable(spark, lake.path("gold/summary")) for _ in range(2)
    )
    for size, writer in enumerate([previous_writer, table, table, table], 1):
        writer.replace(spark.range(size))
    assert [int(folder.name.split("-")[1]) for folder in table.superseded()] == [1, 3]
    assert [
        retention.drop_expired(lake, lake.workspace, utc_now() + days * DAY)
        for days in range(3)
    ] == [0, 2, 0]
    assert table.read().count() == 4


def test_drop_expired_rejects_paths_outside_workspace_or_lake(spark, lake, tmp_path):
    other_lake = Lake(spark, str(tmp_path))
    other_lake.bronze.land_lines(make_lines_df(spark, ("2020-01-01", "precious")))
    with pytest.raises(ValueError, match="outside the workspace"):
        retention.drop_expired(other_lake, lake.workspace, utc("2024-01-31"))
    with pytest.raises(ValueError, match="outside the lake"):
        retention.drop_expired(
            Lake(spark, str(lake.root), landing=other_lake.landing),
            lake.workspace,
            utc("2024-01-31"),
        )
    assert other_lake.bronze.lines().count() == 1
