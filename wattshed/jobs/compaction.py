"""Compaction of the small files that frequent loads leave in a table's historical partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.joins import lookup_join
from wattshed.sources.catalog import string_literal
from wattshed.sources.event_table import BUCKET_COLUMN, EventTable
from wattshed.sources.file_swap import FileSwap
from wattshed.workspace import materialize

TARGET_ROWS = 500_000


def _with_file_names(df: DataFrame) -> DataFrame:
    relative_path = F.substring_index("_metadata.file_path", "/", -3)
    return df.select(
        "*",
        relative_path.alias("_file"),
        F.col("_metadata.row_index").alias("_row_in_file"),
    )


def count_rows_per_file(table: EventTable) -> DataFrame:
    """Return the partition columns and row count (``_rows``) of each ``_file``, without reading data columns."""
    by_file = _with_file_names(table.scan()).groupBy(
        table.definition.period_column, BUCKET_COLUMN, "_file"
    )
    return by_file.agg(F.count("*").alias("_rows"))


def compact(table: EventTable, today: date, target_rows: int = TARGET_ROWS) -> int:
    """Compact the partitions before ``today`` and return the number of files replaced.

    Each partition ends up with at most one file below ``target_rows``. Only small files are read, and only
    in partitions that have several. Each output file is written by its own task, so large partitions are
    rewritten in parallel. The old files are replaced only after the row counts are verified for every
    partition. See ``FileSwap`` for the state after an interruption.
    """
    definition = table.definition
    partition_cols = [definition.period_column, BUCKET_COLUMN]
    with table.writing():
        partition_window = Window.partitionBy(*partition_cols)
        is_past = F.col(definition.period_column) < definition.layout.start_of(today)
        small_files_df = count_rows_per_file(table).filter(
            is_past & (F.col("_rows") < target_rows)
        )
        file_offsets_df = small_files_df.withColumns(
            {
                "_siblings": F.count("*").over(partition_window),
                "_rows_before": F.sum("_rows").over(partition_window.orderBy("_file"))
                - F.col("_rows"),
            }
        )
        plan_df = materialize(file_offsets_df.filter("_siblings > 1"))
        file_names = [name for (name,) in plan_df.select("_file").collect()]
        if not file_names:
            return 0

        swap = FileSwap(table.location)
        file_filter = F.expr(f"_file IN ({', '.join(map(string_literal, file_names))})")
        df = lookup_join(
            _with_file_names(table.scan()).filter(file_filter),
            plan_df.select("_file", "_rows_before"),
            ["_file"],
        )
        (
            df.repartition(
                *partition_cols,
                F.expr(f"(_rows_before + _row_in_file) div {target_rows}"),
            )
            .select(*definition.stored_schema.names)
            .sortWithinPartitions(*partition_cols, *definition.file_order)
            .write.option("maxRecordsPerFile", target_rows)
            .parquet(str(swap.staging), partitionBy=partition_cols, compression="zstd")
        )
        staged_df = table.spark.read.schema(definition.stored_schema).parquet(
            str(swap.staging)
        )
        diff_df = staged_df.select(
            *partition_cols, F.lit(-1).alias("_rows")
        ).unionByName(plan_df.select(*partition_cols, "_rows"))
        if (
            not diff_df.groupBy(*partition_cols)
            .agg(F.sum("_rows").alias("lost"))
            .filter("lost != 0")
            .isEmpty()
        ):
            raise RuntimeError(
                f"the rewritten files of {table.name} don't hold the rows of the old ones"
            )
        table.lease.confirm()
        swap.commit(file_names)
        table.refresh()
        return len(file_names)
