"""Helpers for applying NumPy functions to a DataFrame in Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattshed
from wattshed.llm.ragged import lengths_to_offsets, run_starts
from wattshed.workspace import Workspace

# Bounds task memory, since intermediate arrays are tens of times larger than the input. Oversized rows are not split.
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]

_contexts_with_library = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors don't need it installed. A zipped package is already distributed."""
    package_dir = Path(wattshed.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    workspace = Workspace(spark)
    zip_path = workspace.root / f"wattshed-{workspace.token}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_library.add(spark.sparkContext)


def _split_batch(batch: pa.RecordBatch, sized_by: str | None) -> list[pa.RecordBatch]:
    if sized_by is None:
        return [batch]
    column = batch[sized_by]
    sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
    split_points = run_starts(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // BATCH_BYTES
    )
    return [batch[start:end] for start, end in pairwise([*split_points, len(batch)])]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches and return a DataFrame with ``schema``.

    Batches are split by size using the ``sized_by`` column, which holds either the row's main payload or
    its size in bytes. Pass ``None`` for narrow rows that need no splitting.
    """
    _ship_library(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    input_cols = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk
            for batch in batches
            for chunk in _split_batch(batch.rename_columns(input_cols), sized_by)
        ):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        # Python workers are reused and would otherwise retain the peak memory of their largest task.
        pa.default_memory_pool().release_unused()

    # Use positional column names, because Spark would parse a dot in a name as nested field access.
    return df.toDF(*map(str, range(len(input_cols)))).mapInArrow(
        process_partition, schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply ``func`` to each batch. It may return any number of rows matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, sized_by)


def derive_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    derived_schema: str,
    keep: list[str],
    sized_by: str | None = "text",
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``derived_schema`` columns that ``func`` computes per batch."""
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(derived_schema)]
    )
    return map_batches(
        df,
        lambda batch: {name: batch[name] for name in keep} | func(batch),
        schema,
        sized_by,
    )
