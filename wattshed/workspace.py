"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattshed.files import StoragePath
from wattshed.session import is_local

_materialized_workspaces: WeakKeyDictionary[DataFrame, Workspace] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir).qualified()


class Workspace:
    """A unique scratch directory owned by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession):
        self.token = uuid.uuid4().hex
        self.root = get_shared_dir(spark) / f"wattshed-{self.token}"
        self.root.make_folder()
        self.root.file_system.deleteOnExit(self.root.hadoop_path)

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return str(self.root / name)

    def remove(self, directory: StoragePath) -> None:
        """Recursively delete a directory. Raise ``ValueError`` if it is outside this workspace."""
        if not directory.is_inside(self.root):
            raise ValueError(f"{directory} is outside the workspace {self.root}")
        directory.file_system.delete(directory.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so that it broadcasts the result only if it is small.
    """
    workspace = Workspace(rows.sparkSession)
    rows.write.parquet(workspace.path("rows"))
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        workspace.path("rows")
    )
    _materialized_workspaces[materialized_df] = workspace
    return materialized_df


def materialize_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if workspace := _materialized_workspaces.pop(df, None):
            workspace.remove(workspace.root / "rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
