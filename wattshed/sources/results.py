"""Named query results, stored as plain directories of files that any reader can open."""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.files import StoragePath
from wattshed.functions.time import as_utc
from wattshed.sources.formats import LOSSLESS_OPTIONS

_MARKER_FILE = "_export.json"


class ResultStore:
    """Stores results in ``query-results/<name>`` under ``root``. Replaced results are archived in ``superseded``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root)

    def folder(self, name: str) -> StoragePath:
        """Validate ``name`` and return its result directory."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"{name!r} is not a valid result name")
        return self.root / "query-results" / name

    def save(self, name: str, df: DataFrame, file_format: str, now: datetime) -> None:
        """Save ``df`` as ``name``, replacing any existing result. A failed export leaves the existing result intact."""
        if file_format not in LOSSLESS_OPTIONS:
            raise ValueError(
                f"file format must be one of {', '.join(LOSSLESS_OPTIONS)}, got {file_format!r}"
            )
        result_dir = self.folder(name)
        version = f"{name}-{uuid.uuid4().hex}"
        if result_dir.exists() and not (result_dir / _MARKER_FILE).exists():
            raise FileExistsError(f"{result_dir} is not an exported result")
        staging_dir = self.root / "drafts" / version
        df.write.format(file_format).options(**LOSSLESS_OPTIONS[file_format]).save(
            str(staging_dir)
        )
        metadata = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "exported_at": as_utc(now).isoformat(),
        }
        (staging_dir / _MARKER_FILE).write_text(json.dumps(metadata))
        if result_dir.exists():
            result_dir.move_to(self.root / "superseded" / version)
        staging_dir.move_to(result_dir)

    def read(self, result_dir: StoragePath) -> DataFrame:
        """Read a result directory using the schema it was exported with."""
        metadata = json.loads((result_dir / _MARKER_FILE).read_text())
        reader = self.spark.read.format(metadata["format"]).options(
            **LOSSLESS_OPTIONS[metadata["format"]]
        )
        return reader.schema(StructType.fromJson(metadata["schema"])).load(
            str(result_dir)
        )

    def export_times(self) -> dict[StoragePath, datetime]:
        """Map the directory of each completed export, including superseded ones, to its export time."""
        markers = self.root.glob(f"*/*/{_MARKER_FILE}")
        return {
            file.parent: datetime.fromisoformat(
                json.loads(file.read_text())["exported_at"]
            )
            for file in markers
        }
