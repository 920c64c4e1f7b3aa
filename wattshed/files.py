"""Directory listings and small marker files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A path in the local file system, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """This path as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> StoragePath:
        """Return the absolute, normalised path, including its scheme."""
        return StoragePath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def is_inside(self, directory: StoragePath) -> bool:
        """Check whether this path is under ``directory`` after resolving any ``..`` components."""
        return self.qualified().uri.startswith(f"{directory.qualified()}/")

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the sorted matches for ``pattern`` under this directory, or an empty list if it doesn't exist."""
        escaped_path = StoragePath(
            self.spark, re.sub(r"([\\{}\[\]*?])", r"\\\1", self.uri)
        )
        matches = (
            self.file_system.globStatus((escaped_path / pattern).hadoop_path) or []
        )
        uris = sorted(match.getPath().toString() for match in matches)
        return [StoragePath(self.spark, uri) for uri in uris]

    def file_times(self) -> dict[StoragePath, datetime]:
        """Recursively list the files under this directory with their modification times."""
        modification_times = {}
        if self.exists():
            listing = self.file_system.listFiles(self.hadoop_path, True)
            while listing.hasNext():
                status = listing.next()
                modified_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, timezone.utc
                )
                modification_times[
                    StoragePath(self.spark, status.getPath().toString())
                ] = modified_at
        return modification_times

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``write_bytes``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        temp_path = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        temp_path.rewrite(content)
        if self.exists() or not self.file_system.rename(
            temp_path.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(self.uri)

    def rewrite(self, content: bytes) -> None:
        """Create or overwrite a small file. A crash may leave it truncated."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


def filter_existing_paths(*paths: StoragePath) -> list[str]:
    """Return the paths that exist. A reader with a schema fails on a missing path but accepts an empty list."""
    return sorted(str(path) for path in paths if path.exists())
