"""Lightweight file operations through the Hadoop FileSystem API (local, HDFS, S3, ...)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or folder path. Its ``str`` is a fully qualified URL, consistent across nodes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def modified_millis(self) -> int:
        """Return the modification time in epoch milliseconds, as reported by the file system."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another run")

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder

    def remove(self) -> None:
        """Delete a folder created by :meth:`new_temporary_folder`. No-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)


def new_version() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def read_parquet(
    spark: SparkSession, schema: StructType | str, folders: Iterable[Location]
) -> DataFrame:
    """Read Parquet folders, skipping missing ones so that an unwritten table reads as empty."""
    return spark.read.schema(schema).parquet(*(str(x) for x in folders if x.exists()))
