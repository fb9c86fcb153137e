"""Hadoop file system helpers for small JSON files, such as reports and progress records."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from rowfold.errors import ConcurrentWriteError


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, for non-Spark readers."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete only that folder on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a completed file or folder to its final path, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(_hadoop_path(spark, draft), hadoop_path):
        raise ConcurrentWriteError(f"could not publish {path}")


def to_json(content: Any) -> str:
    """Serialize to compact JSON, sorting keys for deterministic output. Decimals become strings."""
    return json.dumps(content, separators=(",", ":"), sort_keys=True, default=str)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write one line of JSON to `path`, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{to_json(content)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """An append-only log of numbered JSON records in a folder; the latest is the current state.

    Records are immutable and written atomically. Appends use optimistic concurrency control and
    fail if another writer has appended since this instance last read or wrote.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty.

        Uses exponential search from the last seen record to avoid listing the folder.
        """
        number, step = self._seen, 1
        while step:
            if exists(self._spark, self._record(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._seen = max(self._seen, number)
        return read_json(self._spark, self._record(number)) if number else None

    def append(self, record: dict[str, Any]) -> None:
        """Append a record after the one last read or written."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        write_json(self._spark, temp_path, record)
        publish(self._spark, temp_path, self._record(self._seen + 1))
        self._seen += 1

    def _record(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
