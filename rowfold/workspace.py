"""Scratch directories on storage shared by all executors.

Intermediate results are written there as tables so that they survive executor loss. They are
retained because a returned DataFrame may still read them; only `scratch_tables` are cleaned up.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rowfold.errors import RowfoldError
from rowfold.sources.files import exists, temporary_folder


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RowfoldError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rowfold-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rowfold/{purpose}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and read the result back. The path must not exist yet."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    Unlike `checkpoint()`, a written table supports column pruning and gives the join planner
    accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the block exits."""
    with temporary_folder(spark, f"{get_shared_folder(spark)}/rowfold") as folder:

        def stage(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table written in one pass, partitioned by a boolean or integer `column`."""

    rows: DataFrame
    column: str
    path: str

    def write(self) -> Self:
        """Write the rows; the path must not exist yet."""
        self.rows.write.parquet(self.path, partitionBy=self.column)
        return self

    def folder(self, value: bool | int) -> str | None:
        """Return the partition path for `value`, or None if the partition does not exist."""
        partition_path = f"{self.path}/{self.column}={str(value).lower()}"
        return (
            partition_path if exists(self.rows.sparkSession, partition_path) else None
        )

    def whole(self) -> DataFrame:
        """Read all partitions."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)

    def part(self, value: bool | int) -> DataFrame:
        """Read the partition for `value` directly, so the join planner sees its actual size."""
        if partition_path := self.folder(value):
            schema = self.rows.drop(self.column).schema
            return self.rows.sparkSession.read.schema(schema).parquet(partition_path)
        return self.whole().drop(self.column).limit(0)
