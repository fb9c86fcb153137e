"""Helpers for blocking Spark actions: row counts, summaries and concurrent steps."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowfold.operators.frames import union_by_name


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step as a concurrent Spark job; wait for all steps on exit.

    Each step inherits the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda step, *args: pool.submit(
            inheritable_thread_target(spark)(step), *args
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    with background(spark) as submit:
        return [future.result() for future in list(map(submit, steps))]


def count_rows(*dfs: DataFrame) -> list[int]:
    """Return the row count of each DataFrame using a single action."""
    counts_df = union_by_name(
        df.selectExpr(f"{index} AS frame", "count(*) AS n")
        for index, df in enumerate(dfs)
    )
    return [row.n for row in sorted(counts_df.collect())]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a job summary DataFrame with the given DDL schema and one row per phase or stage."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
