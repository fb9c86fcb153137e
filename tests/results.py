"""Helpers for comparing results across Spark, DuckDB and plain Python."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

import rowfold.queries


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as nested dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dictionary indexed by the `key` column, asserting it is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _frozen(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _frozen(v)) for k, v in value.items()))
    return tuple(map(_frozen, value)) if isinstance(value, list) else value


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(map(_frozen, actual))
    expected_counts = Counter(map(_frozen, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:2]}; "
        f"{len(missing)} lacking rows, such as {missing[:2]}"
    )


def run_sql(data_dir: str, sql: str):
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB result of `sql`."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())


def iter_queries_with_sql() -> Iterator[tuple[Callable, str]]:
    """Yield (query, sql) for each query that has a reference SQL statement."""
    for module in iter_modules(rowfold.queries.__path__, "rowfold.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            statements = vars(import_module(module.name))
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, query in vars(query_module).items():
                if getattr(query, "__module__", None) == query_module.__name__:
                    if name.upper() in statements:
                        yield query, statements[name.upper()]
