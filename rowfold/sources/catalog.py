"""Catalogs that look up relational tables by name in files, the Spark catalog or a database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowfold.errors import SchemaMismatchError
from rowfold.operators.frames import union_by_name
from rowfold.operators.ranges import build_partition_predicates
from rowfold.schemas import TABLE_SCHEMAS, SOURCE_TABLES
from rowfold.sources.files import get_size_bytes
from rowfold.workspace import materialize

# The tables of a data folder that are usually read together.
SOURCE = ("source_orders", "source_order_items")
STAGED = ("staged_orders", "staged_order_items")
FEEDS = ("order_changes", "order_item_changes")
SOURCE_AND_TARGET = (*SOURCE, "stored_documents")

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each `<name>.parquet` table in a data folder, using its declared schema if any."""

    def read_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else spark.read
        )
        return reader.parquet(f"{folder}/{name}.parquet")

    return [read_table(name) for name in names]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with few row groups across all cores before expensive per-row work.

    A large table already has enough input splits and is returned unchanged.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return df
    estimated_row_groups = sum(
        get_size_bytes(spark, unquote(path)) // _ROW_GROUP_BYTES + 1 for path in paths
    )
    return df.repartition(parallelism) if estimated_row_groups < parallelism else df


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of a table on an integer column, for parallel reads.

    The bounds only set the partition boundaries: the first and last ranges are open-ended, so no
    rows are dropped. Bounds default to the column's min and max. The count defaults to one range
    per connection for a database, and to a single range for files, since Spark already reads file
    splits in parallel.
    """

    column: str
    count: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Catalog(ABC):
    """Resolves logical table names. `names` maps them to physical names where the two differ."""

    spark: SparkSession
    names: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def _open(self, physical_name: str) -> DataFrame:
        """Open a table by physical name, with its actual schema."""

    def table(self, name: str) -> DataFrame:
        """Return the table with its actual schema, without reading any rows yet."""
        return self._open(self.names.get(name, name))

    def scan(self, name: str, ranges: KeyRanges) -> DataFrame:
        """Read the full table by key range, using predicate pushdown."""
        df = self.table(name)
        if (ranges.count or 1) == 1:
            return df
        bound_exprs = (f"nvl({agg}({ranges.column}), 0)" for agg in ("min", "max"))
        lower, upper = ranges.bounds or df.selectExpr(*bound_exprs).first()
        return union_by_name(
            map(
                df.where,
                build_partition_predicates(ranges.column, lower, upper, ranges.count),
            )
        )

    def read(self, name: str, expected_schema: StructType) -> DataFrame:
        """Return a table's declared columns as a DataFrame that is stable across repeated reads.

        Extra columns are ignored; a missing column or type mismatch raises `SchemaMismatchError`.
        """
        df = self.table(name)
        if not set(_get_column_types(expected_schema)) <= set(
            _get_column_types(df.schema)
        ):
            raise SchemaMismatchError(f"table {name} lacks a declared column or type")
        return df.select(*expected_schema.names)

    def require_schema(self, name: str, expected_schema: StructType) -> None:
        """Fail unless the table has exactly the declared column names, order and types."""
        if _get_column_types(self.table(name).schema) != _get_column_types(
            expected_schema
        ):
            raise SchemaMismatchError(
                f"table {name} does not have exactly the declared columns"
            )


def read_source(catalog: Catalog) -> list[DataFrame]:
    """Read the declared columns of a catalog's order and item tables."""
    return [catalog.read(name, schema) for name, schema in SOURCE_TABLES.items()]


@dataclass(frozen=True)
class SourceSnapshot(Catalog):
    """A snapshot of a source, for jobs whose steps must all see the same rows."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, source: Catalog) -> Self:
        """Create a snapshot by reading the order and item tables once."""
        return cls(
            source.spark, dict(zip(SOURCE_TABLES, read_source(source), strict=True))
        )

    def _open(self, physical_name: str) -> DataFrame:
        return self.tables[physical_name]


def require_source_schemas(catalog: Catalog) -> None:
    """Fail unless both source tables have exactly their declared columns."""
    for name, schema in SOURCE_TABLES.items():
        catalog.require_schema(name, schema)


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]


@dataclass(frozen=True)
class FileCatalog(Catalog):
    """Tables stored as `<name>.parquet` in a single folder."""

    folder: str

    def _open(self, physical_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{physical_name}.parquet")


def dataset_catalog(
    spark: SparkSession, folder: str, dataset: str = "source"
) -> FileCatalog:
    """Return a source catalog for a data folder's `<dataset>_orders` and `<dataset>_order_items`."""
    return FileCatalog(
        spark, folder, names={name: f"{dataset}_{name}" for name in SOURCE_TABLES}
    )


@dataclass(frozen=True)
class SessionCatalog(Catalog):
    """Tables and views in one database of Spark's catalog."""

    database: str

    def _open(self, physical_name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{physical_name}")


@dataclass(frozen=True)
class JdbcCatalog(Catalog):
    """Tables in a live database. `options` holds Spark JDBC options, including `url`."""

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def _reader(self, relation: str, **options: str | int) -> DataFrame:
        jdbc_options = {
            "fetchsize": 10_000,
            **self.options,
            "dbtable": relation,
            **options,
        }
        return self.spark.read.format("jdbc").options(**jdbc_options).load()

    def _open(self, physical_name: str) -> DataFrame:
        return self._reader(physical_name)

    def scan(self, name: str, ranges: KeyRanges) -> DataFrame:
        """Read the full table, using one JDBC connection per key range."""
        physical_name = self.names.get(name, name)
        quoted_key = f'"{ranges.column}"'
        bounds_query = f"(SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {physical_name}) extent"
        lower, upper = ranges.bounds or self._reader(bounds_query).first()
        return self._reader(
            physical_name,
            partitionColumn=ranges.column,
            lowerBound=lower or 0,
            upperBound=upper or 0,
            numPartitions=ranges.count or self.connections,
        )

    def read(self, name: str, expected_schema: StructType) -> DataFrame:
        """Materialize the table, since the database can change between reads.

        The read is partitioned on the first declared column.
        """
        columns = super().read(name, expected_schema).columns
        df = self.scan(name, KeyRanges(columns[0]))
        return materialize(df.select(*columns), name)
