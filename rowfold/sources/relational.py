"""Updatable sources for the two relational tables, backed by a folder or a live database."""

import uuid
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from rowfold.actions import count_rows, run_concurrently
from rowfold.errors import GuardError
from rowfold.operators.keyed import semi_join
from rowfold.schemas import ORDER_ITEMS, ORDERS, SOURCE_TABLES
from rowfold.sources.catalog import Catalog, FileCatalog, JdbcCatalog, read_source
from rowfold.sources.folder import FolderTable, TableFolder


class EditableSource(Catalog):
    """A source in which rows can be updated by key."""

    @abstractmethod
    def set_values(self, updates_by_table: Mapping[str, Sequence[DataFrame]]) -> None:
        """Apply all updates atomically, rolling back unless every row takes effect.

        Each DataFrame contains distinct keys of its table and the columns to set.
        """


@dataclass(frozen=True)
class SourceCopy(EditableSource):
    """Orders and items stored in one folder. Also a catalog, so it can be a snapshot source."""

    folder: TableFolder
    orders: FolderTable
    items: FolderTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        orders: DataFrame | None = None,
        items: DataFrame | None = None,
    ) -> Self:
        """Open the copy at `path`, using `orders` and `items` to seed tables not yet written."""
        folder = TableFolder(spark, path)
        return cls(
            spark,
            folder,
            folder.table("orders", ["order_id"], ORDERS, orders),
            folder.table("order_items", ["order_item_id"], ORDER_ITEMS, items),
        )

    @classmethod
    def beside(cls, catalog: FileCatalog) -> Self:
        """Open the catalog's tables with all edits applied. The source files are never modified."""
        return cls.at(catalog.spark, get_edits_folder(catalog), *read_source(catalog))

    def set_values(self, updates_by_table: Mapping[str, Sequence[DataFrame]]) -> None:
        """Write the updates, verify them by reading them back, and commit them as one version."""

        def update_table(name: str) -> None:
            for updates_df in updates_by_table[name]:
                self._table(name).update(updates_df)
                require_values(self._table(name), updates_df)

        with self.folder.publishing():
            run_concurrently(
                self.spark, *(partial(update_table, name) for name in updates_by_table)
            )

    def _table(self, name: str) -> FolderTable:
        return {table.name: table for table in (self.orders, self.items)}[name]

    def _open(self, physical_name: str) -> DataFrame:
        return self._table(physical_name).read()


def get_edits_folder(catalog: FileCatalog) -> str:
    """Return the path of the edited copy of the catalog's source tables."""
    return f"{catalog.folder}/_edited/{catalog.names.get('orders', 'orders')}"


def require_values(table: FolderTable, expected_df: DataFrame) -> None:
    """Raise `GuardError` unless the number of rows matching `expected_df` equals its row count."""
    expected_count, matched_count = count_rows(
        expected_df, semi_join(table.read(), expected_df, expected_df.columns)
    )
    if matched_count != expected_count:
        raise GuardError(
            f"{matched_count} rows of {table.name} hold their new values, not {expected_count}"
        )


@dataclass(frozen=True)
class Database(JdbcCatalog, EditableSource):
    """A live database that supports SQL `MERGE`. Updates require the CREATE TABLE privilege."""

    def set_values(self, updates_by_table: Mapping[str, Sequence[DataFrame]]) -> None:
        """Write updates to staging tables from the executors, then merge in one transaction."""
        merges = {}
        with self._transaction() as (statement, staging_tables):
            for name, table_updates in updates_by_table.items():
                for updates_df in table_updates:
                    staging_table = f"rowfold_edits_{uuid.uuid4().hex}"
                    self._append(updates_df.limit(0), staging_table)
                    staging_tables.append(staging_table)
                    self._append(updates_df, staging_table)
                    merges[self._merge(name, staging_table, updates_df.columns)] = (
                        name,
                        updates_df.count(),
                    )
            for merge_sql, (name, expected_count) in merges.items():
                if (
                    updated_count := statement.executeUpdate(merge_sql)
                ) != expected_count:
                    raise GuardError(
                        f"{updated_count} rows of {name} took new values, not {expected_count}"
                    )

    def _append(self, df: DataFrame, table: str) -> None:
        options = {**self.options, "dbtable": table, "numPartitions": self.connections}
        df.write.format("jdbc").options(**options).mode("append").save()

    def _merge(self, name: str, staging_table: str, columns: Sequence[str]) -> str:
        key = SOURCE_TABLES[name].names[0]
        assignments = ", ".join(
            f'"{column}" = edit."{column}"' for column in columns if column != key
        )
        return f"""MERGE INTO {self.names.get(name, name)} stored USING {staging_table} edit
            ON stored."{key}" = edit."{key}" WHEN MATCHED THEN UPDATE SET {assignments}"""

    @contextmanager
    def _transaction(self) -> Iterator[tuple[Any, list[str]]]:
        """Yield a JDBC statement and a list of staging tables to drop on exit; commit on success."""
        java = self.spark._jvm.java
        credentials = java.util.Properties()
        for option in self.options.keys() & {"user", "password"}:
            credentials.setProperty(option, self.options[option])
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], credentials
        )
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        staging_tables = []
        try:
            yield statement, staging_tables
            connection.commit()
        finally:
            connection.rollback()
            for table in staging_tables:
                statement.executeUpdate(f"DROP TABLE {table}")
            connection.commit()
            connection.close()
