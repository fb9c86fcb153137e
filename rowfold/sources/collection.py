"""Target document collections keyed by `_id`, backed by a folder or by MongoDB."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from rowfold.errors import SchemaMismatchError
from rowfold.functions.sql import struct_of
from rowfold.operators.frames import cast_to_schema
from rowfold.schemas import (
    BIGINT,
    COLLECTION,
    DOCUMENTS,
    STORED_DOCUMENTS,
    TEXT,
    concat_schemas,
    struct,
)
from rowfold.sources.folder import FolderTable, TableFolder
from rowfold.workspace import materialize

# Projection schemas for reading only document keys, or only document keys and item IDs.
KEYS = struct(_id=BIGINT)
ITEM_IDS = struct(_id=BIGINT, items=ArrayType(struct(id=BIGINT)))

# A document store is schemaless, so read `migration` as a map to capture any extra fields.
_SCHEMA_WITH_MIGRATION_MAP = concat_schemas(
    COLLECTION[:-1], struct(migration=MapType(TEXT, TEXT))
)


class Documents(Protocol):
    """A readable source of documents."""

    def read(self) -> DataFrame:
        """Read all current documents with the eight-field document schema."""


class Collection(Documents, Protocol):
    """A mutable collection keyed by `_id`. Writes affect only the specified documents."""

    def read(self, projection: StructType | None = None) -> DataFrame:
        """Read all current documents. With a `projection`, only its fields are guaranteed."""

    def load(self, documents: DataFrame) -> None:
        """Bulk upsert documents, for batches roughly the size of the collection."""

    def upsert(self, documents: DataFrame) -> None:
        """Insert or replace the given documents."""

    def delete(self, keys: DataFrame) -> None:
        """Delete the documents with the given `_id`s."""

    def change(self, documents: DataFrame, removed: DataFrame) -> None:
        """Upsert `documents` and delete the keys in `removed`."""


def as_stored(documents: DataFrame) -> DataFrame:
    """Cast documents to the warehouse schema, with snake_case names and string amounts."""
    return cast_to_schema(documents, STORED_DOCUMENTS)


def as_collection(documents: DataFrame) -> DataFrame:
    """Cast documents to the collection schema, with camelCase names and string amounts."""
    return cast_to_schema(documents, COLLECTION)


def open_folder_collection(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    initial: DataFrame | None = None,
) -> FolderTable:
    """Open a folder-backed collection. The first write copies `initial`, which is never modified.

    Without a `schema`, an existing collection keeps its own and a new one uses string amounts.
    """
    folder = TableFolder(spark, path)
    schema = schema or folder.schema_of("documents") or COLLECTION
    initial_df = None if initial is None else cast_to_schema(initial, schema)
    return folder.table("documents", ["_id"], schema, initial_df)


@dataclass(frozen=True)
class PathDocumentReader:
    """Read-only access to documents in a folder-backed collection or a Parquet export."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the documents. A path with no collection or export is an error, not an empty result."""
        collection = open_folder_collection(self.spark, self.path)
        documents = (
            collection.read()
            if collection.exists()
            else self.spark.read.parquet(self.path)
        )
        supported_schemas = [
            schema.simpleString()
            for schema in (STORED_DOCUMENTS, COLLECTION, DOCUMENTS)
        ]
        if documents.schema.simpleString() not in supported_schemas:
            raise SchemaMismatchError("the target does not hold order documents")
        return documents


@dataclass(frozen=True)
class MongoCollection:
    """A collection accessed through the MongoDB Spark connector. Deletes also require `pymongo`.

    Writes are keyed by `_id`, so task retries are idempotent.
    """

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    name: str

    @property
    def _options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.name,
        }

    def read(self, projection: StructType | None = None) -> DataFrame:
        """Return a materialized copy, since the collection can change between reads.

        With a `projection`, only its fields are fetched. Otherwise, a `migration` with extra fields
        is serialized in full as JSON in `migration.mode`, so that it cannot be mistaken for the
        metadata written by the loader.
        """
        reader = self.spark.read.format("mongodb").options(**self._options)
        if projection:
            return materialize(reader.schema(projection).load(), "collection-fields")

        # When reading a decimal as a string, the connector returns {"$numberDecimal": "12.50"}.
        def unwrap_decimal(amount):
            return F.regexp_replace(amount, r'^\{"\$numberDecimal": ?"(.*)"\}$', "$1")

        def unwrap_item_decimals(item):
            with_price = item.withField("unitPrice", unwrap_decimal(item.unitPrice))
            return with_price.withField("lineTotal", unwrap_decimal(item.lineTotal))

        has_extra_fields = (
            "exists(map_keys(migration), name -> name NOT IN ('source', 'mode'))"
        )
        mode_expr = f"IF({has_extra_fields}, to_json(migration), migration.mode)"
        migration_expr = f"nvl2(migration, {struct_of(source='migration.source', mode=mode_expr)}, NULL)"
        normalized_columns = {
            "items": F.transform("items", unwrap_item_decimals),
            "orderTotal": unwrap_decimal("orderTotal"),
            "migration": F.expr(migration_expr),
        }
        raw_df = reader.schema(_SCHEMA_WITH_MIGRATION_MAP).load()
        return materialize(raw_df.withColumns(normalized_columns), "collection")

    def upsert(self, documents: DataFrame) -> None:
        """Insert new documents and fully replace existing ones."""
        upsert_options = {
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }
        documents.write.format("mongodb").options(
            **self._options, **upsert_options
        ).mode("append").save()

    load = upsert

    def change(self, documents: DataFrame, removed: DataFrame) -> None:
        """Upsert `documents`, then delete the keys in `removed`."""
        self.upsert(documents)
        self.delete(removed)

    def delete(self, keys: DataFrame) -> None:
        """Delete documents by `_id`, in batches sent from the executors."""
        uri = self.uri
        database = self.database
        collection_name = self.name

        def delete_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            from pymongo import MongoClient

            with MongoClient(uri) as client:
                for batch in batches:
                    client[database][collection_name].delete_many(
                        {"_id": {"$in": batch["_id"].to_pylist()}}
                    )
                    yield batch

        deleted_keys = keys.select("_id").mapInArrow(delete_batches, "_id bigint")
        deleted_keys.write.format("noop").mode("append").save()
