"""A sink for keyed tables that requires only a file system directory.

Plain Parquet has no MERGE, and overwriting a path while reading it destroys the data. Each write
therefore goes to a new subfolder, and a small version record lists the subfolders of each table:
a base snapshot followed by change sets, which are merged on read. Failed writes are never
committed, readers get snapshot isolation, and write cost is proportional to the size of the change.
A subfolder is compacted only once the later ones together reach its size, which keeps write
amplification low over the lifetime of the table.

Superseded subfolders are never deleted by this module. A folder supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowfold.errors import SchemaMismatchError
from rowfold.operators.frames import cast_to_schema, union_by_name
from rowfold.operators.keyed import last_per_key, merge, semi_join, anti_join
from rowfold.operators.ranges import build_range_filter
from rowfold.schemas import BOOLEAN, concat_schemas, struct
from rowfold.sources.files import Journal, get_size_bytes
from rowfold.workspace import materialize

# Compaction runs once more than this many subfolders are eligible, to keep reads cheap.
MOST_CHANGE_SETS = 8


class TableFolder:
    """A folder of tables whose changes can be committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/_versions")
        self._draft: dict[str, Any] | None = None

    def table(
        self,
        name: str,
        key: Sequence[str],
        schema: StructType,
        initial: DataFrame | None = None,
        ranged: bool = False,
    ) -> "FolderTable":
        """Return the named table. Until its first write, it contains `initial` or is empty."""
        return FolderTable(self, name, tuple(key), schema, initial, ranged)

    def version(self) -> dict[str, Any]:
        """Return the current version record: the subfolders of `tables`, `schemas` and `notes`."""
        return (
            self._draft
            or self._versions.last()
            or {"tables": {}, "schemas": {}, "notes": {}}
        )

    def schema_of(self, name: str) -> StructType | None:
        """Return the stored schema of a table, or None if it has never been written."""
        schema_ddl = self.version()["schemas"].get(name)
        return StructType.fromDDL(schema_ddl) if schema_ddl else None

    @contextmanager
    def publishing(self, **metadata: Any) -> Iterator[None]:
        """Commit all writes in the block as one version, or none of them if it raises.

        Reads through this object see uncommitted writes, so the block can validate its own result.
        """
        outer_draft, self._draft = self._draft, self.version()
        try:
            yield
            self._draft["notes"].update(metadata)
            if outer_draft is None:
                self._versions.append(self._draft)
        finally:
            self._draft = outer_draft


@dataclass(frozen=True)
class FolderTable:
    """A table in a `TableFolder`. DataFrames passed to any method must have unique keys.

    A `ranged` table is range-partitioned and sorted by its key, whose first column must be an
    integer, so that `read_near` can skip most of the data.
    """

    folder: TableFolder
    name: str
    key: tuple[str, ...]
    schema: StructType
    initial: DataFrame | None = None
    ranged: bool = False

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(self._parts())

    def read(self, projection: StructType | None = None) -> DataFrame:
        """Return a snapshot unaffected by later writes, optionally limited to `projection`."""
        df = self._read("true")
        return df.select(*projection.names) if projection else df

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the key ranges covering `keys_df`: at least all matches on the first key column."""
        return self._read(build_range_filter(keys_df, self.key[0]))

    def _read(self, range_filter: str) -> DataFrame:
        spark, parts = self.folder.spark, self._parts()
        if not parts and self.initial is not None:
            return self._typed(self.initial)
        if not parts:
            return cast_to_schema(
                spark.range(0).selectExpr(*self._nulls()), self.schema
            ).limit(0)
        base_df = (
            spark.read.schema(self.schema)
            .parquet(self._path(parts[0]))
            .filter(range_filter)
        )
        if len(parts) == 1:
            return base_df
        return merge(
            base_df, self._newest(parts[1:]).filter(range_filter), self.key, "_removed"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(self._laid_out(self._typed(df)), after=[])

    def compact(self) -> None:
        """Compact all change sets into a new base snapshot, regardless of the thresholds."""
        self.replace(self.read())

    def load(self, df: DataFrame) -> None:
        """Upsert by key into a new base snapshot. Intended for batches as large as the table.

        Such a batch replaces most existing rows. Finding the retained keys first avoids shuffling
        the whole table.
        """
        if self.initial is None and not self.exists():
            self.replace(df)
            return
        with self.folder.publishing():
            existing_df = self.read()
            self.replace(df)
            retained_keys = anti_join(
                existing_df.select(*self.key), self.read(), self.key
            )
            retained_keys = materialize(retained_keys, "kept-keys")
            if not retained_keys.isEmpty():
                uncommitted_path = self._path(self._parts()[0])
                semi_join(existing_df, retained_keys, self.key).write.parquet(
                    uncommitted_path, mode="append"
                )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace by key, writing only the given rows."""
        self.merge(df, removes="false")

    def update(self, updates_df: DataFrame) -> None:
        """Update the columns in `updates_df` on rows with matching keys; ignore unmatched keys."""
        update_columns = [
            column for column in updates_df.columns if column not in self.key
        ]
        self.upsert(self.read().drop(*update_columns).join(updates_df, list(self.key)))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.merge(
            keys_df.selectExpr(*self.key, *self._nulls(but=self.key)), removes="true"
        )

    def change(self, upserts_df: DataFrame, removed: DataFrame) -> None:
        """Upsert `upserts_df` and delete the keys in `removed` in one write; they must not overlap."""
        deletes_df = removed.selectExpr(*self.key, "true AS _gone")
        self.merge(union_by_name([upserts_df, deletes_df]), removes="_gone IS TRUE")

    def merge(self, changes: DataFrame, removes: str) -> None:
        """Delete the keys of changes that match the `removes` predicate, and upsert the rest."""
        changes = cast_to_schema(
            changes.selectExpr(*self.schema.names, removes), self._change_schema
        )
        parts = self._parts()
        if not parts:
            self.replace(merge(self.read(), changes, self.key, "_removed"))
            return
        with self.folder.publishing():
            self._write(changes, after=parts)
            self._fold_outgrown()

    def _fold_outgrown(self) -> None:
        """Compact from the oldest eligible subfolder no larger than all later ones combined."""
        parts = self._parts()
        size_by_part = self.folder.version()["bytes"][self.name]
        sizes = [size_by_part[part] for part in parts]
        for start in range(len(parts) - MOST_CHANGE_SETS):
            if sizes[start] <= sum(sizes[start + 1 :]):
                if start == 0:
                    self.compact()
                else:
                    self._write(
                        self._laid_out(self._newest(parts[start:])), after=parts[:start]
                    )
                return

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self.ranged:
            return df
        return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)

    @property
    def _change_schema(self) -> StructType:
        return concat_schemas(self.schema, struct(_removed=BOOLEAN))

    def _typed(self, df: DataFrame) -> DataFrame:
        return cast_to_schema(df.select(*self.schema.names), self.schema)

    def _nulls(self, but: Sequence[str] = ()) -> list[str]:
        return [f"NULL AS `{name}`" for name in self.schema.names if name not in but]

    def _path(self, part: str) -> str:
        return f"{self.folder.path}/{part}"

    def _parts(self) -> list[str]:
        version = self.folder.version()
        expected_schema = self.schema.simpleString()
        if version["schemas"].get(self.name, expected_schema) != expected_schema:
            raise SchemaMismatchError(
                f"table {self.name} was written with other columns"
            )
        return version["tables"].get(self.name, [])

    def _newest(self, parts: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self._change_schema)
        change_sets = [reader.parquet(self._path(part)) for part in parts]
        if len(change_sets) == 1:
            return change_sets[0]
        sequenced_df = union_by_name(
            df.selectExpr("*", f"{n} AS _set") for n, df in enumerate(change_sets)
        )
        return last_per_key(sequenced_df, self.key, "_set").drop("_set")

    def _write(self, df: DataFrame, after: Sequence[str]) -> None:
        part = f"{self.name}/{uuid.uuid4().hex}"
        with self.folder.publishing():
            df.write.parquet(self._path(part))
            draft = self.folder.version()
            draft["tables"][self.name] = [*after, part]
            draft["schemas"][self.name] = self.schema.simpleString()
            size_by_part = draft.setdefault("bytes", {}).get(self.name, {})
            draft["bytes"][self.name] = {
                active_part: size_by_part.get(active_part)
                or get_size_bytes(self.folder.spark, self._path(active_part))
                for active_part in draft["tables"][self.name]
            }
