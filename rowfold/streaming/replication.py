"""Keep tables and documents in sync with the change feeds.

The streaming state holds the latest change for every changed row, including deletes. A micro-batch
therefore emits only changes that are safe to apply: a stale, late-arriving change is never sent
downstream and cannot resurrect a deleted row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowfold import schemas
from rowfold.actions import run_concurrently
from rowfold.functions.sql import quoted
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one, last_per_key, semi_join, anti_join
from rowfold.plans.changes import IS_DELETE, ITEM_FEED, ORDER_FEED, ChangeFeed
from rowfold.plans.orders import build_order_documents
from rowfold.schemas import BIGINT, TIMESTAMP, TEXT
from rowfold.sources.folder import FolderTable, TableFolder
from rowfold.streaming.runner import build_foreach_batch_writer
from rowfold.workspace import scratch_tables


class TableReplica:
    """A replica of one source table, with the `last_change_id` of each changed row."""

    def __init__(self, spark: SparkSession, path: str, feed: ChangeFeed):
        schema = schemas.concat_schemas(
            feed.table, schemas.struct(last_change_id=BIGINT)
        )
        self.table = TableFolder(spark, path).table(feed.name, [feed.key], schema)
        self._feed = feed

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize a new replica from a snapshot taken before the feed began."""
        if not self.table.exists():
            self.table.replace(snapshot.selectExpr("*", "NULL AS last_change_id"))

    def following(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges the feed into the replica."""
        latest_changes = self._feed.deciding(changes).withColumnRenamed(
            "change_id", "last_change_id"
        )
        return build_foreach_batch_writer(
            latest_changes,
            self.table.folder,
            lambda batch_df: self.table.merge(batch_df, IS_DELETE),
            "update",
        )


class Tombstones:
    """Tracks hard and soft deletes of orders, which a snapshot cannot propagate to the target."""

    _COLUMNS = schemas.struct(
        order_id=BIGINT, reason=TEXT, change_id=BIGINT, committed_at=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = TableFolder(spark, path).table(
            "tombstones", ["order_id"], self._COLUMNS
        )

    def following(self, order_changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that adds tombstones and removes those of restored orders."""
        reason_expr = f"CASE WHEN {IS_DELETE} THEN 'hard_delete' WHEN is_deleted THEN 'soft_delete' END"
        deletion_states = ORDER_FEED.usable(order_changes).selectExpr(
            "order_id", f"{reason_expr} AS reason", "change_id", "committed_at"
        )
        return build_foreach_batch_writer(
            last_per_key(deletion_states, ["order_id"], "change_id"),
            self.table.folder,
            lambda batch_df: self.table.merge(batch_df, removes="reason IS NULL"),
            "update",
        )


class IncrementalOrderDocuments:
    """Maintains the order documents incrementally from both feeds.

    Rebuilding a document requires all of its order's rows, so the same folder stores replicas of
    both tables and an item-to-order index. Each micro-batch commits all of them atomically as one
    version, and reads only the affected key ranges.
    """

    _ITEM_OWNERS = schemas.struct(order_item_id=BIGINT, order_id=BIGINT)

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        folder = TableFolder(spark, path)
        open_ranged_table = partial(folder.table, ranged=True)
        self._orders = open_ranged_table("orders", ["order_id"], schemas.ORDERS)
        self._items = open_ranged_table(
            "items_by_order", ["order_id", "order_item_id"], schemas.ORDER_ITEMS
        )
        self._owners = open_ranged_table(
            "item_owners", ["order_item_id"], self._ITEM_OWNERS
        )
        self.table = folder.table("documents", ["_id"], schemas.DOCUMENTS)

    def start_from(self, orders: DataFrame, items: DataFrame) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        if not self.table.exists():
            with self.table.folder.publishing():
                run_concurrently(
                    self._spark,
                    lambda: self._orders.replace(orders),
                    lambda: self._items.replace(items),
                    lambda: self._owners.replace(items),
                    lambda: self.table.replace(build_order_documents(orders, items)),
                )

    def following(
        self, order_changes: DataFrame, item_changes: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that rebuilds or deletes the document of each affected order."""
        changes = union_by_name(
            feed.usable(df).selectExpr(
                f"{quoted(feed.name)} AS feed", f"{feed.key} AS key", "*"
            )
            for feed, df in ((ORDER_FEED, order_changes), (ITEM_FEED, item_changes))
        )
        latest_changes = last_per_key(changes, ["feed", "key"], "change_id")
        return build_foreach_batch_writer(
            latest_changes, self.table.folder, self._apply, "update"
        )

    def _apply(self, changes: DataFrame) -> None:
        order_changes = changes.filter(changes.feed == ORDER_FEED.name)
        item_changes = changes.filter(changes.feed == ITEM_FEED.name)
        item_owners = self._owners.read_near(item_changes)
        with scratch_tables(self._spark) as stage:
            # Moving or deleting an item also affects its previous order.
            previous_owners = stage(
                semi_join(item_owners, item_changes, self._owners.key)
            )
            item_upserts = item_changes.filter(f"NOT {IS_DELETE}")
            stale_item_keys = anti_join(previous_owners, item_upserts, self._items.key)
            order_ids = changes.select("order_id").union(
                previous_owners.select("order_id")
            )
            affected_order_ids, *_ = run_concurrently(
                self._spark,
                lambda: stage(order_ids.dropna().distinct()),
                lambda: self._orders.merge(order_changes, IS_DELETE),
                lambda: self._owners.merge(item_changes, IS_DELETE),
                lambda: self._items.change(item_upserts, stale_item_keys),
            )

            def read_affected_rows(table: FolderTable) -> DataFrame:
                return stage(
                    join_many_to_one(
                        table.read_near(affected_order_ids),
                        affected_order_ids,
                        ["order_id"],
                        "semi",
                    )
                )

            orders_and_items = run_concurrently(
                self._spark,
                lambda: read_affected_rows(self._orders),
                lambda: read_affected_rows(self._items),
            )
            rebuilt_documents = build_order_documents(*orders_and_items)
            document_changes = affected_order_ids.selectExpr("order_id AS _id").join(
                rebuilt_documents, "_id", "left"
            )
            self.table.merge(document_changes, removes="items IS NULL")
