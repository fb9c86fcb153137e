"""Batch and streaming queries over the change data capture (CDC) feeds.

Streaming jobs read from a `BacklogReplayer`, which replays rows in arrival order. Each job stops
and resumes from its checkpoint between chunks of input, and returns the output it wrote.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import lookup_join
from rowfold.plans import changes
from rowfold.plans.changes import ITEM_FEED, ORDER_FEED
from rowfold.plans.cut_over import find_cut_over_mismatches
from rowfold.sources.catalog import FEEDS, SOURCE, STAGED, read_tables
from rowfold.streaming import feeds
from rowfold.streaming.backlog import BacklogReplayer
from rowfold.streaming.checks import RunningVerdictTotals
from rowfold.streaming.deliveries import BatchLoader, build_batch_manifests
from rowfold.streaming.replication import (
    IncrementalOrderDocuments,
    TableReplica,
    Tombstones,
)
from rowfold.streaming.runner import build_append_writer
from rowfold.workspace import new_scratch_path, write_table

CUT_OVER = datetime(2026, 1, 8, tzinfo=UTC)
HOUR = timedelta(hours=1)
BURST_GAP = timedelta(minutes=10)


def apply_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the full change backlog into the order table, then write and return the result."""
    merged = ORDER_FEED.applied(
        *read_tables(spark, folder, "source_orders", "order_changes")
    )
    return write_table(merged, new_scratch_path(spark, "merged-orders"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each order's status and deletion state."""
    return changes.order_history(
        *read_tables(spark, folder, "source_orders", "order_changes")
    )


def documents_as_of(
    spark: SparkSession, folder: str, cut_over: datetime = CUT_OVER
) -> DataFrame:
    """Build a point-in-time snapshot of the documents as of `cut_over`."""
    return changes.documents_as_of(
        *read_tables(spark, folder, *SOURCE, *FEEDS), cut_over
    )


def changes_in_flight(
    spark: SparkSession, folder: str, cut_over: datetime = CUT_OVER
) -> DataFrame:
    """Find orders whose documents would be incorrect at `cut_over` because of unpublished changes."""
    return find_cut_over_mismatches(
        *read_tables(spark, folder, *SOURCE, *FEEDS), cut_over
    )


def change_feed_health(
    spark: SparkSession, folder: str, late: timedelta = HOUR
) -> DataFrame:
    """Count duplicate, incomplete, late and out-of-order changes by feed and day."""
    return changes.compute_feed_health(*read_tables(spark, folder, *FEEDS), late)


def _create_feed_streams(
    spark: SparkSession, folder: str, *names: str
) -> tuple[BacklogReplayer, list[DataFrame]]:
    replayer = BacklogReplayer(spark, new_scratch_path(spark, "backlog"))
    tables = zip(names, read_tables(spark, folder, *names), strict=True)
    return replayer, [replayer.stream(name, df, "published_at") for name, df in tables]


def stream_rebuild_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both change streams to the initial snapshot and return the resulting collection."""
    replayer, streams = _create_feed_streams(spark, folder, *FEEDS)
    documents = IncrementalOrderDocuments(
        spark, new_scratch_path(spark, "live-documents")
    )
    documents.start_from(*read_tables(spark, folder, *SOURCE))
    replayer.work_off(documents.following(*streams))
    return documents.table.read()


def stream_replicate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the item change stream to a replica of the item table and return the replica."""
    replayer, streams = _create_feed_streams(spark, folder, "order_item_changes")
    replica = TableReplica(spark, new_scratch_path(spark, "item-replica"), ITEM_FEED)
    replica.start_from(*read_tables(spark, folder, "source_order_items"))
    replayer.work_off(replica.following(*streams))
    return replica.table.read()


def stream_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Return tombstones for orders deleted in the feed, flagging those with a stored document to delete."""
    replayer, streams = _create_feed_streams(spark, folder, "order_changes")
    tombstones = Tombstones(spark, new_scratch_path(spark, "tombstones"))
    replayer.work_off(tombstones.following(*streams))
    (documents,) = read_tables(spark, folder, "stored_documents")
    stored_keys = documents.selectExpr(
        "document_id AS order_id", "true AS has_document"
    )
    return lookup_join(tombstones.table.read(), stored_keys, ["order_id"]).fillna(
        {"has_document": False}
    )


def stream_dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate item changes and write each as accepted, or quarantined if required values are null."""
    replayer, (stream,) = _create_feed_streams(spark, folder, "order_item_changes")
    path = new_scratch_path(spark, "landed-changes")
    routes = feeds.route_changes(ITEM_FEED, stream)
    replayer.work_off(
        *(build_append_writer(df, f"{path}/{route}") for route, df in routes.items())
    )
    outputs = (
        spark.read.schema(df.schema).parquet(f"{path}/{route}")
        for route, df in routes.items()
    )
    return union_by_name(outputs).select(
        "change_id", "op", "order_item_id", "committed_at", "null_columns", "route"
    )


def stream_transaction_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join order and item changes committed in the same transaction."""
    replayer, streams = _create_feed_streams(spark, folder, *FEEDS)
    path = new_scratch_path(spark, "transactions")
    joined = feeds.join_changes_by_transaction(
        *streams, feeds.get_or_create_salt_count(spark, path)
    )
    replayer.work_off(build_append_writer(joined, path))
    return spark.read.schema(joined.schema).parquet(path)


def stream_change_rates(
    spark: SparkSession, folder: str, window: timedelta = HOUR
) -> DataFrame:
    """Count changes per commit-time window to measure the write load on the target."""
    replayer, streams = _create_feed_streams(spark, folder, *FEEDS)
    rates = feeds.WindowedChangeCounts(
        spark, new_scratch_path(spark, "change-rates"), window
    )
    replayer.work_off(rates.following(*streams))
    return rates.table.read()


def stream_edit_bursts(
    spark: SparkSession, folder: str, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Sessionize each order's changes so its document only needs to be rewritten once per session."""
    replayer, streams = _create_feed_streams(spark, folder, *FEEDS)
    sessions = feeds.EditSessions(spark, new_scratch_path(spark, "edit-bursts"), gap)
    replayer.work_off(sessions.following(*streams))
    return sessions.table.read()


def stream_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load each valid staged batch as it arrives and return the target documents."""
    orders, items = read_tables(spark, folder, *STAGED)
    replayer = BacklogReplayer(spark, new_scratch_path(spark, "backlog"))
    loader = BatchLoader(spark, new_scratch_path(spark, "deliveries"))
    writer = loader.following(
        replayer.stream("orders", orders, "row_id"),
        replayer.stream("items", items, "row_id"),
        replayer.stream("manifests", build_batch_manifests(orders, items), "batch_id"),
    )
    replayer.work_off(writer)
    return loader.documents.read()


def stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a stream of all stored documents against the source and return counts per verdict."""
    (documents,) = read_tables(spark, folder, "stored_documents")
    replayer = BacklogReplayer(spark, new_scratch_path(spark, "backlog"))
    verdict_totals = RunningVerdictTotals(
        spark, new_scratch_path(spark, "running-verdicts")
    )
    stream = replayer.stream("documents", documents, "document_id")
    replayer.work_off(
        verdict_totals.following(stream, *read_tables(spark, folder, *SOURCE))
    )
    return verdict_totals.table.read()
