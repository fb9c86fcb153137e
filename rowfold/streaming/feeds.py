"""Ingest, join and monitor the change feeds, deduplicating redelivered changes."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowfold import schemas
from rowfold.functions.sql import all_matching_labels, named
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import semi_join
from rowfold.plans.changes import (
    IS_DELETE,
    ITEM_FEED,
    ORDER_FEED,
    ChangeFeed,
    union_feeds,
)
from rowfold.schemas import BIGINT, TIMESTAMP, TEXT
from rowfold.sources.files import Journal
from rowfold.sources.folder import TableFolder
from rowfold.streaming.runner import build_foreach_batch_writer

ROUTES = ("accepted", "quarantined")


def route_changes(feed: ChangeFeed, changes: DataFrame) -> dict[str, DataFrame]:
    """Return one deduplicated stream per route; `null_columns` lists a row image's null fields."""
    null_columns_expr = all_matching_labels(
        {name: f"{name} IS NULL" for name in feed.table.names}
    )
    routed_df = changes.select(
        "*", *named(null_columns=f"IF({IS_DELETE}, '', {null_columns_expr})")
    ).selectExpr("*", "IF(null_columns = '', 'accepted', 'quarantined') AS route")
    return {
        r: routed_df.filter(routed_df.route == r).dropDuplicates(["change_id"])
        for r in ROUTES
    }


def get_or_create_salt_count(spark: SparkSession, path: str) -> int:
    """Return the salt count for the `join_changes_by_transaction` stream that writes to `path`.

    The count must stay fixed for the lifetime of the checkpoint. It is set on the first run to
    about the square root of the cluster's core count: each extra salt shrinks the largest task of
    a bulk transaction, but adds a copy of every order change to the state store.
    """
    journal = Journal(spark, f"{path}/_checkpoint/salts")
    if journal.last() is None:
        journal.append({"salts": math.isqrt(spark.sparkContext.defaultParallelism) + 1})
    return journal.last()["salts"]


def join_changes_by_transaction(
    order_changes: DataFrame, item_changes: DataFrame, salt_count: int
) -> DataFrame:
    """Join each order change to every item change in the same transaction.

    The join is salted to reduce skew. A transaction's item changes are spread over `salt_count`
    join keys and its order changes, which are fewer, are replicated to all of them. A bulk
    transaction is thus split across that many tasks.
    """
    unique_order_changes = order_changes.selectExpr(
        "txn_id",
        "change_id AS order_change_id",
        "order_id",
        "op AS order_op",
        "unix_micros(published_at) AS order_published",
    ).dropDuplicates(["order_change_id"])
    unique_item_changes = item_changes.selectExpr(
        "txn_id",
        "change_id AS item_change_id",
        "order_item_id",
        "op AS item_op",
        "unix_micros(published_at) AS item_published",
        f"pmod(hash(change_id), {salt_count}) AS salt",
    ).dropDuplicates(["item_change_id"])
    return (
        unique_order_changes.selectExpr(
            "*", f"explode(sequence(0, {salt_count - 1})) AS salt"
        )
        .join(unique_item_changes, ["txn_id", "salt"])
        .selectExpr(
            "order_change_id",
            "item_change_id",
            "txn_id",
            "order_id",
            "order_item_id",
            "order_op",
            "item_op",
            "item_published - order_published AS publish_gap_micros",
        )
    )


def _deduplicate_changes(
    order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    return union_feeds(order_changes, item_changes).dropDuplicates(
        ["feed", "change_id"]
    )


class WindowedChangeCounts:
    """Change counts by feed, operation and commit-time window. Late changes update their window."""

    _COUNTS = {
        "inserts": "count_if(op = 'insert')",
        "updates": "count_if(op = 'update')",
        "deletes": f"count_if({IS_DELETE})",
        "flagged_deleted": f"count_if(NOT {IS_DELETE} AND is_deleted)",
    }

    def __init__(self, spark: SparkSession, path: str, window_duration: timedelta):
        schema = schemas.struct(
            feed=TEXT, window_start=TIMESTAMP, **dict.fromkeys(self._COUNTS, BIGINT)
        )
        self.table = TableFolder(spark, path).table(
            "rates", ["feed", "window_start"], schema
        )
        self._window = (
            f"window(committed_at, '{window_duration.total_seconds()} seconds')"
        )

    def following(
        self, order_changes: DataFrame, item_changes: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that maintains the windowed counts."""
        counts = (
            _deduplicate_changes(order_changes, item_changes)
            .groupBy("feed", *named(window_start=f"{self._window}.start"))
            .agg(*named(**self._COUNTS))
        )
        return build_foreach_batch_writer(
            counts, self.table.folder, self.table.upsert, "update"
        )


class EditSessions:
    """Sessionizes each order's changes, allowing inactivity gaps of up to `gap_duration`.

    Spark's session windows need a watermark, which drops late changes. The stored sessions serve
    as the state instead: a micro-batch reopens the sessions of affected orders, regardless of age.
    """

    _COLUMNS = schemas.struct(
        order_id=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        order_change_count=BIGINT,
        item_change_count=BIGINT,
    )

    def __init__(self, spark: SparkSession, path: str, gap_duration: timedelta):
        key = ["order_id", "first_at"]
        self.table = TableFolder(spark, path).table(
            "bursts", key, self._COLUMNS, ranged=True
        )
        self._gap = gap_duration // timedelta(microseconds=1)

    def following(
        self, order_changes: DataFrame, item_changes: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that maintains the sessions."""
        changes = _deduplicate_changes(
            order_changes, item_changes.filter("order_id IS NOT NULL")
        )
        projected_df = changes.select("feed", "order_id", "committed_at")
        return build_foreach_batch_writer(
            projected_df, self.table.folder, self._apply, "append"
        )

    def _apply(self, changes: DataFrame) -> None:
        # Changes in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits even a hot order to one row per bucket in the window functions below.
        time_buckets = changes.groupBy("order_id", *named(slot=f"({self._slot})")).agg(
            *named(
                first_at="min(committed_at)",
                last_at="max(committed_at)",
                order_change_count=f"count_if(feed = '{ORDER_FEED.name}')",
                item_change_count=f"count_if(feed = '{ITEM_FEED.name}')",
            )
        )
        affected_order_ids = changes.select("order_id").distinct()
        existing_sessions = semi_join(
            self.table.read_near(changes), affected_order_ids, ["order_id"]
        )
        self.table.merge(
            self._merged(union_by_name([existing_sessions, time_buckets.drop("slot")])),
            removes="absorbed",
        )

    @property
    def _slot(self) -> str:
        return (
            f"unix_micros(committed_at) - pmod(unix_micros(committed_at), {self._gap})"
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions, marking all but the first in each as `absorbed`."""
        order_window = "PARTITION BY order_id ORDER BY first_at, last_at"
        previous_end = f"max(last_at) OVER ({order_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        over_session = "OVER (PARTITION BY order_id, burst)"
        session_columns = named(
            last_at=f"max(last_at) {over_session}",
            order_change_count=f"sum(order_change_count) {over_session}",
            item_change_count=f"sum(item_change_count) {over_session}",
            absorbed=f"first_at > min(first_at) {over_session}",
        )
        return (
            intervals.select(
                "*",
                *named(pause=f"unix_micros(first_at) - unix_micros({previous_end})"),
            )
            .select(
                "*",
                *named(burst=f"count_if(pause > {self._gap}) OVER ({order_window})"),
            )
            .select("order_id", "first_at", *session_columns)
            .distinct()
        )
