"""Change data capture (CDC) feeds for the source tables, with at-least-once, unordered delivery.

For each row, the change with the highest `change_id` takes precedence, so all results in this
module are independent of duplicates and delivery order.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowfold import schemas
from rowfold.functions.sql import any_null, first_matching_label, named, quoted
from rowfold.functions.times import timestamp_literal, utc_date
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import last_per_key, merge
from rowfold.operators.running import OrderedGroups, RunningAggregate
from rowfold.plans.orders import STATUS, build_order_documents

IS_DELETE = "op = 'delete'"


@dataclass(frozen=True)
class ChangeFeed:
    """The change feed of one table, defined by the table's name, primary key and schema."""

    name: str
    key: str
    table: StructType

    @property
    def incomplete(self) -> str:
        """SQL predicate for changes with a missing value. Deletes require only the key."""
        return f"(NOT {IS_DELETE} AND {any_null(self.table.names)})"

    def usable(self, changes: DataFrame) -> DataFrame:
        """Filter out incomplete changes."""
        return changes.filter(f"NOT {self.incomplete}")

    def deciding(self, changes: DataFrame) -> DataFrame:
        """Return the latest usable change per key from a batch or streaming DataFrame."""
        return last_per_key(self.usable(changes), [self.key], "change_id")

    def applied(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the changes into the snapshot, setting `last_change_id` on upserted rows."""
        return merge(
            snapshot.selectExpr("*", "bigint(NULL) AS last_change_id"),
            self.deciding(changes).withColumnRenamed("change_id", "last_change_id"),
            [self.key],
            removes=IS_DELETE,
        )


ORDER_FEED = ChangeFeed("orders", "order_id", schemas.ORDERS)
ITEM_FEED = ChangeFeed("order_items", "order_item_id", schemas.ORDER_ITEMS)


def union_feeds(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
    """Union both feeds on their common columns, adding `feed`, `row_key` and `incomplete`."""
    common_columns = [
        n for n in schemas.ORDER_CHANGES.names if n in schemas.ORDER_ITEM_CHANGES.names
    ]
    return union_by_name(
        changes.select(
            *named(
                feed=quoted(feed.name), row_key=feed.key, incomplete=feed.incomplete
            ),
            *common_columns,
        )
        for feed, changes in ((ORDER_FEED, order_changes), (ITEM_FEED, item_changes))
    )


def documents_as_of(
    orders: DataFrame,
    items: DataFrame,
    order_changes: DataFrame,
    item_changes: DataFrame,
    cut_over: datetime,
) -> DataFrame:
    """Build documents with all changes committed before `cut_over`, including late arrivals."""
    before_cut_over = f"committed_at < {timestamp_literal(cut_over)}"
    return build_order_documents(
        ORDER_FEED.applied(orders, order_changes.filter(before_cut_over)),
        ITEM_FEED.applied(items, item_changes.filter(before_cut_over)),
    )


def changed_orders(
    orders: DataFrame, items: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the key and `changed_at` of orders whose row or items changed at or after `watermark`."""
    updates = union_by_name(
        df.select("order_id", "updated_at") for df in (orders, items)
    )
    recent_updates = updates.filter(f"updated_at >= {timestamp_literal(watermark)}")
    latest_updates = recent_updates.groupBy("order_id").agg(
        *named(changed_at="max(updated_at)")
    )
    return orders.select("order_id").join(latest_updates, "order_id")


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's presence and normalized status."""
    # Sort snapshot rows just before the feed's first change to keep the `change_id` range narrow.
    min_change_id = changes.selectExpr("nvl(min(change_id), 0)").first()[0]
    snapshot = orders.selectExpr(
        "*",
        f"{min_change_id}L AS change_id",
        "'snapshot' AS op",
        "updated_at AS committed_at",
    )
    presence = first_matching_label(
        {"removed": IS_DELETE, "soft_deleted": "is_deleted"}, "live"
    )
    columns = named(
        order_id="order_id",
        change_id="change_id",
        from_feed="op != 'snapshot'",
        state=f"struct({presence} AS presence, IF({IS_DELETE}, NULL, {STATUS}) AS status)",
        valid_from="committed_at",
    )
    states = snapshot.select(*columns).union(
        ORDER_FEED.usable(changes).select(*columns).distinct()
    )

    ordered_groups = OrderedGroups.measure(
        states, ["order_id"], ["change_id", "from_feed"]
    )
    transitions = ordered_groups.with_running(
        states, previous=RunningAggregate("max", "struct(change_id, from_feed, state)")
    ).filter("previous.state IS DISTINCT FROM state")
    return ordered_groups.with_running(
        transitions,
        earlier=RunningAggregate("sum", "1"),
        next=RunningAggregate(
            "min", "struct(change_id, from_feed, valid_from)", after=True
        ),
    ).selectExpr(
        "order_id",
        "int(nvl(earlier, 0) + 1) AS version_no",
        "state.*",
        "valid_from",
        "next.valid_from AS valid_to",
    )


def compute_feed_health(
    order_changes: DataFrame, item_changes: DataFrame, late_threshold: timedelta
) -> DataFrame:
    """Report duplicate, incomplete, late and out-of-order deliveries per feed and UTC day.

    A change is out of order (`overtaken`) if a later change to the same row was published first.
    """
    key_columns = ["feed", "row_key"]
    changes = (
        union_feeds(order_changes, item_changes)
        .groupBy(
            *key_columns, "change_id", "committed_at", "published_at", "incomplete"
        )
        .agg(*named(copies="count(*)"))
    )
    lag = "unix_micros(published_at) - unix_micros(committed_at)"
    metrics = named(
        deliveries="sum(copies)",
        changes="count(*)",
        incomplete="count_if(incomplete)",
        late=f"count_if({lag} > {late_threshold // timedelta(microseconds=1)})",
        max_lag_micros=f"max({lag})",
        overtaken="count_if(first_successor < published_at)",
    )
    return (
        OrderedGroups.measure(changes, key_columns, ["change_id"])
        .with_running(
            changes, first_successor=RunningAggregate("min", "published_at", after=True)
        )
        .groupBy("feed", *named(commit_date=utc_date("committed_at")))
        .agg(*metrics)
    )
