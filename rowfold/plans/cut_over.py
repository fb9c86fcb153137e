"""Detect cut-over mismatches caused by changes that are committed but not yet published."""

from datetime import datetime

from pyspark.sql import DataFrame

from rowfold.functions.sql import first_matching_label, named
from rowfold.functions.times import timestamp_literal
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.operators.keyed import join_many_to_one, lookup_join
from rowfold.plans import expected
from rowfold.plans.changes import IS_DELETE, ITEM_FEED, ORDER_FEED, ChangeFeed
from rowfold.workspace import materialize

# The weights sum to zero for an item that is present in both views.
_VIEW_WEIGHTS = {"expected": 1, "visible": -1}


def find_cut_over_mismatches(
    orders: DataFrame,
    items: DataFrame,
    order_changes: DataFrame,
    item_changes: DataFrame,
    cut_over: datetime,
) -> DataFrame:
    """Find orders whose expected and visible documents differ at `cut_over`.

    The expected view includes all changes committed by then; the visible view includes only those
    also published. A change is in flight if it is the latest for an expected row but unpublished.
    Only orders affected by such changes are compared, item by item, without building documents.
    """
    cut_over_ts = timestamp_literal(cut_over)
    is_committed = f"committed_at < {cut_over_ts}"
    is_published = f"published_at < {cut_over_ts}"
    view_filters = {
        "expected": is_committed,
        "visible": f"{is_committed} AND {is_published}",
    }

    def get_in_flight_changes(feed: ChangeFeed, changes: DataFrame) -> DataFrame:
        return feed.deciding(changes.filter(is_committed)).filter(f"NOT {is_published}")

    pending = _count_pending_changes(
        get_in_flight_changes(ORDER_FEED, order_changes),
        get_in_flight_changes(ITEM_FEED, item_changes),
        ITEM_FEED.applied(items, item_changes.filter(view_filters["visible"])),
    )
    pending = materialize(pending, "pending-changes")

    def build_views(
        feed: ChangeFeed, snapshot: DataFrame, changes: DataFrame
    ) -> DataFrame:
        views = union_by_name(
            feed.applied(snapshot, changes.filter(condition)).selectExpr(
                "*", f"'{view}' AS view"
            )
            for view, condition in view_filters.items()
        )
        affected_rows = join_many_to_one(
            expected.kept(views), pending, ["order_id"], "semi"
        )
        return materialize(affected_rows, f"concerned-{feed.name}")

    return _find_mismatched_documents(
        build_views(ORDER_FEED, orders, order_changes),
        build_views(ITEM_FEED, items, item_changes),
    ).join(pending, "order_id")


def _count_pending_changes(
    order_changes: DataFrame, item_changes: DataFrame, visible_items: DataFrame
) -> DataFrame:
    """Count pending changes per order. Moving an item counts toward both its old and new order."""
    parent_orders = visible_items.selectExpr(
        "order_item_id", "order_id AS visible_order"
    )
    affected_order_ids = (
        f"array_distinct(array(IF({IS_DELETE}, NULL, order_id), visible_order))"
    )
    item_changes_by_order = lookup_join(
        item_changes, parent_orders, ["order_item_id"]
    ).selectExpr(
        f"explode(array_compact({affected_order_ids})) AS order_id", "published_at"
    )
    all_changes = order_changes.select("order_id", "published_at").union(
        item_changes_by_order
    )
    aggregates = named(pending_changes="count(*)", settled_at="max(published_at)")
    return all_changes.groupBy("order_id").agg(*aggregates)


def _find_mismatched_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find documents that would differ between the two views, given the active rows of each."""
    header = f"array({', '.join(f'string({sql})' for sql in expected.HEADER_FIELDS.values())})"
    view_summaries, weighted_items = [], []
    for view, weight in _VIEW_WEIGHTS.items():
        view_orders, view_items = (
            df.filter(f"view = '{view}'") for df in (orders, items)
        )
        documents = expected.with_totals(view_orders, view_items).filter(
            "item_count > 0"
        )
        summary_columns = {
            f"{view}_header": header,
            f"{view}_status": expected.HEADER_FIELDS["status"],
            f"{view}_items": "item_count",
            f"{view}_total": "order_total",
        }
        view_summaries.append(documents.select("order_id", *named(**summary_columns)))
        weighted_items.append(
            expected.expected_items(view_items).selectExpr("*", f"{weight} AS surplus")
        )

    unmatched_items = union_and_sum(
        weighted_items, by=["order_id", *expected.ITEM_FIELDS]
    ).filter("surplus != 0")
    item_mismatch_flags = unmatched_items.selectExpr(
        "order_id", "true AS other_items"
    ).distinct()
    verdicts = {"missing": "visible_items IS NULL", "stale": "expected_items IS NULL"}
    return (
        view_summaries[0]
        .join(view_summaries[1], "order_id", "full")
        .join(item_mismatch_flags, "order_id", "left")
        .filter("other_items OR expected_header IS DISTINCT FROM visible_header")
        .select(
            "order_id",
            *named(verdict=first_matching_label(verdicts, "outdated")),
            *(
                f"{view}_{name}"
                for name in ("status", "items", "total")
                for view in _VIEW_WEIGHTS
            ),
        )
    )
