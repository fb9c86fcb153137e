"""Validate keyed edit requests from operators. `refusal` is null for accepted requests."""

from pyspark.sql import DataFrame

from rowfold.functions.sql import first_matching_label, list_length, named
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import lookup_join
from rowfold.operators.running import OrderedGroups, RunningAggregate
from rowfold.plans.orders import IS_ACTIVE
from rowfold.workspace import materialize


def get_distinct_requests(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the deduplicated requests of the given type."""
    return requests.filter(requests.request_type == request_type).distinct()


def validate_updates(
    orders: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Check updates for an active order, an active item in it, a status and a positive quantity."""
    rejection_rules = {
        "unknown_order": "order_deleted IS NULL",
        "deleted_order": "order_deleted",
        "unknown_item": "item_deleted IS NULL",
        "deleted_item": "item_deleted",
        "item_of_other_order": "item_order != order_id",
        "no_status": "new_status IS NULL",
        "bad_quantity": "nvl(new_quantity, 0) <= 0",
    }
    order_lookup = orders.selectExpr("order_id", "is_deleted AS order_deleted")
    item_lookup = items.selectExpr(
        "order_item_id", "order_id AS item_order", "is_deleted AS item_deleted"
    )
    updates = get_distinct_requests(requests, "update")
    requested_items = lookup_join(
        updates.select("request_id", "order_item_id"), item_lookup, ["order_item_id"]
    )
    return (
        lookup_join(updates, order_lookup, ["order_id"])
        .join(requested_items.drop("order_item_id"), "request_id")
        .select(
            *requests.columns, *named(refusal=first_matching_label(rejection_rules))
        )
    )


def validate_flag_changes(
    orders: DataFrame, requests: DataFrame, request_type: str
) -> DataFrame:
    """Check that soft deletes or restores target existing orders. `was_deleted` is the prior flag."""
    deletion_flags = orders.selectExpr("order_id", "is_deleted AS was_deleted")
    return lookup_join(
        get_distinct_requests(requests, request_type), deletion_flags, ["order_id"]
    ).select(
        "request_id",
        "order_id",
        "requested_at",
        "was_deleted",
        *named(refusal=first_matching_label({"unknown_order": "was_deleted IS NULL"})),
    )


def validate_in_sequence(
    orders: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Validate updates, soft deletes and restores against the state left by earlier requests.

    A restore also requires an active item. `applied` marks requests that write values: all accepted
    ones except deletes of already deleted orders. The order's deletion flag is the only dependency
    between requests, so it is enough to track the last request that set it.
    """
    orders_as_active = orders.selectExpr("order_id", "false AS is_deleted")
    flag_changes = union_by_name(
        get_distinct_requests(requests, request_type)
        for request_type in ("soft_delete", "restore")
    )
    edits = union_by_name(
        [validate_updates(orders_as_active, items, requests), flag_changes]
    )
    deletion_flags = orders.selectExpr("order_id", "is_deleted AS was_deleted")
    orders_with_items = (
        items.filter(IS_ACTIVE).selectExpr("order_id", "true AS has_items").distinct()
    )
    edits = lookup_join(
        lookup_join(edits, deletion_flags, ["order_id"]),
        orders_with_items,
        ["order_id"],
    )
    edits = materialize(edits, "edit-requests")

    is_empty_restore = "request_type = 'restore' AND has_items IS NULL"
    sets_flag = f"request_type != 'update' AND NOT ({is_empty_restore})"
    flag_expr = f"IF({sets_flag}, struct(request_id, request_type = 'soft_delete' AS deleted), NULL)"
    matched_edits = edits.filter("was_deleted IS NOT NULL")
    ordered_groups = OrderedGroups.measure(matched_edits, ["order_id"], ["request_id"])
    edits_with_state = ordered_groups.with_running(
        matched_edits, last_set=RunningAggregate("max", flag_expr)
    )

    is_deleted = "nvl(last_set.deleted, was_deleted)"
    rejection_rules = {
        "unknown_order": "was_deleted IS NULL",
        "deleted_order": f"request_type = 'update' AND {is_deleted}",
        "no_live_items": is_empty_restore,
    }
    rejection_reason = f"nvl({first_matching_label(rejection_rules)}, refusal)"
    is_applied = f"{rejection_reason} IS NULL AND NOT (request_type = 'soft_delete' AND {is_deleted})"
    all_edits = union_by_name([edits_with_state, edits.filter("was_deleted IS NULL")])
    return all_edits.select(
        *requests.columns, *named(refusal=rejection_reason, applied=is_applied)
    )


def validate_deletions(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Check that each deletion removes exactly one document. Only the first per key can pass."""
    deletions = get_distinct_requests(requests, "delete_document").select(
        "request_id", "order_id"
    )
    item_counts = documents.select(
        *named(order_id="_id", item_count=list_length("items.id"))
    )
    accepted_deletions = (
        deletions.groupBy("order_id")
        .agg(*named(request_id="min(request_id)"))
        .join(item_counts, "order_id")
        .drop("order_id")
    )
    return deletions.join(accepted_deletions, "request_id", "left").selectExpr(
        "request_id",
        "order_id",
        "nvl2(item_count, 1, 0) AS deleted_count",
        "item_count IS NOT NULL AS passed",
        "nvl(item_count, 0) AS removed_items",
    )
