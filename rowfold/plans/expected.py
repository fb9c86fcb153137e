"""Derive the expected contents of the collection from the source tables alone.

This module intentionally reimplements the mapping. It shares no field expressions with the
document builder, so a bug there is not masked during reconciliation. It performs no validation.
"""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named, struct_of
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one, semi_join

_UTC_FORMAT = (
    """map('timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss'Z'")"""
)

# Maps each document header field to a SQL expression over the order's columns.
HEADER_FIELDS = {
    "customer.id": "customer_id",
    "customer.name": "btrim(customer_first_name, ' ') || ' ' || btrim(customer_last_name, ' ')",
    "customer.email": "lcase(btrim(customer_email, ' '))",
    "ordered_at": f"to_csv(struct(ordered_at), {_UTC_FORMAT})",
    "updated_at": f"to_csv(struct(updated_at), {_UTC_FORMAT})",
    "status": "ucase(btrim(order_status, ' '))",
    "migration.source": "'postgresql'",
    "migration.mode": "'snapshot'",
}

# The equivalent mapping for embedded items, with amounts kept as decimals.
ITEM_FIELDS = {
    "id": "order_item_id",
    "line_number": "line_number",
    "sku": "btrim(sku, ' ')",
    "quantity": "quantity",
    "unit_price": "unit_price",
    "line_total": "CAST(unit_price * quantity AS DECIMAL(22, 2))",
}
ITEM_SORT_KEYS = ("line_number", "id")

# The columns of `expected_items` in document format, with amounts cast to strings.
ITEM_TEXT_FIELDS = {
    n: f"string({n})" if n in ("unit_price", "line_total") else n for n in ITEM_FIELDS
}


def kept(df: DataFrame) -> DataFrame:
    """Return the rows of either source table that are not soft-deleted."""
    return df.filter("is_deleted = false")


def filter_deleted(df: DataFrame) -> DataFrame:
    """Return the rows of either source table whose own deletion flag is set."""
    return df.filter("is_deleted = true")


def expected_items(items: DataFrame) -> DataFrame:
    """Return each active item in its embedded form, with its `order_id`."""
    return kept(items).select("order_id", *named(**ITEM_FIELDS))


def with_totals(
    orders: DataFrame, items: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Add each order's `item_count` and exact `order_total`, both 0 if it has no active items.

    `extra_aggregates` are also computed over `expected_items`. Items are aggregated before the
    join, so even a very large order costs no more than scanning its items.
    """
    aggregates = named(
        _count="count(*)",
        _total="sum(CAST(line_total AS DECIMAL(38, 2)))",
        **extra_aggregates,
    )
    return (
        orders.join(
            expected_items(items).groupBy("order_id").agg(*aggregates),
            "order_id",
            "left",
        )
        .select("*", *named(item_count="nvl(_count, 0)", order_total="nvl(_total, 0)"))
        .drop("_count", "_total")
    )


def build_expected_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one nested row per active order with string amounts. Empty orders get `[]`, total `0`."""
    item_struct = struct_of(**ITEM_TEXT_FIELDS)
    sorted_items = f"sort_array(array_agg(struct({', '.join(ITEM_SORT_KEYS)}, {item_struct} AS item))).item"
    customer_fields = {
        name: HEADER_FIELDS[f"customer.{name}"] for name in ("id", "name", "email")
    }
    active_orders = kept(orders)
    active_items = semi_join(kept(items), active_orders, ["order_id"])
    return with_totals(active_orders, active_items, listed=sorted_items).select(
        "order_id",
        *named(
            customer=struct_of(**customer_fields),
            **{
                name: HEADER_FIELDS[name]
                for name in ("ordered_at", "updated_at", "status")
            },
            items="nvl(listed, array())",
            order_total="IF(item_count = 0, '0', string(order_total))",
        ),
    )


def find_excluded_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The rows that no document holds: deleted orders, deleted items, and items they hide."""
    items_of_deleted_orders = join_many_to_one(
        kept(items), filter_deleted(orders), ["order_id"], "semi"
    )
    exclusions = {
        "deleted_order": (filter_deleted(orders), "order_id"),
        "deleted_item": (filter_deleted(items), "order_item_id"),
        "hidden_item": (items_of_deleted_orders, "order_item_id"),
    }
    return union_by_name(
        df.selectExpr(
            f"'{reason}' AS kind", f"{key} AS key_id", "order_id", "updated_at"
        )
        for reason, (df, key) in exclusions.items()
    )
