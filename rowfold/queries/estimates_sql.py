"""DuckDB reference queries for the jobs in `estimates` that have exact results."""

from rowfold.queries.common_sql import ACTIVE_ORDERS, MIGRATED_ITEMS

BOUNDED_SAMPLE = " UNION ALL ".join(
    f"""SELECT '{name}' AS list_name, (row_number() OVER (ORDER BY {sort_prefix}{key}))::INT AS position,
        {key} AS key_id
    FROM {source} QUALIFY position <= {limit}"""
    for name, source, sort_prefix, key, limit in (
        ("orders", ACTIVE_ORDERS, "", "order_id", 101),
        (
            "order_items",
            MIGRATED_ITEMS,
            "order_id, line_number, ",
            "order_item_id",
            1001,
        ),
        ("deleted_order_ids", "source_orders WHERE is_deleted", "", "order_id", 101),
        (
            "deleted_item_ids",
            "source_order_items WHERE is_deleted",
            "",
            "order_item_id",
            1001,
        ),
        ("documents", "stored_documents", "", "document_id", 101),
    )
)

BALANCED_KEY_RANGES = """
SELECT range_no, min(order_id) AS first_order_id, max(order_id) AS last_order_id,
    count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM (
    SELECT order_id,
        (64 * (rank() OVER (ORDER BY order_id) - 1) // count(*) OVER ())::INT AS range_no
    FROM source_order_items)
GROUP BY range_no"""
