"""DuckDB SQL equivalents of the queries in `tables`."""

from rowfold.queries.common_sql import (
    ITEM_COLUMNS,
    ITEM_VALUES,
    ORDER_COLUMNS,
    ORDER_VALUES,
    ORDERS_WITH_TOTALS,
    any_null,
)
from rowfold.queries.quality_sql import audit

SCAN_TABLE = f"SELECT {ITEM_COLUMNS} FROM source_order_items"

_COLUMNS_WITH_DEFAULTS = "* REPLACE (coalesce(is_deleted, false) AS is_deleted)"


def _upsert_sql(table: str, updates_sql: str, key: str, columns: str) -> str:
    return f"""
    SELECT {columns},
        if({key} IN (SELECT {key} FROM {table}), 'overwritten', 'inserted') AS outcome
    FROM ({updates_sql})
    UNION ALL SELECT {columns}, 'kept' FROM {table} ANTI JOIN ({updates_sql}) USING ({key})"""


def _upsert_orders_sql(orders_table: str) -> str:
    updates_sql = f"""SELECT {_COLUMNS_WITH_DEFAULTS} FROM staged_orders WHERE NOT {any_null(ORDER_VALUES)}
        QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id)"""
    return _upsert_sql(orders_table, updates_sql, "order_id", ORDER_COLUMNS)


UPSERT_ORDERS = _upsert_orders_sql("source_orders")


def _upsert_items_sql(items_table: str) -> str:
    candidates_sql = f"""SELECT {_COLUMNS_WITH_DEFAULTS} FROM staged_order_items
        WHERE NOT {any_null(ITEM_VALUES)} AND quantity > 0 AND unit_price >= 0
            AND order_id IN (SELECT order_id FROM ({UPSERT_ORDERS}))
        QUALIFY row_id = max(row_id) OVER (PARTITION BY order_item_id)"""
    updates_sql = f"""FROM (
            FROM ({candidates_sql})
            QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id, line_number)
        ) c WHERE NOT EXISTS (FROM {items_table} s WHERE s.order_id = c.order_id
            AND s.line_number = c.line_number AND s.order_item_id != c.order_item_id)"""
    return _upsert_sql(items_table, updates_sql, "order_item_id", ITEM_COLUMNS)


UPSERT_ORDER_ITEMS = _upsert_items_sql("source_order_items")

SEED_SOURCE = f"""
WITH orders_1 AS ({UPSERT_ORDERS}), items_1 AS ({UPSERT_ORDER_ITEMS}),
    orders_2 AS ({_upsert_orders_sql("orders_1")}), items_2 AS ({_upsert_items_sql("items_1")})
{audit("'before' AS stage", "source_orders", "source_order_items")}
UNION ALL {audit("'first_load'", "orders_1", "items_1")}
UNION ALL {audit("'second_load'", "orders_2", "items_2")}"""


def _key_exists_sql(table: str, *key_columns: str) -> str:
    join_condition = " AND ".join(f"x.{column} = r.{column}" for column in key_columns)
    return f"""(EXISTS (FROM source_{table} x WHERE {join_condition})
        OR EXISTS (FROM staged_{table} x WHERE {join_condition} AND x.row_id < r.row_id))"""


INSERT_CHECKED = f"""
WITH faults(batch_id, has_null, fails_check, key_taken, line_taken, orphan) AS (
    SELECT batch_id, {any_null(ORDER_VALUES)}, false, {_key_exists_sql("orders", "order_id")}, false, false
    FROM staged_orders r
    UNION ALL
    SELECT batch_id, {any_null(ITEM_VALUES)}, quantity <= 0 OR unit_price < 0,
        {_key_exists_sql("order_items", "order_item_id")},
        {_key_exists_sql("order_items", "order_id", "line_number")},
        order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM source_orders)
            AND NOT EXISTS (FROM staged_orders x
                WHERE x.batch_id = r.batch_id AND x.order_id = r.order_id)
    FROM staged_order_items r)
SELECT batch_id, count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (fails_check) AS check_rows, count(*) FILTER (key_taken) AS key_conflicts,
    count(*) FILTER (line_taken) AS line_conflicts, count(*) FILTER (orphan) AS orphan_rows,
    null_rows + check_rows + key_conflicts + line_conflicts + orphan_rows = 0 AS accepted,
    if(accepted, count(*), 0) AS inserted_rows
FROM faults GROUP BY batch_id"""

UPDATE_ROWS = """
WITH accepted AS (
    SELECT DISTINCT r.*
    FROM edit_requests r JOIN source_orders o USING (order_id)
    JOIN source_order_items i USING (order_id, order_item_id)
    WHERE request_type = 'update' AND NOT o.is_deleted AND NOT i.is_deleted
        AND new_status IS NOT NULL AND new_quantity > 0)
SELECT i.order_item_id, i.order_id, coalesce(of_item.new_quantity, quantity) AS quantity,
    coalesce(of_item.requested_at, i.updated_at) AS item_updated_at,
    coalesce(of_order.new_status, order_status) AS order_status,
    coalesce(of_order.requested_at, o.updated_at) AS order_updated_at,
    of_item.request_id AS item_request_id, of_order.request_id AS order_request_id
FROM source_order_items i
LEFT JOIN source_orders o ON o.order_id = i.order_id
LEFT JOIN (SELECT DISTINCT ON (order_item_id) * FROM accepted ORDER BY request_id DESC) of_item
    ON of_item.order_item_id = i.order_item_id
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM accepted ORDER BY request_id DESC) of_order
    ON of_order.order_id = i.order_id"""

SOFT_DELETE = """
SELECT o.order_id, is_deleted OR request_id IS NOT NULL AS is_deleted,
    coalesce(requested_at, updated_at) AS updated_at, request_id
FROM source_orders o LEFT JOIN (
    SELECT DISTINCT ON (order_id) * FROM edit_requests
    WHERE request_type = 'soft_delete' ORDER BY request_id) r
    ON r.order_id = o.order_id AND NOT o.is_deleted"""

RESTORE_ROWS = f"""
SELECT order_id, o.is_deleted AND request_id IS NULL AS is_deleted,
    coalesce(requested_at, updated_at) AS updated_at, request_id,
    o.is_deleted AND request_id IS NOT NULL AS revived, item_count AS live_items
FROM {ORDERS_WITH_TOTALS} o LEFT JOIN (
    SELECT DISTINCT ON (order_id) * FROM edit_requests
    WHERE request_type = 'restore' ORDER BY request_id DESC) USING (order_id)"""
