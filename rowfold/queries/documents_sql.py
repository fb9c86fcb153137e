"""DuckDB reference queries for `documents`."""

from rowfold.queries.common_sql import (
    EMAIL,
    EXPLODED_ITEMS,
    EMBEDDED_ITEM,
    LINE_TOTAL,
    MIGRATED_ITEMS,
    NAME,
    STATUS,
    ORDERS_WITH_TOTALS,
    utc_text,
    to_exact_decimal,
)

SPLIT_LARGE_ORDERS = f"""
SELECT order_id AS _id, page_no, (count(*) OVER (PARTITION BY order_id))::INT AS page_count,
    list({EMBEDDED_ITEM} ORDER BY place) AS items, sum({LINE_TOTAL}) AS page_total,
    sum(page_total) OVER (PARTITION BY order_id) AS order_total
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY line_number, order_item_id) AS place,
        ((place + 49) // 50)::INT AS page_no
    FROM {MIGRATED_ITEMS})
GROUP BY order_id, page_no"""

CUSTOMER_DOCUMENTS = f"""
SELECT customer_id AS _id,
    first({NAME} ORDER BY ordered_at DESC, order_id DESC) AS name,
    first({EMAIL} ORDER BY ordered_at DESC, order_id DESC) AS email,
    count(*) AS order_count, sum(total) AS lifetime_total,
    list(struct_pack(id := order_id, status := {STATUS}, item_count, total)
        ORDER BY ordered_at DESC, order_id DESC)[:20] AS recent_orders
FROM {ORDERS_WITH_TOTALS} WHERE NOT is_deleted GROUP BY customer_id"""

_ORDERS_WITH_LINES = """(
    SELECT orders.*, coalesce(lines, []) AS lines, coalesce(total, 0) AS total
    FROM orders LEFT JOIN (
        SELECT l_orderkey, sum(amount) AS total,
            list(struct_pack(line_number := l_linenumber, part_id := l_partkey, amount) ORDER BY
                l_linenumber NULLS FIRST, l_partkey NULLS FIRST, amount NULLS FIRST) AS lines
        FROM (SELECT *, try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS amount
            FROM lineitem)
        GROUP BY l_orderkey) ON l_orderkey = o_orderkey)"""

NEST_SHARED_ORDERS = f"""
SELECT o_orderkey AS _id, struct_pack(id := o_custkey, name := trim(c_name, ' ')) AS customer,
    upper(trim(o_orderstatus, ' ')) AS status, lines AS items, total AS order_total
FROM {_ORDERS_WITH_LINES} LEFT JOIN customer ON c_custkey = o_custkey"""

NEST_THREE_LEVELS = f"""
SELECT c_custkey AS _id, c_name AS name, coalesce(listed, []) AS orders,
    coalesce(amount, 0) AS customer_total
FROM customer LEFT JOIN (
    SELECT o_custkey, sum(total) AS amount,
        list(struct_pack(id := o_orderkey, lines, total) ORDER BY o_orderkey) AS listed
    FROM {_ORDERS_WITH_LINES} GROUP BY o_custkey) ON o_custkey = c_custkey"""

INSPECT_DOCUMENTS = """
SELECT order_id AS _id, document_id IS NOT NULL AS found, status, d.customer.email AS customerEmail,
    [i.line_number FOR i IN items] AS lineNumbers, [i.line_total FOR i IN items] AS lineTotals,
    order_total AS orderTotal, migration
FROM (SELECT DISTINCT order_id FROM edit_requests WHERE request_type = 'inspect')
LEFT JOIN stored_documents d ON document_id = order_id
WHERE order_id IS NOT NULL"""

UNNEST_DOCUMENTS = f"""
SELECT document_id AS order_id, place::INT AS position, item.id AS order_item_id,
    item.line_number, item.sku, item.quantity, {to_exact_decimal("item.unit_price", 12)} AS unit_price,
    d.customer.id AS customer_id, status,
    if({utc_text("instant")} = ordered_at, instant, NULL) AS ordered_at
FROM {EXPLODED_ITEMS} JOIN (
    SELECT *, try_cast(ordered_at AS TIMESTAMPTZ) AS instant FROM stored_documents) d
    USING (document_id)"""
