"""DuckDB reference queries for `changes`. For streaming jobs, they compute the final output."""

from rowfold.queries.common_sql import (
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    STATUS,
    ORDERS_WITH_TOTALS,
    any_null,
    documents,
    exact,
)
from rowfold.queries.quality_sql import VALIDATION_GATE


def _valid_changes_sql(feed: str, columns: str) -> str:
    return f"(SELECT DISTINCT * FROM {feed} WHERE op = 'delete' OR NOT {any_null(columns)})"


_ORDER_CHANGES = _valid_changes_sql("order_changes", ORDER_COLUMNS)
_ITEM_CHANGES = _valid_changes_sql("order_item_changes", ITEM_COLUMNS)


def _apply_changes_sql(
    table: str, changes: str, key: str, columns: str, condition: str
) -> str:
    return f"""SELECT {columns}, change_id AS last_change_id FROM (
        SELECT DISTINCT ON ({key}) *
        FROM (FROM {table} UNION ALL BY NAME FROM {changes} WHERE {condition})
        ORDER BY change_id DESC NULLS LAST)
    WHERE op IS DISTINCT FROM 'delete'"""


def _orders_after_changes_sql(condition: str) -> str:
    return _apply_changes_sql(
        "source_orders", _ORDER_CHANGES, "order_id", ORDER_COLUMNS, condition
    )


def _items_after_changes_sql(condition: str) -> str:
    return _apply_changes_sql(
        "source_order_items", _ITEM_CHANGES, "order_item_id", ITEM_COLUMNS, condition
    )


def _documents_after_changes_sql(condition: str) -> str:
    return documents(
        f"({_orders_after_changes_sql(condition)})",
        f"({_items_after_changes_sql(condition)})",
    )


APPLY_ORDER_CHANGES = _orders_after_changes_sql("true")
STREAM_REPLICATE_ITEMS = _items_after_changes_sql("true")
STREAM_REBUILD_DOCUMENTS = _documents_after_changes_sql("true")

_COMMITTED = "committed_at < TIMESTAMPTZ '2026-01-08 00:00:00+00'"
_PUBLISHED = "published_at < TIMESTAMPTZ '2026-01-08 00:00:00+00'"
_VISIBLE = f"{_COMMITTED} AND {_PUBLISHED}"

DOCUMENTS_AS_OF = _documents_after_changes_sql(_COMMITTED)


def _in_flight_sql(changes: str, key: str) -> str:
    return f"""(FROM {changes} WHERE {_COMMITTED}
        QUALIFY change_id = max(change_id) OVER (PARTITION BY {key}) AND NOT {_PUBLISHED})"""


CHANGES_IN_FLIGHT = f"""
WITH of_items AS {_in_flight_sql(_ITEM_CHANGES, "order_item_id")},
concerns AS (
    SELECT 'orders', change_id, order_id, published_at FROM {_in_flight_sql(_ORDER_CHANGES, "order_id")}
    UNION SELECT 'items', change_id, order_id, published_at FROM of_items WHERE op != 'delete'
    UNION SELECT 'items', change_id, seen.order_id, published_at
        FROM of_items JOIN ({_items_after_changes_sql(_VISIBLE)}) seen USING (order_item_id))
SELECT _id AS order_id,
    CASE WHEN v.items IS NULL THEN 'missing' WHEN e.items IS NULL THEN 'stale' ELSE 'outdated' END
        AS verdict,
    e.status AS expected_status, v.status AS visible_status,
    len(e.items) AS expected_items, len(v.items) AS visible_items,
    e.orderTotal AS expected_total, v.orderTotal AS visible_total, pending_changes, settled_at
FROM ({DOCUMENTS_AS_OF}) e FULL JOIN ({_documents_after_changes_sql(_VISIBLE)}) v USING (_id)
LEFT JOIN (
    SELECT order_id AS _id, count(*) AS pending_changes, max(published_at) AS settled_at
    FROM concerns GROUP BY ALL) USING (_id)
WHERE e IS DISTINCT FROM v"""

ORDER_HISTORY = f"""
WITH states AS (
    SELECT order_id, change_id, coalesce(committed_at, updated_at) AS valid_from,
        CASE WHEN op = 'delete' THEN 'removed' WHEN is_deleted THEN 'soft_deleted' ELSE 'live' END
            AS presence,
        if(op = 'delete', NULL, {STATUS}) AS status
    FROM (FROM source_orders UNION ALL BY NAME FROM {_ORDER_CHANGES}))
SELECT order_id, (row_number() OVER timeline)::INT AS version_no, presence, status, valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM (
    FROM states QUALIFY (presence, status) IS DISTINCT FROM
        lag((presence, status)) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST))
WINDOW timeline AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)"""

# Deduplicated changes from both feeds, with the number of times each was delivered.
_CHANGES = f"""(
    SELECT *, count(*) AS copies FROM (
        SELECT 'orders' AS feed, order_id AS key, {any_null(ORDER_COLUMNS)} AS lacking, *
        FROM order_changes
        UNION ALL BY NAME
        SELECT 'order_items' AS feed, order_item_id AS key, {any_null(ITEM_COLUMNS)} AS lacking, *
        FROM order_item_changes)
    GROUP BY ALL)"""

CHANGE_FEED_HEALTH = f"""
WITH changed AS (SELECT *, epoch_us(published_at) - epoch_us(committed_at) AS lag FROM {_CHANGES})
SELECT feed, make_timestamp(epoch_us(committed_at))::DATE AS commit_date,
    sum(copies)::BIGINT AS deliveries, count(*) AS changes,
    count(*) FILTER (lacking AND op != 'delete') AS incomplete,
    count(*) FILTER (lag > 3600000000) AS late, max(lag) AS max_lag_micros,
    count(*) FILTER (passed) AS overtaken
FROM (
    SELECT *, EXISTS (FROM changed x WHERE x.feed = c.feed AND x.key = c.key
        AND x.change_id > c.change_id AND x.published_at < c.published_at) AS passed
    FROM changed c)
GROUP BY ALL"""

STREAM_CHANGE_RATES = f"""
SELECT feed, to_timestamp(floor(epoch(committed_at) / 3600) * 3600) AS window_start,
    count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (op != 'delete' AND is_deleted) AS flagged_deleted
FROM {_CHANGES} GROUP BY ALL"""

STREAM_EDIT_BURSTS = f"""
SELECT order_id, min(committed_at) AS first_at, max(committed_at) AS last_at,
    count(*) FILTER (feed = 'orders') AS order_change_count,
    count(*) FILTER (feed = 'order_items') AS item_change_count
FROM (
    SELECT *, count(*) FILTER (pause > 600000000)
        OVER (PARTITION BY order_id ORDER BY committed_at) AS burst
    FROM (
        SELECT *, epoch_us(committed_at)
            - epoch_us(lag(committed_at) OVER (PARTITION BY order_id ORDER BY committed_at))
            AS pause
        FROM {_CHANGES} WHERE order_id IS NOT NULL))
GROUP BY order_id, burst"""

_NULL_COLUMNS = ", ".join(
    f"if({c} IS NULL, '{c}', NULL)" for c in ITEM_COLUMNS.split(", ")
)

STREAM_DEDUP_CHANGES = f"""
SELECT DISTINCT change_id, op, order_item_id, committed_at,
    if(op = 'delete', '', concat_ws(',', {_NULL_COLUMNS})) AS null_columns,
    if(null_columns = '', 'accepted', 'quarantined') AS route
FROM order_item_changes"""

STREAM_TOMBSTONES = f"""
SELECT order_id, if(op = 'delete', 'hard_delete', 'soft_delete') AS reason, change_id, committed_at,
    order_id IN (SELECT document_id FROM stored_documents) AS has_document
FROM (SELECT DISTINCT ON (order_id) * FROM {_ORDER_CHANGES} ORDER BY change_id DESC)
WHERE op = 'delete' OR is_deleted"""

STREAM_TRANSACTION_JOIN = """
SELECT DISTINCT o.change_id AS order_change_id, i.change_id AS item_change_id, txn_id, o.order_id,
    order_item_id, o.op AS order_op, i.op AS item_op,
    epoch_us(i.published_at) - epoch_us(o.published_at) AS publish_gap_micros
FROM order_changes o JOIN order_item_changes i USING (txn_id)"""

STREAM_LOAD_BATCHES = f"""
FROM ({documents("staged_orders", "staged_order_items", "batch_id, order_id", ", batch_id")})
WHERE batch_id IN (SELECT batch_id FROM ({VALIDATION_GATE}) WHERE passed)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY _id)"""

STREAM_RECONCILE = f"""
SELECT CASE
        WHEN order_id IS NULL THEN 'unknown_order'
        WHEN is_deleted THEN 'deleted_order'
        WHEN coalesce(len(items), 0) != item_count THEN 'item_count'
        WHEN {exact("order_total")} IS NULL THEN 'invalid_total'
        WHEN {exact("order_total")} != {exact("total")} THEN 'order_total'
        WHEN status IS DISTINCT FROM {STATUS} THEN 'status'
        ELSE 'ok'
    END AS verdict,
    count(*) AS document_count, coalesce(sum(len(items)), 0)::BIGINT AS embedded_items,
    min(document_id) AS first_document_id
FROM stored_documents LEFT JOIN {ORDERS_WITH_TOTALS} ON order_id = document_id GROUP BY ALL"""
