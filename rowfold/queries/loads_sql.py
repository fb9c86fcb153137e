"""DuckDB reference SQL for the `loads` queries, assuming the source passes validation."""

from rowfold.queries.common_sql import (
    LAST_LOAD,
    LINE_TOTAL,
    ACTIVE_ORDERS,
    MIGRATED_ITEMS,
    STATUS,
    ORDERS_WITH_TOTALS,
    documents,
    utc_text,
)
from rowfold.queries.reconciliation_sql import LOAD_PLAN
from rowfold.queries.tables_sql import SOFT_DELETE, UPDATE_ROWS

BUILD_DOCUMENTS = documents("source_orders", "source_order_items")

RUN_SNAPSHOT = f"""
SELECT * REPLACE (
    [struct_update(i, unitPrice := i.unitPrice::VARCHAR, lineTotal := i.lineTotal::VARCHAR)
        FOR i IN items] AS items,
    orderTotal::VARCHAR AS orderTotal)
FROM ({BUILD_DOCUMENTS})
UNION ALL
SELECT * REPLACE (
    [if(i IS NULL, NULL, struct_pack(id := i.id, lineNumber := i.line_number, sku := i.sku,
        quantity := i.quantity, unitPrice := i.unit_price, lineTotal := i.line_total))
        FOR i IN items] AS items)
FROM stored_documents ANTI JOIN {ACTIVE_ORDERS} ON order_id = document_id"""

RESUME_SNAPSHOT = f"""
SELECT _id, _id IN (SELECT order_id FROM {ACTIVE_ORDERS}) AS loaded, status,
    coalesce(len(items), 0) AS item_count, orderTotal AS order_total
FROM ({RUN_SNAPSHOT})"""

INCREMENTAL_SNAPSHOT = f"""
SELECT order_id, changed_at,
    if(built, if(stored, 'replaced', 'inserted'), if(stored, 'left_stale', 'skipped')) AS action,
    if(built, {STATUS}, NULL) AS status, if(built, item_count, NULL) AS item_count,
    if(built, total, NULL) AS order_total
FROM (
    SELECT *, NOT is_deleted AND item_count > 0 AS built,
        order_id IN (SELECT document_id FROM stored_documents) AS stored,
        greatest(updated_at, (
            SELECT max(updated_at) FROM source_order_items i WHERE i.order_id = o.order_id))
            AS changed_at
    FROM {ORDERS_WITH_TOTALS} o)
WHERE changed_at >= {LAST_LOAD}"""

VERIFY_RERUN = f"""
WITH lines AS (
    SELECT i.order_id, amount, (u.quantity * unit_price::DECIMAL(22, 2)) AS new_amount,
        d.request_id IS NOT NULL AS dropped,
        u.quantity != i.quantity OR upper(trim(u.order_status, ' ')) != status
            OR {utc_text("order_updated_at")} != updated AS edited
    FROM (SELECT *, {LINE_TOTAL} AS amount FROM {MIGRATED_ITEMS}) i
    JOIN (SELECT order_id, {STATUS} AS status, {utc_text("updated_at")} AS updated
        FROM source_orders) USING (order_id)
    JOIN ({SOFT_DELETE}) d USING (order_id)
    JOIN ({UPDATE_ROWS}) u USING (order_item_id))
SELECT phase, count(DISTINCT order_id) AS document_count, count(order_id) AS embedded_item_count,
    coalesce(sum(if(phase = 'controlled_replacement', new_amount, amount)), 0) AS total_amount,
    count(DISTINCT order_id) FILTER (dropped AND phase = 'stale_target_detection')
        AS stale_documents,
    stale_documents = 0 AS reconciled,
    embedded_item_count = (SELECT count(*) FROM lines)
        AND count(*) FILTER (edited AND phase = 'controlled_replacement') = 0 AS same_fingerprint
FROM unnest(['baseline', 'unchanged_second_run', 'controlled_replacement',
    'stale_target_detection', 'targeted_stale_resolution', 'reset']) phases(phase)
LEFT JOIN lines ON NOT (dropped AND phase = 'targeted_stale_resolution')
GROUP BY phase"""

RESOLVE_STALE_TARGET = f"""
WITH loaded AS (SELECT _id, len(items) AS n FROM ({RUN_SNAPSHOT})),
stages AS (
    SELECT 'before_load' AS stage, document_id AS _id, len(items) AS n FROM stored_documents
    UNION ALL SELECT unnest(['after_load', 'after_delete']), * FROM loaded
    UNION ALL SELECT unnest(['before_load', 'after_load', 'after_delete']), NULL, NULL)
SELECT stage, count(_id) FILTER (NOT gone) AS target_documents,
    coalesce(sum(n) FILTER (NOT gone), 0)::BIGINT AS target_embedded_items,
    (SELECT count(*) FROM {ACTIVE_ORDERS}) - count(_id) FILTER (NOT is_deleted) AS missing_target_key,
    count(_id) FILTER (NOT gone AND is_deleted IS NOT FALSE) AS stale_target,
    count(_id) FILTER (NOT gone AND is_deleted) AS deleted_order_present,
    count(_id) FILTER (gone) AS removed
FROM (
    SELECT *, stage = 'after_delete' AND is_deleted IS TRUE AS gone
    FROM stages LEFT JOIN source_orders ON order_id = _id)
GROUP BY stage"""

DELETE_STALE = """
SELECT request_id, order_id, passed::INT AS deleted_count, passed,
    if(passed, coalesce(len(items), 0), 0) AS removed_items
FROM (
    SELECT *, document_id IS NOT NULL
        AND request_id = min(request_id) OVER (PARTITION BY order_id) AS passed
    FROM (SELECT DISTINCT * FROM edit_requests WHERE request_type = 'delete_document')
    LEFT JOIN stored_documents ON document_id = order_id)"""

REPAIR_IN_ROUNDS = f"""
WITH faults AS (
    SELECT order_id, action, count(*) OVER () AS total,
        ((row_number() OVER (ORDER BY order_id) - 1) // ((total + 3) // 4) + 1)::INT AS round_no
    FROM ({LOAD_PLAN}) WHERE action != 'unchanged'),
steps AS (
    SELECT round_no, count(*) FILTER (action = 'insert') AS inserted,
        count(*) FILTER (action = 'replace') AS replaced,
        count(*) FILTER (action = 'stale') AS deleted, max(order_id) AS last_key, total
    FROM faults GROUP BY ALL)
SELECT * EXCLUDE (total),
    (total - sum(inserted + replaced + deleted) OVER so_far)::BIGINT AS remaining,
    ((SELECT count(*) FROM stored_documents) + sum(inserted - deleted) OVER so_far)::BIGINT
        AS target_documents
FROM steps WINDOW so_far AS (ORDER BY round_no)"""

EDIT_AND_RELOAD = f"""
WITH asked AS (
    SELECT DISTINCT r.*, o.is_deleted AS was_deleted
    FROM edit_requests r JOIN source_orders o USING (order_id)),
flagging AS (
    FROM asked WHERE request_type = 'soft_delete' OR request_type = 'restore'
        AND order_id IN (SELECT order_id FROM source_order_items WHERE NOT is_deleted)),
updating AS (
    FROM asked SEMI JOIN (FROM source_order_items WHERE NOT is_deleted)
        USING (order_id, order_item_id)
    WHERE request_type = 'update' AND new_status IS NOT NULL AND new_quantity > 0),
applied AS (
    FROM (FROM flagging UNION ALL FROM updating) r
    WHERE request_type = 'restore' OR NOT coalesce(
        (SELECT arg_max(f.request_type = 'soft_delete', f.request_id) FROM flagging f
            WHERE f.order_id = r.order_id AND f.request_id < r.request_id),
        was_deleted)),
totals AS (
    SELECT order_id, sum({LINE_TOTAL}) AS total
    FROM (
        SELECT i.* REPLACE (coalesce(changed, quantity) AS quantity)
        FROM source_order_items i LEFT JOIN (
            SELECT order_item_id, arg_max(new_quantity, request_id) AS changed
            FROM applied WHERE request_type = 'update' GROUP BY ALL) USING (order_item_id))
    WHERE NOT is_deleted GROUP BY ALL),
edited AS (
    SELECT order_id,
        coalesce(arg_max(new_status, request_id) FILTER (request_type = 'update'), o.order_status)
            AS order_status,
        coalesce(arg_max(requested_at, request_id), o.updated_at) AS updated_at,
        coalesce(arg_max(request_type = 'soft_delete', request_id), o.is_deleted) AS is_deleted,
        count(request_id) AS applied_requests
    FROM source_orders o LEFT JOIN applied USING (order_id)
    GROUP BY order_id, o.order_status, o.updated_at, o.is_deleted)
SELECT edited.*, coalesce(total, 0) AS source_total,
    if(is_deleted, status, {STATUS}) AS document_status,
    if(is_deleted, order_total, total::VARCHAR) AS document_total,
    is_deleted AND document_id IS NOT NULL AS stale
FROM edited LEFT JOIN totals USING (order_id)
LEFT JOIN stored_documents ON document_id = order_id"""
