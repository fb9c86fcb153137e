"""DuckDB SQL equivalents of the queries in `reconciliation`."""

from rowfold.queries.common_sql import (
    EMAIL,
    EXPLODED_ITEMS,
    LAST_LOAD,
    LINE_TOTAL,
    ACTIVE_ORDERS,
    MIGRATED_ITEMS,
    MIGRATION,
    NAME,
    STATUS,
    ORDERS_WITH_TOTALS,
    exact,
    utc_text,
    to_exact_decimal,
)

EXPECTED_DOCUMENTS = f"""
SELECT order_id, struct_pack(id := customer_id, name := {NAME}, email := {EMAIL}) AS customer,
    {utc_text("ordered_at")} AS ordered_at, {utc_text("updated_at")} AS updated_at,
    {STATUS} AS status, coalesce(items, []) AS items, coalesce(total::VARCHAR, '0') AS order_total
FROM {ACTIVE_ORDERS} LEFT JOIN (
    SELECT order_id, sum({LINE_TOTAL}) AS total,
        list(struct_pack(id := order_item_id, line_number, sku := trim(sku, ' '), quantity,
                unit_price := unit_price::VARCHAR, line_total := {LINE_TOTAL}::VARCHAR)
            ORDER BY line_number, order_item_id) AS items
    FROM {MIGRATED_ITEMS} GROUP BY ALL) USING (order_id)"""

# `compared` has one row per key present in both source and target, with all its check results.
_COMPARISON_CTES = f"""
shared AS (
    SELECT order_id, e.items AS wanted, coalesce(d.items, []) AS stored,
        e.order_total AS source_total, d.order_total AS stored_total,
        d.customer IS DISTINCT FROM e.customer OR d.status IS DISTINCT FROM e.status
            OR d.ordered_at IS DISTINCT FROM e.ordered_at
            OR d.updated_at IS DISTINCT FROM e.updated_at
            OR d.migration IS DISTINCT FROM {MIGRATION} AS other_header
    FROM ({EXPECTED_DOCUMENTS}) e JOIN stored_documents d ON document_id = order_id),
pairs AS (
    SELECT order_id,
        (w.id, w.line_number, w.sku, w.quantity)
            IS DISTINCT FROM (s.id, s.line_number, s.sku, s.quantity) AS other_goods,
        {exact("w.unit_price")} != {exact("s.unit_price")} AS other_price,
        {exact("w.line_total")} != {exact("s.line_total")} AS other_total
    FROM (SELECT order_id, unnest(wanted[:len(stored)]) AS w, unnest(stored[:len(wanted)]) AS s
        FROM shared)),
pair_counts AS (
    SELECT order_id, count(*) FILTER (other_goods) + count(*) FILTER (other_price) AS item_values,
        count(*) FILTER (other_total) AS line_total,
        2 * count(*) - count(other_price) - count(other_total) AS invalid_summary
    FROM pairs GROUP BY ALL),
line_sums AS (
    SELECT document_id AS order_id, sum(amount) AS line_sum, count(amount) < count(*) AS unsummable
    FROM (SELECT document_id, {exact("item.line_total")} AS amount FROM {EXPLODED_ITEMS}) GROUP BY ALL),
compared AS (
    SELECT order_id, other_header, stored_total, source_total,
        [s.line_number FOR s IN stored] AS numbers,
        (len(wanted) != len(stored))::BIGINT AS per_order_item_count,
        ([(w.id, w.line_number) FOR w IN wanted]
            IS DISTINCT FROM [(s.id, s.line_number) FOR s IN stored])::BIGINT AS item_keys,
        (list_count(numbers) < len(numbers) OR numbers != list_sort(numbers))::BIGINT
            AS line_ordering,
        coalesce(item_values, 0) AS item_values, coalesce(line_total, 0) AS line_total,
        coalesce(invalid_summary, 0) AS invalid_summary,
        if(unsummable, NULL, coalesce(line_sum, 0::BIGNUM) = {exact("stored_total")}) AS own_lines,
        {exact("source_total")} = {exact("stored_total")} AS against_source
    FROM shared LEFT JOIN pair_counts USING (order_id) LEFT JOIN line_sums USING (order_id))"""

_ITEM_COUNTS = (
    "per_order_item_count",
    "item_keys",
    "line_ordering",
    "item_values",
    "line_total",
    "invalid_summary",
)

ITEM_MISMATCHES = f"""
WITH {_COMPARISON_CTES}
SELECT order_id, {", ".join(_ITEM_COUNTS)} FROM compared WHERE {" + ".join(_ITEM_COUNTS)} > 0"""

TOTAL_MISMATCHES = f"""
WITH {_COMPARISON_CTES}
FROM (
    SELECT order_id, stored_total, source_total::DECIMAL(38, 2) AS source_total,
        CASE own_lines WHEN true THEN 'equal' WHEN false THEN 'different' ELSE 'invalid' END
            AS own_lines,
        CASE against_source WHEN true THEN 'equal' WHEN false THEN 'different' ELSE 'invalid' END
            AS against_source
    FROM compared)
WHERE own_lines != 'equal' OR against_source != 'equal'"""

LOAD_PLAN = f"""
WITH {_COMPARISON_CTES}
SELECT order_id,
    CASE WHEN stored_items IS NULL THEN 'insert' WHEN expected_items IS NULL THEN 'stale'
         WHEN NOT other_header AND against_source AND {" + ".join(_ITEM_COUNTS)} = 0
         THEN 'unchanged' ELSE 'replace' END AS action,
    expected_items, stored_items
FROM (SELECT order_id, item_count AS expected_items FROM {ORDERS_WITH_TOTALS} WHERE NOT is_deleted)
FULL JOIN (
    SELECT document_id AS order_id, coalesce(len(items), 0) AS stored_items FROM stored_documents)
    USING (order_id)
LEFT JOIN compared USING (order_id)"""

_COUNTS = f"""
SELECT (SELECT count(*) FROM {ACTIVE_ORDERS}) AS active_source_orders,
    (SELECT count(*) FROM {MIGRATED_ITEMS}) AS active_source_items,
    (SELECT count(*) FROM source_orders WHERE is_deleted) AS deleted_orders,
    (SELECT count(*) FROM source_order_items WHERE is_deleted) AS deleted_items,
    (SELECT count(*) FROM stored_documents) AS target_documents,
    (SELECT count(*) FROM {EXPLODED_ITEMS}) AS target_embedded_items,
    (SELECT count(DISTINCT item.id) FROM {EXPLODED_ITEMS}) AS distinct_embedded_ids"""

COUNT_INVARIANTS = f"""
SELECT *, abs(active_source_orders - target_documents) AS active_order_count,
    abs(active_source_items - target_embedded_items) AS active_item_count
FROM ({_COUNTS})"""

KEY_DIFFERENCE = f"""
SELECT order_id, 'missing_target_key' AS category, false AS deleted_order_present,
    updated_at AS source_updated_at
FROM {ACTIVE_ORDERS} ANTI JOIN stored_documents ON document_id = order_id
UNION ALL
SELECT document_id, 'stale_target', order_id IS NOT NULL, o.updated_at
FROM stored_documents LEFT JOIN source_orders o ON document_id = order_id
WHERE is_deleted IS NOT FALSE"""

DELETED_ITEMS_PRESENT = f"""
SELECT order_item_id, order_id, count(*) AS occurrences,
    count(DISTINCT document_id) AS document_count, min(document_id) AS first_document_id
FROM source_order_items JOIN {EXPLODED_ITEMS} ON item.id = order_item_id WHERE is_deleted GROUP BY ALL"""

RECONCILE_TARGET = f"""
WITH {_COMPARISON_CTES},
found(category, n) AS (
    {" ".join(f"SELECT '{column}', {column} FROM compared UNION ALL" for column in _ITEM_COUNTS)}
    SELECT 'normalization', 1 FROM compared WHERE other_header
    UNION ALL SELECT if(agrees IS NULL, 'invalid_summary', 'order_total'), 1
        FROM (SELECT unnest([own_lines, against_source]) AS agrees FROM compared)
        WHERE agrees IS NOT TRUE
    UNION ALL SELECT 'invalid_summary', 1 FROM {EXPLODED_ITEMS} WHERE item.id IS NULL
    UNION ALL SELECT 'active_order_count', active_order_count FROM ({COUNT_INVARIANTS})
    UNION ALL SELECT 'active_item_count', active_item_count FROM ({COUNT_INVARIANTS})
    UNION ALL SELECT category, 1 FROM ({KEY_DIFFERENCE})
    UNION ALL SELECT 'deleted_order_present', 1 FROM ({KEY_DIFFERENCE}) WHERE deleted_order_present
    UNION ALL SELECT 'deleted_item_present', 1 FROM ({DELETED_ITEMS_PRESENT}))
SELECT category, sum(n)::BIGINT AS n FROM found GROUP BY ALL HAVING sum(n) > 0"""

HEADER_MISMATCHES = " UNION ALL ".join(
    f"""SELECT order_id, '{field}' AS field, ({expected_expr})::VARCHAR AS expected_value,
        d.{field}::VARCHAR AS stored_value
    FROM {ACTIVE_ORDERS} o JOIN stored_documents d ON document_id = order_id
    WHERE expected_value IS DISTINCT FROM stored_value"""
    for field, expected_expr in {
        "customer.id": "customer_id",
        "customer.name": NAME,
        "customer.email": EMAIL,
        "status": STATUS,
        "ordered_at": utc_text("o.ordered_at"),
        "updated_at": utc_text("o.updated_at"),
        "migration.source": "'postgresql'",
        "migration.mode": "'snapshot'",
    }.items()
)

ITEM_DIFFERENCES = f"""
WITH stored AS (
    SELECT document_id AS order_id, item.id AS order_item_id, count(*) AS n, first(item) AS s
    FROM {EXPLODED_ITEMS} WHERE item.id IS NOT NULL GROUP BY ALL),
matched AS (
    SELECT order_id, order_item_id, n, is_deleted, concat_ws(',',
        if(line_number = s.line_number, NULL, 'line_number'),
        if(trim(sku, ' ') = s.sku, NULL, 'sku'),
        if(quantity = s.quantity, NULL, 'quantity'),
        if({exact("unit_price")} = {exact("s.unit_price")}, NULL, 'unit_price'),
        if({exact(LINE_TOTAL)} = {exact("s.line_total")}, NULL, 'line_total')) AS changes
    FROM {MIGRATED_ITEMS} FULL JOIN stored USING (order_id, order_item_id))
SELECT order_id, order_item_id,
    CASE WHEN n IS NULL THEN 'missing' WHEN is_deleted IS NULL THEN 'extra'
         WHEN n > 1 THEN 'repeated' WHEN changes != '' THEN 'changed' END AS kind,
    if(kind = 'changed', changes, NULL) AS changed_fields, coalesce(n, 0) AS stored_count
FROM matched
WHERE kind IS NOT NULL AND order_id IN (
    SELECT order_id FROM {ACTIVE_ORDERS} INTERSECT SELECT document_id FROM stored_documents)"""

MISPLACED_ITEMS = f"""
SELECT document_id, item_id, if(order_id IS NULL, 'unknown_item', 'wrong_order') AS problem,
    order_id AS source_order_id, count(*) OVER (PARTITION BY item_id) AS documents_with_item
FROM (SELECT DISTINCT document_id, item.id AS item_id FROM {EXPLODED_ITEMS} WHERE item.id IS NOT NULL)
LEFT JOIN source_order_items ON order_item_id = item_id
QUALIFY order_id IS DISTINCT FROM document_id"""

CONTROL_TOTALS = f"""
SELECT order_month, status, count(total) AS source_orders, coalesce(sum(total), 0) AS source_amount,
    count(document_id) AS target_documents, coalesce(sum(usable), 0) AS target_amount,
    count(document_id) - count(usable) AS unusable_totals,
    target_amount - source_amount AS amount_difference
FROM (
    SELECT {utc_text("ordered_at")}[:7] AS order_month, {STATUS} AS status, total
    FROM {ORDERS_WITH_TOTALS} WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT ordered_at[:7] AS order_month, status, document_id,
        {to_exact_decimal("order_total", 32)} AS usable
    FROM stored_documents)
GROUP BY order_month, status"""

SKU_CONTROL_TOTALS = f"""
SELECT sku, count(order_id) AS source_lines, count(document_id) AS target_lines,
    count(DISTINCT order_id) AS source_orders, count(DISTINCT document_id) AS target_documents,
    coalesce(sum(quantity), 0)::BIGINT AS source_units,
    coalesce(sum(stored_quantity), 0)::BIGINT AS target_units,
    source_lines = target_lines AND source_orders = target_documents
        AND source_units = target_units AS agrees
FROM (
    SELECT trim(sku, ' ') AS sku, order_id, quantity FROM {MIGRATED_ITEMS}
    UNION ALL BY NAME
    SELECT item.sku AS sku, document_id, item.quantity AS stored_quantity FROM {EXPLODED_ITEMS})
GROUP BY sku"""

NARROW_DRIFT_RANGES = f"""
SELECT width, order_id & -width AS range_start,
    count(expected_items) AS source_orders,
    coalesce(sum(expected_items), 0)::BIGINT AS source_items,
    count(stored_items) AS target_documents,
    coalesce(sum(stored_items), 0)::BIGINT AS target_items
FROM (SELECT *, unnest([32768, 4096, 512, 64, 8]::BIGINT[]) AS width FROM ({LOAD_PLAN}))
GROUP BY ALL HAVING bool_or(expected_items IS DISTINCT FROM stored_items)"""

BOOKMARK_BLIND_SPOTS = f"""
SELECT * EXCLUDE (key), count(*) AS key_count, min(key) AS first_order_id FROM (
    SELECT action, order_id AS key,
        order_id IN (SELECT order_id FROM source_orders)
            AND coalesce(order_id > (SELECT max(document_id) FROM stored_documents), true)
            AS seen_by_key,
        order_id IN (SELECT order_id FROM source_orders WHERE updated_at >= {LAST_LOAD})
            AS seen_by_order_time,
        order_id IN (SELECT order_id FROM source_order_items WHERE updated_at >= {LAST_LOAD})
            AS seen_by_item_time
    FROM ({LOAD_PLAN}) WHERE action != 'unchanged')
GROUP BY ALL"""
