"""DuckDB reference SQL for the `quality` queries."""

from rowfold.queries.common_sql import (
    EMAIL,
    ITEM_COLUMNS,
    LINE_TOTAL,
    ACTIVE_ORDERS,
    MIGRATED_ITEMS,
    NAME,
    ORDER_COLUMNS,
    ORDER_VALUES,
    STATUS,
    any_null,
)

# Violation messages for the sixteen source rules, ordered by rule number.
_RULES = """(VALUES
    (1, 'null order deletion flag'),
    (2, 'null item deletion flag'),
    (3, 'null order key'),
    (4, 'duplicate order key'),
    (5, 'null item key'),
    (6, 'duplicate item key'),
    (7, 'null item business key'),
    (8, 'duplicate item business key'),
    (9, 'orphan item'),
    (10, 'invalid quantity: null or nonpositive quantity'),
    (11, 'invalid price: null or negative price'),
    (12, 'null required order value'),
    (13, 'null required item value'),
    (14, 'active order without active items'),
    (15, 'null or overflow line total'),
    (16, 'null or overflow order total')) rules(rule_no, message)"""


def _violation_ctes(scope_expr: str) -> str:
    """Build the validation CTEs; the last, `broken`, has one row per violation in each scope."""

    def exists_in(table: str) -> str:
        return f"EXISTS (FROM {table} x WHERE x.scope = r.scope AND x.order_id = r.order_id)"

    return f"""
    o AS (SELECT *, {scope_expr} AS scope FROM staged_orders),
    i AS (SELECT *, {scope_expr} AS scope FROM staged_order_items),
    live_o AS (FROM o WHERE NOT is_deleted),
    live_i AS (FROM i WHERE NOT is_deleted),
    nested AS (SELECT *, {LINE_TOTAL} AS amount FROM live_i r WHERE {exists_in("live_o")}),
    broken(scope, rule_no) AS (
        SELECT scope, 1 FROM o WHERE is_deleted IS NULL
        UNION ALL SELECT scope, 2 FROM i WHERE is_deleted IS NULL
        UNION ALL SELECT scope, 3 FROM live_o WHERE order_id IS NULL
        UNION ALL SELECT scope, 4 FROM live_o GROUP BY scope, order_id HAVING count(*) > 1
        UNION ALL SELECT scope, 5 FROM live_i WHERE order_item_id IS NULL
        UNION ALL SELECT scope, 6 FROM live_i GROUP BY scope, order_item_id HAVING count(*) > 1
        UNION ALL SELECT scope, 7 FROM live_i WHERE order_id IS NULL OR line_number IS NULL
        UNION ALL SELECT scope, 8 FROM live_i
            GROUP BY scope, order_id, line_number HAVING count(*) > 1
        UNION ALL SELECT scope, 9 FROM live_i r WHERE NOT {exists_in("o")}
        UNION ALL SELECT scope, 10 FROM live_i WHERE (quantity > 0) IS NOT TRUE
        UNION ALL SELECT scope, 11 FROM live_i WHERE (unit_price >= 0) IS NOT TRUE
        UNION ALL SELECT scope, 12 FROM live_o
            WHERE {any_null(ORDER_VALUES.removeprefix("order_id,"))}
        UNION ALL SELECT scope, 13 FROM live_i WHERE sku IS NULL OR updated_at IS NULL
        UNION ALL SELECT scope, 14 FROM live_o r WHERE NOT {exists_in("live_i")}
        UNION ALL SELECT scope, 15 FROM nested WHERE amount IS NULL
        UNION ALL SELECT scope, 16 FROM nested
            GROUP BY scope, order_id HAVING sum(amount) IS NULL)"""


VALIDATION_REPORT = f"""
WITH {_violation_ctes("0")}
SELECT rule_no, message, count(scope) AS violations
FROM {_RULES} LEFT JOIN broken USING (rule_no) GROUP BY ALL"""

VALIDATION_GATE = f"""
WITH {_violation_ctes("batch_id")}
SELECT scope AS batch_id, rule_no IS NULL AS passed, rule_no, message,
    (SELECT count(*) FROM o WHERE o.scope = batches.scope) AS order_rows,
    (SELECT count(*) FROM i WHERE i.scope = batches.scope) AS item_rows
FROM (SELECT scope FROM o UNION SELECT scope FROM i) batches
LEFT JOIN (SELECT scope, min(rule_no) AS rule_no FROM broken GROUP BY ALL) USING (scope)
LEFT JOIN {_RULES} USING (rule_no)"""

QUARANTINE_AND_BUILD = f"""
WITH {_violation_ctes("concat(batch_id, '/', order_id)")},
judged AS (
    SELECT scope, batch_id, order_id, count(*) AS input_rows,
        CASE WHEN scope IN (SELECT scope FROM broken) THEN 'quarantined'
             WHEN scope IN (SELECT scope FROM live_o) THEN 'built' ELSE 'skipped' END AS outcome
    FROM (FROM o UNION ALL BY NAME FROM i) GROUP BY scope, batch_id, order_id)
SELECT batch_id, order_id, outcome, rule_no, item_count, order_total, input_rows
FROM judged
LEFT JOIN (SELECT scope, min(rule_no) AS rule_no FROM broken GROUP BY ALL) USING (scope)
LEFT JOIN (
    SELECT scope, 'built' AS outcome, count(*) AS item_count, sum(amount) AS order_total
    FROM nested GROUP BY scope) USING (scope, outcome)"""


def audit(label_expr: str, orders_table: str, items_table: str) -> str:
    """Build a single-row audit query for the two tables, with `label_expr` as its first column."""

    def has_order(condition: str) -> str:
        return f"EXISTS (FROM {orders_table} o WHERE o.order_id = i.order_id AND {condition})"

    return f"""SELECT {label_expr},
    (SELECT count(*) FROM {orders_table}) AS orders_total,
    (SELECT count(*) FROM {orders_table} WHERE NOT is_deleted) AS active_orders,
    count(*) AS items_total,
    count(*) FILTER (NOT is_deleted AND has_live_order) AS active_items_for_active_orders,
    count(*) FILTER (NOT has_order) AS orphan_items,
    count(*) FILTER (nth = 2) AS duplicate_line_numbers,
    count(*) FILTER (quantity <= 0) AS invalid_quantities,
    count(*) FILTER (unit_price < 0) AS invalid_prices,
    coalesce(sum({LINE_TOTAL}) FILTER (NOT is_deleted), 0) AS live_item_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_number) AS nth,
        {has_order("true")} AS has_order, {has_order("NOT o.is_deleted")} AS has_live_order
        FROM {items_table} i)"""


SOURCE_AUDIT = " UNION ALL ".join(
    audit(f"'{dataset}' AS dataset", f"{dataset}_orders", f"{dataset}_order_items")
    for dataset in ("source", "staged")
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{key_kind}' AS key_kind, {key_column} AS key_id, {line_expr} AS line_number, count(*) AS row_count,
        count(DISTINCT batch_id) AS batch_count, count(DISTINCT row({columns})) AS version_count,
        min(row_id) AS first_row_id
    FROM {table} WHERE NOT is_deleted GROUP BY 2, 3 HAVING count(*) > 1"""
    for key_kind, table, columns, key_column, line_expr in (
        ("order", "staged_orders", ORDER_COLUMNS, "order_id", "NULL::INT"),
        ("item", "staged_order_items", ITEM_COLUMNS, "order_item_id", "NULL::INT"),
        ("line", "staged_order_items", ITEM_COLUMNS, "order_id", "line_number"),
    )
)

ORPHAN_ROWS = """
SELECT row_id, batch_id, order_item_id, order_id,
    CASE WHEN order_id IN (SELECT order_id FROM source_orders) THEN 'source'
         WHEN order_id IN (SELECT order_id FROM staged_orders) THEN 'other_batch'
         ELSE 'nowhere' END AS parent_found
FROM staged_order_items ANTI JOIN staged_orders USING (batch_id, order_id)
WHERE NOT is_deleted"""

CHILDLESS_PARENTS = """
SELECT o.row_id, o.batch_id, o.order_id, count(i.row_id) AS other_items
FROM staged_orders o LEFT JOIN staged_order_items i USING (batch_id, order_id)
WHERE NOT o.is_deleted GROUP BY ALL HAVING count(*) FILTER (NOT i.is_deleted) = 0"""

MONEY_OVERFLOW = f"""
SELECT order_id, count(*) AS item_count,
    count(*) FILTER (abs(amount) >= 10000) AS overflowing_lines,
    abs(sum(amount)) >= 10000 AS total_overflows,
    max(amount) AS largest_line_total, sum(amount) AS order_total
FROM (SELECT order_id, {LINE_TOTAL} AS amount FROM {MIGRATED_ITEMS})
GROUP BY order_id HAVING overflowing_lines > 0 OR total_overflows"""

DELETED_KEYS = """
SELECT 'deleted_order' AS kind, order_id AS key_id, order_id, updated_at
FROM source_orders WHERE is_deleted
UNION ALL
SELECT if(i.is_deleted, 'deleted_item', 'hidden_item'), order_item_id, order_id, i.updated_at
FROM source_order_items i LEFT JOIN source_orders o USING (order_id)
WHERE i.is_deleted OR o.is_deleted"""

VALIDATE_SHARED_ORDERS = """
SELECT *, violations = 0 AS passed FROM (
    SELECT 'null item business key' AS rule, count(*) AS violations
        FROM lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL
    UNION ALL SELECT 'duplicate item business key', count(*)
        FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
    UNION ALL SELECT 'orphan item', count(*)
        FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'invalid quantity', count(*)
        FROM lineitem WHERE (isfinite(l_quantity) AND l_quantity > 0) IS NOT TRUE
    UNION ALL SELECT 'invalid price', count(*)
        FROM lineitem WHERE (isfinite(l_extendedprice) AND l_extendedprice >= 0) IS NOT TRUE
    UNION ALL SELECT 'null required order value', count(*)
        FROM orders WHERE o_custkey IS NULL OR o_orderstatus IS NULL OR o_orderdate IS NULL
    UNION ALL SELECT 'null required item value', count(*)
        FROM lineitem WHERE l_partkey IS NULL OR l_shipdate IS NULL
    UNION ALL SELECT 'active order without active items', count(*)
        FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
        if(typeof(min(v)) = 'VARCHAR', count(*) FILTER (trim(t, ' ') = ''), NULL) AS blank_count,
        if(typeof(min(v)) = 'VARCHAR', count(*) FILTER (t LIKE ' %' OR t LIKE '% '), NULL)
            AS padded_count,
        if(typeof(min(v)) = 'VARCHAR', max(strlen(t)), NULL) AS max_bytes
    FROM (SELECT {column} AS v, {column}::VARCHAR AS t FROM {table})"""
    for table, columns in (
        ("staged_orders", ORDER_COLUMNS),
        ("staged_order_items", ITEM_COLUMNS),
    )
    for column in map(str.strip, f"row_id, batch_id, {columns}".split(","))
)

NORMALIZATION_IMPACT = " UNION ALL ".join(
    f"""SELECT '{column}' AS field, count(*) AS row_count,
        count(*) FILTER (raw != clean) AS changed_rows,
        count(DISTINCT raw) AS distinct_before, count(DISTINCT clean) AS distinct_after,
        count(*) FILTER (clean = '') AS blank_after,
        count(*) FILTER (list_has_any([ord(clean), ord(right(clean, 1))], [9, 10, 13, 160]))
            AS residual_space
    FROM (SELECT {column} AS raw, {normalized_expr} AS clean FROM {table})"""
    for table, column, normalized_expr in (
        (ACTIVE_ORDERS, "customer_first_name", "trim(customer_first_name, ' ')"),
        (ACTIVE_ORDERS, "customer_last_name", "trim(customer_last_name, ' ')"),
        (ACTIVE_ORDERS, "customer_email", EMAIL),
        (ACTIVE_ORDERS, "order_status", STATUS),
        (MIGRATED_ITEMS, "sku", "trim(sku, ' ')"),
    )
)

CUSTOMER_CONFLICTS = f"""
SELECT customer_id, count(*) AS order_count, count(DISTINCT name) AS name_count,
    count(DISTINCT email) AS email_count, latest_name, latest_email,
    count(*) FILTER (name != latest_name OR email != latest_email) AS differing_orders
FROM (
    SELECT customer_id, {NAME} AS name, {EMAIL} AS email,
        first(name) OVER newest AS latest_name, first(email) OVER newest AS latest_email
    FROM {ACTIVE_ORDERS}
    WINDOW newest AS (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC))
GROUP BY ALL HAVING name_count > 1 OR email_count > 1"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE
used AS (SELECT DISTINCT customer_id, {EMAIL} AS email FROM {ACTIVE_ORDERS} WHERE email LIKE '%@%'),
customers AS (SELECT customer_id, count(*) AS n FROM {ACTIVE_ORDERS} GROUP BY ALL),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach JOIN used mine ON mine.customer_id = other JOIN used theirs USING (email))
SELECT reach.customer_id, min(other) AS group_id, count(*) AS group_customers,
    sum(n)::BIGINT AS group_orders
FROM reach JOIN customers ON customers.customer_id = other GROUP BY ALL"""

# Expected columns of the two source tables, by ordinal position.
_EXPECTED_COLUMNS = """(
    SELECT table_name, generate_subscripts(columns, 1)::INT AS ordinal,
        split_part(unnest(columns), ' ', 1) AS column_name,
        split_part(unnest(columns), ' ', 2) AS data_type
    FROM (VALUES
        ('orders', ['order_id bigint', 'customer_id bigint', 'customer_first_name string',
            'customer_last_name string', 'customer_email string', 'order_status string',
            'ordered_at timestamp', 'updated_at timestamp', 'is_deleted boolean']),
        ('order_items', ['order_item_id bigint', 'order_id bigint', 'line_number int',
            'sku string', 'quantity int', 'unit_price decimal(12,2)', 'updated_at timestamp',
            'is_deleted boolean'])) t(table_name, columns))"""
_EXPECTED_ENTRIES = (
    f"(FROM (SELECT DISTINCT catalog_name FROM catalog_columns), {_EXPECTED_COLUMNS})"
)

SCHEMA_CONTRACT = f"""
WITH listed AS (SELECT * EXCLUDE (entry_id) FROM catalog_columns),
wanted AS {_EXPECTED_ENTRIES},
differences AS (
    SELECT catalog_name, table_name, min(ordinal) AS ordinal
    FROM ((FROM listed EXCEPT ALL FROM wanted) UNION ALL (FROM wanted EXCEPT ALL FROM listed))
    GROUP BY ALL),
verdicts AS (
    SELECT catalog_name, table_name, ordinal,
        CASE WHEN is_listed IS NULL THEN 'missing' WHEN is_wanted IS NULL THEN 'unexpected'
             WHEN ordinal IS NULL THEN 'ok' ELSE 'mismatch' END AS verdict
    FROM (SELECT DISTINCT catalog_name, table_name, true AS is_listed FROM listed)
    FULL JOIN (SELECT DISTINCT catalog_name, table_name, true AS is_wanted FROM wanted)
        USING (catalog_name, table_name)
    LEFT JOIN differences USING (catalog_name, table_name))
SELECT catalog_name, table_name, verdict,
    if(verdict = 'mismatch', ordinal, NULL) AS first_bad_ordinal,
    bool_and(verdict = 'ok') OVER (PARTITION BY catalog_name) AS catalog_passed
FROM verdicts"""

CRAWL_CATALOG = f"""
SELECT catalog_name, table_name, ordinal, column_name, data_type,
    CASE verdict WHEN 'missing' THEN 'created' WHEN 'ok' THEN 'unchanged' ELSE 'updated' END
        AS table_state
FROM {_EXPECTED_ENTRIES} JOIN ({SCHEMA_CONTRACT}) USING (catalog_name, table_name)
UNION ALL
SELECT * EXCLUDE (entry_id), 'not_found'
FROM catalog_columns WHERE table_name NOT IN ('orders', 'order_items')"""
