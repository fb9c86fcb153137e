"""DuckDB SQL fragments shared by the `*_sql` modules.

The reference queries favor readability over scalability and share no code with the jobs they verify.
"""


def utc_text(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a UTC string with second precision."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%SZ')"


def exact(money: str) -> str:
    """Return SQL that parses money as an arbitrary-precision integer in 10^-60 units, or null if invalid."""
    text = f"trim(({money})::VARCHAR, ' ')"
    is_valid = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    digits = f"regexp_replace({text}, '[eE].*|[+.]', '', 'g')"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS INT), 0)"
    scale = rf"length(regexp_extract({text}, '\.([0-9]*)', 1))"
    units = f"{digits} || repeat('0', 60 + {exponent} - {scale})"
    return (
        f"(CASE WHEN {is_valid} THEN regexp_replace({units}, '^-0*$', '0') END)::BIGNUM"
    )


def to_exact_decimal(money: str, precision: int) -> str:
    """Return SQL that casts money to `DECIMAL(precision, 2)`, or null if it would round or overflow."""
    cents = f"regexp_extract({exact(money)}::VARCHAR, '^(-?[0-9]+)0{{58}}$|^(0)$', ['a', 'b'])"
    amount = f"try_cast({cents}.a || {cents}.b AS DECIMAL(35)) * 0.01"
    return f"try_cast({amount} AS DECIMAL({precision}, 2))"


def any_null(columns: str) -> str:
    """Return a SQL predicate that is true if any of the comma-separated columns is null."""
    return (
        f"({' OR '.join(f'{column.strip()} IS NULL' for column in columns.split(','))})"
    )


ORDER_VALUES = """order_id, customer_id, customer_first_name, customer_last_name, customer_email,
    order_status, ordered_at, updated_at"""
ITEM_VALUES = (
    "order_item_id, order_id, line_number, sku, quantity, unit_price, updated_at"
)
ORDER_COLUMNS = f"{ORDER_VALUES}, is_deleted"
ITEM_COLUMNS = f"{ITEM_VALUES}, is_deleted"

NAME = "trim(customer_first_name, ' ') || ' ' || trim(customer_last_name, ' ')"
EMAIL = "lower(trim(customer_email, ' '))"
STATUS = "upper(trim(order_status, ' '))"
LINE_TOTAL = "(quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2)"
MIGRATION = "struct_pack(source := 'postgresql', mode := 'snapshot')"
EMBEDDED_ITEM = f"""struct_pack(id := order_item_id, lineNumber := line_number,
    sku := trim(sku, ' '), quantity, unitPrice := unit_price, lineTotal := {LINE_TOTAL})"""
LAST_LOAD = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"

ACTIVE_ORDERS = "(SELECT * FROM source_orders WHERE NOT is_deleted)"
MIGRATED_ITEMS = f"""(SELECT * FROM source_order_items
    WHERE NOT is_deleted AND order_id IN (SELECT order_id FROM {ACTIVE_ORDERS}))"""
EXPLODED_ITEMS = """(SELECT document_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM stored_documents)"""

# All source orders, with the count and total amount of their active items.
ORDERS_WITH_TOTALS = f"""(
    SELECT source_orders.*, coalesce(n, 0) AS item_count, coalesce(amount, 0) AS total
    FROM source_orders LEFT JOIN (
        SELECT order_id, count(*) AS n, sum({LINE_TOTAL}) AS amount
        FROM source_order_items WHERE NOT is_deleted GROUP BY ALL) USING (order_id))"""


def documents(
    orders: str, items: str, join_key: str = "order_id", extra_columns: str = ""
) -> str:
    """Return SQL that builds a document for each active order with active items."""
    return f"""
        SELECT order_id AS _id,
            struct_pack(id := customer_id, name := {NAME}, email := {EMAIL}) AS customer,
            {utc_text("ordered_at")} AS orderedAt, {utc_text("updated_at")} AS updatedAt,
            {STATUS} AS status, items, orderTotal, {MIGRATION} AS migration {extra_columns}
        FROM {orders} JOIN (
            SELECT {join_key}, list({EMBEDDED_ITEM} ORDER BY line_number, order_item_id) AS items,
                sum({LINE_TOTAL}) AS orderTotal
            FROM {items} WHERE NOT is_deleted GROUP BY ALL) USING ({join_key})
        WHERE NOT is_deleted"""
