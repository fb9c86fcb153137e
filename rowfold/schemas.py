"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Precision widens for line and order totals, so max quantity times max price stays exact.
PRICE = DecimalType(12, 2)
LINE_TOTAL = DecimalType(22, 2)
ORDER_TOTAL = DecimalType(38, 2)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


ORDERS = struct(
    order_id=BIGINT,
    customer_id=BIGINT,
    customer_first_name=TEXT,
    customer_last_name=TEXT,
    customer_email=TEXT,
    order_status=TEXT,
    ordered_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    is_deleted=BOOLEAN,
)
ORDER_ITEMS = struct(
    order_item_id=BIGINT,
    order_id=BIGINT,
    line_number=INT,
    sku=TEXT,
    quantity=INT,
    unit_price=PRICE,
    updated_at=TIMESTAMP,
    is_deleted=BOOLEAN,
)

# Schemas of the relational source tables, keyed by catalog table name.
SOURCE_TABLES = {"orders": ORDERS, "order_items": ORDER_ITEMS}

_CUSTOMER = struct(id=BIGINT, name=TEXT, email=TEXT)
_MIGRATION = struct(source=TEXT, mode=TEXT)


def _build_document_schema(
    price_type: DataType, line_total_type: DataType, order_total_type: DataType
) -> StructType:
    item_schema = struct(
        id=BIGINT,
        lineNumber=INT,
        sku=TEXT,
        quantity=INT,
        unitPrice=price_type,
        lineTotal=line_total_type,
    )
    return struct(
        _id=BIGINT,
        customer=_CUSTOMER,
        orderedAt=TEXT,
        updatedAt=TEXT,
        status=TEXT,
        items=ArrayType(item_schema),
        orderTotal=order_total_type,
        migration=_MIGRATION,
    )


# Documents as the jobs build them, with decimal amounts.
DOCUMENTS = _build_document_schema(PRICE, LINE_TOTAL, ORDER_TOTAL)

# Documents in a collection shared with other writers. Amounts are strings, because casting to
# decimal could round an incorrect amount to the expected value and hide a mismatch.
COLLECTION = _build_document_schema(TEXT, TEXT, TEXT)

# The same collection with the warehouse's snake_case column names, used by all comparisons.
STORED_DOCUMENTS = struct(
    document_id=BIGINT,
    customer=_CUSTOMER,
    ordered_at=TEXT,
    updated_at=TEXT,
    status=TEXT,
    items=ArrayType(
        struct(
            id=BIGINT,
            line_number=INT,
            sku=TEXT,
            quantity=INT,
            unit_price=TEXT,
            line_total=TEXT,
        )
    ),
    order_total=TEXT,
    migration=_MIGRATION,
)

_STAGING_METADATA = struct(row_id=BIGINT, batch_id=BIGINT)
STAGED_ORDERS = concat_schemas(_STAGING_METADATA, ORDERS)
STAGED_ORDER_ITEMS = concat_schemas(_STAGING_METADATA, ORDER_ITEMS)

_CHANGE_METADATA = struct(
    change_id=BIGINT,
    txn_id=BIGINT,
    op=TEXT,
    committed_at=TIMESTAMP,
    published_at=TIMESTAMP,
)
ORDER_CHANGES = concat_schemas(_CHANGE_METADATA, ORDERS)
ORDER_ITEM_CHANGES = concat_schemas(_CHANGE_METADATA, ORDER_ITEMS)

EDIT_REQUESTS = struct(
    request_id=BIGINT,
    request_type=TEXT,
    order_id=BIGINT,
    order_item_id=BIGINT,
    new_status=TEXT,
    new_quantity=INT,
    requested_at=TIMESTAMP,
)
EXTRACT_LINES = struct(line_id=BIGINT, extract_id=BIGINT, list_name=TEXT, body=TEXT)
EXTRACT_MANIFESTS = struct(
    extract_id=BIGINT,
    taken_at=TIMESTAMP,
    active_order_count=BIGINT,
    active_item_count=BIGINT,
    deleted_order_count=BIGINT,
    deleted_item_count=BIGINT,
    target_document_count=BIGINT,
    target_item_count=BIGINT,
)
CATALOG_COLUMNS = struct(
    entry_id=BIGINT,
    catalog_name=TEXT,
    table_name=TEXT,
    ordinal=INT,
    column_name=TEXT,
    data_type=TEXT,
)

# Schemas of the tables in a data folder, each stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "source_orders": ORDERS,
    "source_order_items": ORDER_ITEMS,
    "stored_documents": STORED_DOCUMENTS,
    "staged_orders": STAGED_ORDERS,
    "staged_order_items": STAGED_ORDER_ITEMS,
    "order_changes": ORDER_CHANGES,
    "order_item_changes": ORDER_ITEM_CHANGES,
    "edit_requests": EDIT_REQUESTS,
    "extract_lines": EXTRACT_LINES,
    "extract_manifests": EXTRACT_MANIFESTS,
    "catalog_columns": CATALOG_COLUMNS,
}
