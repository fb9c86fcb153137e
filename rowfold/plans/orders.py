"""Source validation rules and the mapping from relational rows to nested order documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rowfold import schemas
from rowfold.functions.sql import any_null, quoted, struct_of
from rowfold.functions.text import (
    full_name,
    normalize_email,
    normalize_status,
    trim_text,
)
from rowfold.functions.times import format_utc_timestamp
from rowfold.operators.constraints import Constraints
from rowfold.operators.keyed import join_many_to_one
from rowfold.operators.nesting import DocumentModel, live_children, nest
from rowfold.operators.relation import Relation
from rowfold.operators.rules import (
    RelationRule,
    RelationViolation,
    RowRule,
    RuleSet,
    Side,
    UniqueRule,
)

# A row with a null `is_deleted` flag matches neither predicate.
IS_ACTIVE = "NOT is_deleted"
IS_DELETED = "is_deleted"

# Migration metadata added to every loaded document.
MIGRATION = {"source": "postgresql", "mode": "snapshot"}

LINE_TOTAL = f"try_cast(try_multiply(quantity, unit_price) AS {schemas.LINE_TOTAL.simpleString()})"
CUSTOMER_NAME = full_name("customer_first_name", "customer_last_name")
CUSTOMER_EMAIL = normalize_email("customer_email")
STATUS = normalize_status("order_status")
SKU = trim_text("sku")

ORDER_LINES = Relation(
    parent_key="order_id",
    foreign_key="order_id",
    amount=LINE_TOTAL,
    total_type=schemas.ORDER_TOTAL.simpleString(),
    parent_live=IS_ACTIVE,
    child_live=IS_ACTIVE,
)

_ORDER, _ITEM = Side.PARENT, Side.CHILD
_BUSINESS_KEY = ("order_id", "line_number")
_ORDER_VALUES = [
    name for name in schemas.ORDERS.names if name not in ("order_id", "is_deleted")
]

# Do not change the messages or their order: operators and alerts match on them.
SOURCE_RULES = RuleSet(
    ORDER_LINES,
    (
        RowRule(
            "null order deletion flag", _ORDER, "is_deleted IS NULL", live_only=False
        ),
        RowRule(
            "null item deletion flag", _ITEM, "is_deleted IS NULL", live_only=False
        ),
        RowRule("null order key", _ORDER, "order_id IS NULL"),
        UniqueRule("duplicate order key", _ORDER, ("order_id",)),
        RowRule("null item key", _ITEM, "order_item_id IS NULL"),
        UniqueRule("duplicate item key", _ITEM, ("order_item_id",)),
        RowRule("null item business key", _ITEM, any_null(_BUSINESS_KEY)),
        UniqueRule("duplicate item business key", _ITEM, _BUSINESS_KEY),
        RelationRule("orphan item", RelationViolation.ORPHAN),
        RowRule(
            "invalid quantity: null or nonpositive quantity",
            _ITEM,
            "nvl(quantity, 0) <= 0",
        ),
        RowRule(
            "invalid price: null or negative price", _ITEM, "nvl(unit_price, -1) < 0"
        ),
        RowRule("null required order value", _ORDER, any_null(_ORDER_VALUES)),
        RowRule("null required item value", _ITEM, any_null(["sku", "updated_at"])),
        RelationRule("active order without active items", RelationViolation.CHILDLESS),
        RelationRule("null or overflow line total", RelationViolation.NO_AMOUNT),
        RelationRule("null or overflow order total", RelationViolation.NO_TOTAL),
    ),
)

ORDER_DOCUMENT = DocumentModel(
    ORDER_LINES,
    element={
        "id": "order_item_id",
        "lineNumber": "line_number",
        "sku": SKU,
        "quantity": "quantity",
        "unitPrice": f"CAST(unit_price AS {schemas.PRICE.simpleString()})",
        "lineTotal": LINE_TOTAL,
    },
    order_by=("line_number", "order_item_id"),
    fields={
        "_id": "order_id",
        "customer": struct_of(
            id="customer_id", name=CUSTOMER_NAME, email=CUSTOMER_EMAIL
        ),
        "orderedAt": format_utc_timestamp("ordered_at"),
        "updatedAt": format_utc_timestamp("updated_at"),
        "status": STATUS,
        "items": "children",
        "orderTotal": "total",
        "migration": struct_of(
            **{name: quoted(value) for name, value in MIGRATION.items()}
        ),
    },
)

# Constraints that the relational database enforces on the order and item tables.
ORDER_CONSTRAINTS = Constraints(
    key="order_id",
    required=tuple(schemas.ORDERS.names),
    defaults={"is_deleted": "false"},
)
ITEM_CONSTRAINTS = Constraints(
    key="order_item_id",
    required=tuple(schemas.ORDER_ITEMS.names),
    defaults={"is_deleted": "false"},
    checks={
        "positive_quantity": "quantity > 0",
        "nonnegative_price": "unit_price >= 0",
    },
    unique=_BUSINESS_KEY,
    foreign_key="order_id",
)


def build_order_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one document per active order with an active item. Validation is up to the caller."""
    return nest(ORDER_DOCUMENT, orders, items)


def build_documents_for_keys(
    keys: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    scope: Sequence[str] = (),
    keep_childless: bool = False,
) -> DataFrame:
    """Build documents for rows matching the distinct `keys`, joining on all columns of `keys`.

    If `keys` is a small materialized table, it is broadcast to avoid shuffling either large table.
    """
    filtered_tables = (
        join_many_to_one(table, keys, keys.columns, "semi") for table in (orders, items)
    )
    return nest(
        replace(ORDER_DOCUMENT, keep_childless=keep_childless), *filtered_tables, scope
    )


def get_migrated_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items to embed in documents: the active items of active orders."""
    return live_children(ORDER_LINES, orders, items)
