"""Pre-migration validation and data quality reports for order and item tables."""

from collections.abc import Mapping
from numbers import Number

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from rowfold import schemas
from rowfold.errors import GuardError, SourceRuleError
from rowfold.functions.sql import first_matching_label, named, one_if, quoted
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.operators.keyed import join_many_to_one, repeated_keys, semi_join
from rowfold.plans.orders import (
    LINE_TOTAL,
    IS_ACTIVE,
    ORDER_LINES,
    SOURCE_RULES,
    build_order_documents,
)

AUDIT_METRICS = (
    "orders_total",
    "active_orders",
    "items_total",
    "active_items_for_active_orders",
    "orphan_items",
    "duplicate_line_numbers",
    "invalid_quantities",
    "invalid_prices",
    "live_item_amount",
)

_STAGED_ORDER_KEY = ["batch_id", "order_id"]


def build_validated_documents(
    orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, int]:
    """Return the order documents and their count, or raise `SourceRuleError` for the first failed rule."""
    result = SOURCE_RULES.verdicts(orders, items).first()
    if result.message:
        raise SourceRuleError(result.message)
    return build_order_documents(orders, items), result.live_parent_rows


def validate_batches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Validate each staged batch independently and report its first failed rule, if any."""
    return SOURCE_RULES.verdicts(orders, items, scope=["batch_id"]).selectExpr(
        "batch_id",
        "rule_no IS NULL AS passed",
        "rule_no",
        "message",
        "parent_rows AS order_rows",
        "child_rows AS item_rows",
    )


def validate_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Validate each staged order independently and label it `built`, `quarantined` or `skipped` (deleted)."""
    outcomes = {"quarantined": "rule_no IS NOT NULL", "built": "live_parent_rows > 0"}
    return (
        SOURCE_RULES.verdicts(orders, items, scope=_STAGED_ORDER_KEY)
        .select("*", *named(outcome=first_matching_label(outcomes, "skipped")))
        .selectExpr(
            *_STAGED_ORDER_KEY,
            "outcome",
            "rule_no",
            "message",
            "IF(outcome = 'built', nested_children, NULL) AS item_count",
            "IF(outcome = 'built', total, NULL) AS order_total",
            "parent_rows + child_rows AS input_rows",
        )
    )


def audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute `AUDIT_METRICS` as a single row. Violation counts include soft-deleted rows."""
    order_metrics = named(orders_total="1L", active_orders=one_if(IS_ACTIVE))
    item_metrics = named(
        items_total="1L",
        live_items=one_if(IS_ACTIVE),
        invalid_quantities=one_if("quantity <= 0"),
        invalid_prices=one_if("unit_price < 0"),
        live_item_amount=f"IF({IS_ACTIVE}, CAST({LINE_TOTAL} AS {ORDER_LINES.total_type}), NULL)",
    )
    per_order = union_and_sum(
        [
            orders.select("order_id", *order_metrics),
            items.select("order_id", *item_metrics),
        ],
        by=["order_id"],
    )
    has_order = "order_id IS NOT NULL AND orders_total > 0"
    relation_metrics = named(
        active_items_for_active_orders=f"IF({has_order} AND active_orders > 0, live_items, 0)",
        orphan_items=f"IF({has_order}, 0, items_total)",
    )
    duplicate_lines = repeated_keys(items, ["order_id", "line_number"])
    metric_dfs = [
        per_order.select("*", *relation_metrics).drop("order_id"),
        duplicate_lines.selectExpr("1L AS duplicate_line_numbers"),
    ]
    return union_and_sum(metric_dfs).select(*AUDIT_METRICS)


def require_audit(
    orders: DataFrame, items: DataFrame, expected: Mapping[str, Number]
) -> dict[str, Number]:
    """Return the audit metrics, or raise `GuardError` if any metric in `expected` does not match."""
    actual = audit(orders, items).first().asDict()
    if mismatched := [
        name for name, value in expected.items() if actual[name] != value
    ]:
        raise GuardError(
            f"the audit does not give the expected {', '.join(mismatched)}"
        )
    return actual


def duplicate_keys(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find duplicate keys among active staged rows and count the distinct row versions of each."""
    return union_by_name(
        [
            _find_duplicates("order", orders, schemas.ORDERS.names, "order_id"),
            _find_duplicates("item", items, schemas.ORDER_ITEMS.names, "order_item_id"),
            _find_duplicates(
                "line", items, schemas.ORDER_ITEMS.names, "order_id", "line_number"
            ),
        ]
    )


def _find_duplicates(
    key_kind: str,
    df: DataFrame,
    content_columns: list[str],
    key_id: str,
    line_number: str = "int(NULL)",
) -> DataFrame:
    """Find duplicates by key first, so that only those rows need a full content comparison."""
    active_rows = df.filter(IS_ACTIVE).selectExpr(
        f"struct({key_id} AS key_id, {line_number} AS line_number) AS key",
        f"struct({', '.join(content_columns)}) AS content",
        "batch_id",
        "row_id",
    )
    metrics = named(
        row_count="count(*)",
        batch_count="count(DISTINCT batch_id)",
        version_count="count(DISTINCT content)",
        first_row_id="min(row_id)",
    )
    return (
        join_many_to_one(
            active_rows, repeated_keys(active_rows, ["key"]), ["key"], "semi"
        )
        .groupBy("key.key_id", "key.line_number")
        .agg(*metrics)
        .select(*named(key_kind=quoted(key_kind)), "*")
    )


def orphan_items(
    orders: DataFrame, items: DataFrame, source_orders: DataFrame
) -> DataFrame:
    """Find active items whose order is missing from their batch, and report where else it exists."""
    staged_keys = orders.select(*_STAGED_ORDER_KEY).distinct()
    orphans = join_many_to_one(
        items.filter(IS_ACTIVE), staged_keys, _STAGED_ORDER_KEY, "anti"
    )
    known_orders = [
        source_orders.selectExpr("order_id", "1 AS in_source"),
        orders.select("order_id"),
    ]
    location = first_matching_label(
        {"source": "in_source > 0", "other_batch": "in_source = 0"}, "nowhere"
    )
    return join_many_to_one(
        orphans, union_and_sum(known_orders, by=["order_id"]), ["order_id"], "left"
    ).select(
        "row_id", "batch_id", "order_item_id", "order_id", *named(parent_found=location)
    )


def find_childless_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find active orders with no active items in their batch, and count their inactive items."""
    item_counts = items.groupBy(*_STAGED_ORDER_KEY).agg(
        *named(all_items="count(*)", live_items=f"count_if({IS_ACTIVE})")
    )
    return (
        join_many_to_one(
            orders.filter(IS_ACTIVE), item_counts, _STAGED_ORDER_KEY, "left"
        )
        .filter("nvl(live_items, 0) = 0")
        .selectExpr("row_id", *_STAGED_ORDER_KEY, "nvl(all_items, 0) AS other_items")
    )


def find_overflowing_orders(
    orders: DataFrame, items: DataFrame, money_type: DecimalType
) -> DataFrame:
    """Find active orders with a line total or order total that overflows `money_type`."""
    limit = f"{10 ** (money_type.precision - money_type.scale)}BD"
    total = ORDER_LINES.total_of(LINE_TOTAL)
    metrics = named(
        item_count="count(*)",
        overflowing_lines=f"count_if(abs({LINE_TOTAL}) >= {limit})",
        total_overflows=f"abs({total}) >= {limit}",
        largest_line_total=f"max({LINE_TOTAL})",
        order_total=total,
    )
    totals = items.filter(IS_ACTIVE).groupBy("order_id").agg(*metrics)
    overflowing = totals.filter("overflowing_lines > 0 OR total_overflows")
    return semi_join(overflowing, orders.filter(IS_ACTIVE), ["order_id"])
