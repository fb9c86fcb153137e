"""Reconciliation mismatch categories and the SQL expressions that count them.

Typed tables and raw JSON extracts are compared by different code paths, but both use these
definitions. A comparison involving an invalid monetary value counts as one `invalid_summary`
instead of its own category.
"""

from rowfold.functions.money import money_equals
from rowfold.functions.sql import one_if, struct_of

# Names of the counts and mismatch categories in a report.
COUNTS = (
    "active_source_orders",
    "active_source_items",
    "target_documents",
    "target_embedded_items",
)
CATEGORIES = (
    "boundary_error",
    "invalid_summary",
    "duplicate_source_key",
    "duplicate_target_key",
    "active_order_count",
    "active_item_count",
    "missing_target_key",
    "stale_target",
    "deleted_order_present",
    "deleted_item_present",
    "source_line_total",
    "source_order_total",
    "per_order_item_count",
    "item_keys",
    "line_ordering",
    "item_values",
    "line_total",
    "normalization",
    "order_total",
)
SCHEMA_VERSION = 1

# Exit codes. FAILED means the reconciliation could not read its input.
CLEAN, MISMATCH, FAILED = 0, 1, 2

# Computed from the overall counts, so extra and missing records can cancel out.
COUNT_DIFFERENCES = {
    "active_order_count": "abs(active_source_orders - target_documents)",
    "active_item_count": "abs(active_source_items - target_embedded_items)",
}

# Computed per key from the array lengths `expected_items` and `stored_items`. A length is null if
# the key is missing on that side.
IN_BOTH_SIDES = "expected_items IS NOT NULL AND stored_items IS NOT NULL"
KEY_COUNTS = {
    "active_source_orders": one_if("expected_items IS NOT NULL"),
    "active_source_items": "expected_items",
    "target_documents": one_if("stored_items IS NOT NULL"),
    "target_embedded_items": "stored_items",
    "missing_target_key": one_if("expected_items IS NOT NULL AND stored_items IS NULL"),
    "stale_target": one_if("expected_items IS NULL AND stored_items IS NOT NULL"),
    "per_order_item_count": one_if("expected_items != stored_items"),
}

# Computed per pair of items at the same position from `pair`, the `item_comparison_expr` struct.
PAIR_COUNTS = {
    "item_values": f"{one_if('NOT (pair.keys AND pair.goods)')} + {one_if('NOT pair.price')}",
    "line_total": one_if("NOT pair.total"),
    "invalid_summary": f"{one_if('pair.price IS NULL')} + {one_if('pair.total IS NULL')}",
}


def total_mismatch_exprs(matches: str) -> dict[str, str]:
    """Build the mismatch counters for one check of a stored total, against its lines or source."""
    return {
        "order_total": one_if(f"NOT {matches}"),
        "invalid_summary": one_if(f"{matches} IS NULL"),
    }


def item_comparison_expr(expected: str, stored: str) -> str:
    """Build a struct of match flags for two items at the same position, with money as strings."""

    def null_safe_equals(*fields: str) -> str:
        return " AND ".join(
            f"{expected}.{field} <=> {stored}.{field}" for field in fields
        )

    return struct_of(
        keys=null_safe_equals("id", "line_number"),
        goods=null_safe_equals("sku", "quantity"),
        price=money_equals(f"{expected}.unit_price", f"{stored}.unit_price"),
        total=money_equals(f"{expected}.line_total", f"{stored}.line_total"),
    )


def misordered(line_numbers: str) -> str:
    """Build a predicate that detects null or decreasing line numbers. Ties are allowed."""
    sorted_expr = f"sort_array({line_numbers})"
    return (
        f"nvl(array_size({line_numbers}) > 0"
        f" AND (get({sorted_expr}, 0) IS NULL OR {line_numbers} != {sorted_expr}), false)"
    )
