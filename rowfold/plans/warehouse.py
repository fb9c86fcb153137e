"""Validation rules and nesting for a second schema: the warehouse's `customer`, `orders` and `lineitem`.

Use this module as a template for migrating your own tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from rowfold.functions.sql import any_null, struct_of
from rowfold.functions.text import normalize_status, trim_text
from rowfold.operators.keyed import join_many_to_one
from rowfold.operators.nesting import DocumentModel, nest
from rowfold.operators.relation import Relation
from rowfold.operators.rules import (
    RelationRule,
    RelationViolation,
    RowRule,
    RuleSet,
    Side,
    UniqueRule,
)

# Prices are doubles in this schema. The cast rounds half away from zero and returns null on overflow.
_AMOUNT = "try_cast(l_extendedprice AS DECIMAL(12, 2))"
_LINE_KEY = ("l_orderkey", "l_linenumber")
_ORDER, _LINE = Side.PARENT, Side.CHILD


def _invalid_number_expr(column: str, condition: str) -> str:
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    return f"({column} {condition} AND {column} < double('inf')) IS NOT TRUE"


RULES = RuleSet(
    Relation("o_orderkey", "l_orderkey"),
    (
        RowRule("null item business key", _LINE, any_null(_LINE_KEY)),
        UniqueRule("duplicate item business key", _LINE, _LINE_KEY),
        RelationRule("orphan item", RelationViolation.ORPHAN),
        RowRule("invalid quantity", _LINE, _invalid_number_expr("l_quantity", "> 0")),
        RowRule(
            "invalid price", _LINE, _invalid_number_expr("l_extendedprice", ">= 0")
        ),
        RowRule(
            "null required order value",
            _ORDER,
            any_null(["o_custkey", "o_orderstatus", "o_orderdate"]),
        ),
        RowRule(
            "null required item value", _LINE, any_null(["l_partkey", "l_shipdate"])
        ),
        RelationRule("active order without active items", RelationViolation.CHILDLESS),
    ),
)

ORDER_DOCUMENT = DocumentModel(
    Relation("o_orderkey", "l_orderkey", amount="amount"),
    element={"line_number": "l_linenumber", "part_id": "l_partkey", "amount": "amount"},
    fields={
        "_id": "o_orderkey",
        "customer": struct_of(id="o_custkey", name=trim_text("c_name")),
        "status": normalize_status("o_orderstatus"),
        "items": "children",
        "order_total": "total",
    },
    keep_childless=True,
)

_EMBEDDED_ORDER = replace(
    ORDER_DOCUMENT,
    fields={
        "o_custkey": "o_custkey",
        "id": "o_orderkey",
        "lines": "children",
        "total": "total",
    },
)

CUSTOMER_DOCUMENT = DocumentModel(
    Relation("c_custkey", "o_custkey", amount="total"),
    element={"id": "id", "lines": "lines", "total": "total"},
    fields={
        "_id": "c_custkey",
        "name": "c_name",
        "orders": "children",
        "customer_total": "total",
    },
    keep_childless=True,
)


def _with_amount(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", f"{_AMOUNT} AS amount")


def build_order_documents(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build one document per order, enriched with the customer name."""
    names = customers.selectExpr("c_custkey AS o_custkey", "c_name")
    return nest(
        ORDER_DOCUMENT,
        join_many_to_one(orders, names, ["o_custkey"], "left"),
        _with_amount(lines),
    )


def customer_documents(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build one document per customer, with nested orders and their line items."""
    return nest(
        CUSTOMER_DOCUMENT, customers, nest(_EMBEDDED_ORDER, orders, _with_amount(lines))
    )
