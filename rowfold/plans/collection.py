"""Look up, flatten, serialize and fingerprint the documents in a stored collection."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from rowfold import schemas
from rowfold.functions.json import ascii_json, compact_json
from rowfold.functions.money import to_exact_decimal
from rowfold.functions.sql import list_length, named, struct_of, sum_or_zero
from rowfold.functions.times import parse_utc_timestamp
from rowfold.operators.digests import table_digest
from rowfold.operators.frames import cast_to_schema
from rowfold.operators.keyed import lookup_join
from rowfold.plans.categories import SCHEMA_VERSION


def inspect(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up each distinct `_id` in `keys`, returning a `found` flag and selected fields."""
    lookup_keys = keys.select("_id").dropna().distinct()
    summaries = documents.selectExpr(
        "document_id AS _id",
        "true AS found",
        "status",
        "customer.email AS customerEmail",
        "items.line_number AS lineNumbers",
        "items.line_total AS lineTotals",
        "order_total AS orderTotal",
        "migration",
    )
    return lookup_join(lookup_keys, summaries, ["_id"]).fillna({"found": False})


def order_rows(documents: DataFrame) -> DataFrame:
    """Flatten each document into a typed row. Values that cannot be cast exactly become null."""
    return documents.select(
        *named(
            order_id="document_id",
            customer_id="customer.id",
            customer_name="customer.name",
            customer_email="customer.email",
            status="status",
            ordered_at=parse_utc_timestamp("ordered_at"),
            updated_at=parse_utc_timestamp("updated_at"),
            order_total=to_exact_decimal("order_total", schemas.ORDER_TOTAL),
        )
    )


def item_rows(documents: DataFrame) -> DataFrame:
    """Explode embedded items into typed rows with their position and selected order columns."""
    order_columns = {
        "customer_id": "customer.id",
        "status": "status",
        "ordered_at": parse_utc_timestamp("ordered_at"),
    }
    item_columns = named(
        order_id="document_id",
        position="place + 1",
        order_item_id="item.id",
        line_number="item.line_number",
        sku="item.sku",
        quantity="item.quantity",
        unit_price=to_exact_decimal("item.unit_price", schemas.PRICE),
    )
    return (
        documents.select("document_id", "items", *named(**order_columns))
        .selectExpr("*", "posexplode(items) AS (place, item)")
        .select(*item_columns, *order_columns)
    )


def _canonical_value_expr(expr: str, data_type: DataType) -> str:
    """Build an expression that recursively sorts struct fields by name.

    A null array becomes an empty array, and a null element becomes a struct of null fields.
    """
    if isinstance(data_type, ArrayType):
        element_expr = _sorted_struct_expr("element.", data_type.elementType)
        return f"nvl(transform({expr}, element -> {element_expr}), array())"
    if isinstance(data_type, StructType):
        return f"IF({expr} IS NULL, NULL, {_sorted_struct_expr(f'{expr}.', data_type)})"
    return expr


def _sorted_struct_expr(prefix: str, schema: StructType) -> str:
    return struct_of(
        **{
            n: _canonical_value_expr(prefix + n, schema[n].dataType)
            for n in sorted(schema.names)
        }
    )


_CANONICAL_DOCUMENT = _sorted_struct_expr("", schemas.COLLECTION)


def to_canonical_json(documents: DataFrame) -> DataFrame:
    """Return each `_id` and its `body`: compact ASCII JSON with sorted keys and string amounts."""
    return cast_to_schema(documents, schemas.COLLECTION).select(
        "_id", *named(body=ascii_json(_CANONICAL_DOCUMENT))
    )


def fingerprint(documents: DataFrame) -> DataFrame:
    """Summarize the collection in one row: document and item counts, total amount and digest."""
    aggregates = {
        "document_count": "count(*)",
        "embedded_item_count": sum_or_zero(list_length("items")),
        "total_amount": sum_or_zero(
            to_exact_decimal("orderTotal", schemas.ORDER_TOTAL)
        ),
    }
    conformed = cast_to_schema(documents, schemas.COLLECTION)
    return table_digest(
        conformed, compact_json(_CANONICAL_DOCUMENT), **aggregates
    ).selectExpr(
        f"{SCHEMA_VERSION} AS schema_version", *aggregates, "digest AS business_sha256"
    )
