"""Builders for small test tables. All names, addresses and amounts in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowfold import schemas

START = datetime(2025, 3, 9, 7, 5, tzinfo=UTC)
START_TEXT = "2025-03-09T07:05:00Z"


def at(**offset: float) -> datetime:
    """Return a timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def order(order_id, **changes) -> dict:
    """Build a valid, active order row."""
    return {
        "order_id": order_id,
        "customer_id": 7,
        "customer_first_name": " Ilka ",
        "customer_last_name": "Morrow ",
        "customer_email": " Ilka@Shop.EXAMPLE ",
        "order_status": " packed ",
        "ordered_at": START,
        "updated_at": START,
        "is_deleted": False,
    } | changes


def item(item_id, order_id, line, quantity=1, price="10.00", **changes) -> dict:
    """Build a valid, active order item row."""
    return {
        "order_item_id": item_id,
        "order_id": order_id,
        "line_number": line,
        "sku": " Tea-1 ",
        "quantity": quantity,
        "unit_price": None if price is None else Decimal(price),
        "updated_at": START,
        "is_deleted": False,
    } | changes


def embedded_item(item_id, line, quantity=1, price="10.00", **changes) -> dict:
    """Build the embedded item a stored document holds for the corresponding `item` row."""
    return {
        "id": item_id,
        "line_number": line,
        "sku": "Tea-1",
        "quantity": quantity,
        "unit_price": price,
        "line_total": str(quantity * Decimal(price)),
    } | changes


def document(key, items, total, **changes) -> dict:
    """Build the stored document for an `order` with default values."""
    return {
        "document_id": key,
        "customer": {"id": 7, "name": "Ilka Morrow", "email": "ilka@shop.example"},
        "ordered_at": START_TEXT,
        "updated_at": START_TEXT,
        "status": "PACKED",
        "items": items,
        "order_total": total,
        "migration": {"source": "postgresql", "mode": "snapshot"},
    } | changes


def change(change_id, op, row, committed_at=START, published_at=None, txn=None) -> dict:
    """Build a CDC event for either feed. For a delete, `row` contains only the key."""
    return {
        "change_id": change_id,
        "txn_id": change_id if txn is None else txn,
        "op": op,
        "committed_at": committed_at,
        "published_at": published_at or committed_at,
    } | row


def make_staged_rows(*batches: Iterable[dict]) -> list[dict]:
    """Flatten batches into staging rows, assigning batch and row IDs starting at 1."""
    rows = [
        row | {"batch_id": n} for n, batch in enumerate(batches, 1) for row in batch
    ]
    return [row | {"row_id": n} for n, row in enumerate(rows, 1)]


def edit_request(
    request_id, request_type, order_id, item_id=None, status=None, quantity=None
) -> dict:
    """Build an operator edit request timestamped `request_id` minutes after `START`."""
    return {
        "request_id": request_id,
        "request_type": request_type,
        "order_id": order_id,
        "order_item_id": item_id,
        "new_status": status,
        "new_quantity": quantity,
        "requested_at": at(minutes=request_id),
    }


def as_summary(stored: dict) -> dict:
    """Convert a `document` to an extract's source record format."""
    fields = {k: v for k, v in stored.items() if k not in ("document_id", "migration")}
    return {"order_id": stored["document_id"], **fields}


def as_json_document(value):
    """Convert a `document` to an extract's target record format, with camelCase field names."""

    def to_camel_case(name: str) -> str:
        head, *rest = name.split("_")
        return "_id" if name == "document_id" else head + "".join(map(str.title, rest))

    if isinstance(value, dict):
        return {
            to_camel_case(name): as_json_document(child)
            for name, child in value.items()
        }
    return list(map(as_json_document, value)) if isinstance(value, list) else value


class RawBody(str):
    """An extract line body that is used verbatim instead of being serialized to JSON."""


def make_extract(
    extract_id, orders=(), documents=(), deleted_orders=(), deleted_items=()
):
    """Build the lines of one extract and a manifest with matching counts."""

    def count_items(records) -> int:
        item_lists = (
            record.get("items") for record in records if isinstance(record, dict)
        )
        return sum(len(items) for items in item_lists if isinstance(items, list))

    lists = {
        "orders": orders,
        "documents": documents,
        "deleted_order_ids": deleted_orders,
        "deleted_item_ids": deleted_items,
    }
    entries = [
        (name, element) for name, elements in lists.items() for element in elements
    ]
    lines = [
        {
            "line_id": extract_id * 1000 + n,
            "extract_id": extract_id,
            "list_name": name,
            "body": (
                str(element) if isinstance(element, RawBody) else json.dumps(element)
            ),
        }
        for n, (name, element) in enumerate(entries)
    ]
    manifest = {
        "extract_id": extract_id,
        "taken_at": START,
        "active_order_count": len(orders),
        "active_item_count": count_items(orders),
        "deleted_order_count": len(deleted_orders),
        "deleted_item_count": len(deleted_items),
        "target_document_count": len(documents),
        "target_item_count": count_items(documents),
    }
    return lines, manifest


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def source(spark: SparkSession, orders, items) -> tuple[DataFrame, DataFrame]:
    """Create the source orders and order items DataFrames."""
    return make_df(spark, schemas.ORDERS, orders), make_df(
        spark, schemas.ORDER_ITEMS, items
    )


_WAREHOUSE_SCHEMAS = {
    "customer": pa.schema({"c_custkey": pa.int64(), "c_name": pa.string()}),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_partkey": pa.int64(),
            "l_quantity": pa.float64(),
            "l_extendedprice": pa.float64(),
            "l_shipdate": pa.timestamp("us"),
        }
    ),
}


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not given are written empty."""
    folder.mkdir(exist_ok=True)
    arrow_schemas = {
        name: to_arrow_schema(schema) for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    for name, schema in (arrow_schemas | _WAREHOUSE_SCHEMAS).items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
