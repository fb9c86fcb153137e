"""Export the source tables and target collection as an extract of JSON lists with a manifest.

A third party can then reconcile them without access to either database.
"""

from pyspark.sql import DataFrame

from rowfold.functions.json import compact_json
from rowfold.functions.sql import named, quoted
from rowfold.operators.frames import union_by_name
from rowfold.plans import expected
from rowfold.plans.collection import to_canonical_json
from rowfold.plans.totals import count_rows


def build_summary_lines(
    orders: DataFrame, items: DataFrame, documents: DataFrame, extract_id: int
) -> DataFrame:
    """Build an extract's four lists. Keys are used as `line_id`, so line order follows key order."""
    expected_documents = expected.build_expected_documents(orders, items)
    list_specs = {
        "orders": (expected_documents, "order_id", compact_json("struct(*)")),
        "documents": (to_canonical_json(documents), "_id", "body"),
        "deleted_order_ids": (
            expected.filter_deleted(orders),
            "order_id",
            "string(order_id)",
        ),
        "deleted_item_ids": (
            expected.filter_deleted(items),
            "order_item_id",
            "string(order_item_id)",
        ),
    }
    return union_by_name(
        df.select(
            *named(
                line_id=key,
                extract_id=f"{extract_id}L",
                list_name=quoted(name),
                body=body_expr,
            )
        )
        for name, (df, key, body_expr) in list_specs.items()
    )


def build_summary_manifest(
    orders: DataFrame, items: DataFrame, documents: DataFrame, extract_id: int
) -> DataFrame:
    """Build the manifest. Counts come directly from the tables so missing lines can be detected."""
    return count_rows(orders, items, documents).select(
        *named(
            extract_id=f"{extract_id}L",
            taken_at="current_timestamp()",
            active_order_count="active_source_orders",
            active_item_count="active_source_items",
            deleted_order_count="deleted_orders",
            deleted_item_count="deleted_items",
            target_document_count="target_documents",
            target_item_count="target_embedded_items",
        )
    )
