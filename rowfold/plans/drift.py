"""Drift reports listing the keys and values that differ between a collection and its source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowfold.functions.sql import (
    all_matching_labels,
    first_matching_label,
    list_length,
    named,
    quoted,
    struct_of,
)
from rowfold.functions.times import timestamp_literal
from rowfold.operators.digests import find_mismatched_ranges
from rowfold.operators.keyed import join_many_to_one, semi_join
from rowfold.plans import expected
from rowfold.plans.comparison import load_plan, cast_item_fields


def key_difference(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Find active orders without a document, and documents without an active order."""
    stored_keys = documents.selectExpr("document_id AS order_id", "true AS stored")
    return (
        orders.join(stored_keys, "order_id", "full")
        .filter("(is_deleted IS FALSE) != (stored IS TRUE)")
        .selectExpr(
            "order_id",
            "IF(stored, 'stale_target', 'missing_target_key') AS category",
            "is_deleted IS TRUE AS deleted_order_present",
            "updated_at AS source_updated_at",
        )
    )


def header_mismatches(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per header field that differs from the source, with both values as strings."""
    expected_values = ", ".join(
        f"string({sql})" for sql in expected.HEADER_FIELDS.values()
    )
    stored_values = ", ".join(f"string({path})" for path in expected.HEADER_FIELDS)
    fields = ", ".join(
        struct_of(
            field=quoted(path),
            expected_value=f"wanted[{i}]",
            stored_value=f"found[{i}]",
        )
        for i, path in enumerate(expected.HEADER_FIELDS)
    )
    source = expected.kept(orders).select(
        "order_id", *named(wanted=f"array({expected_values})")
    )
    target = documents.select(
        *named(order_id="document_id", found=f"array({stored_values})")
    )
    return (
        source.join(target, "order_id")
        .selectExpr("order_id", f"inline(IF(wanted = found, NULL, array({fields})))")
        .filter("expected_value IS DISTINCT FROM stored_value")
    )


def item_differences(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find `missing`, `extra`, `repeated` or `changed` items, matched by ID within each document."""
    fields = [name for name in expected.ITEM_FIELDS if name != "id"]
    typed_fields = cast_item_fields("item")
    keyed_documents = documents.withColumnRenamed("document_id", "order_id")
    stored_items = (
        keyed_documents.selectExpr("order_id", "explode(items) AS item")
        .filter("item.id IS NOT NULL")
        .select(
            "order_id",
            *named(
                id="item.id", found=struct_of(**{f: typed_fields[f] for f in fields})
            ),
        )
        .groupBy("order_id", "id")
        .agg(*named(copies="count(*)", found="any_value(found)"))
    )
    difference_types = {
        "missing": "copies IS NULL",
        "extra": "in_source IS NULL",
        "repeated": "copies > 1",
        "changed": "changes != ''",
    }
    changed_fields = all_matching_labels(
        {name: f"{name} IS DISTINCT FROM found.{name}" for name in fields}
    )
    differences = (
        expected.expected_items(items)
        .selectExpr("*", "true AS in_source")
        .join(stored_items, ["order_id", "id"], "full")
        .select("order_id", "id", "in_source", "copies", *named(changes=changed_fields))
        .select("*", *named(kind=first_matching_label(difference_types)))
        .filter("kind IS NOT NULL")
    )
    matched_orders = semi_join(expected.kept(orders), keyed_documents, ["order_id"])
    return join_many_to_one(
        differences, matched_orders, ["order_id"], "semi"
    ).selectExpr(
        "order_id",
        "id AS order_item_id",
        "kind",
        "IF(kind = 'changed', changes, NULL) AS changed_fields",
        "nvl(copies, 0) AS stored_count",
    )


def deleted_items_present(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Find soft-deleted items that are still embedded, with counts and the first document ID."""
    aggregates = named(
        occurrences="count(*)",
        document_count="count(DISTINCT document_id)",
        first_document_id="min(document_id)",
    )
    embedded_items = documents.selectExpr(
        "document_id", "explode(items.id) AS order_item_id"
    )
    deleted_items = join_many_to_one(
        embedded_items, expected.filter_deleted(items), ["order_item_id"]
    )
    return deleted_items.groupBy("order_item_id", "order_id").agg(*aggregates)


def misplaced_items(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Find embedded items that are missing from the source or belong to a different order."""
    embedded_items = documents.selectExpr(
        "document_id", "explode(array_distinct(items.id)) AS item_id"
    ).filter("item_id IS NOT NULL")
    aggregates = named(documents_with_item="count(*)", first_holder="min(document_id)")
    parent_orders = items.selectExpr(
        "order_item_id AS item_id", "order_id AS source_order_id"
    )
    candidates = (
        embedded_items.groupBy("item_id")
        .agg(*aggregates)
        .join(parent_orders, "item_id", "left")
        .filter(
            "documents_with_item > 1 OR first_holder IS DISTINCT FROM source_order_id"
        )
    )
    return (
        join_many_to_one(embedded_items, candidates, ["item_id"])
        .filter("document_id IS DISTINCT FROM source_order_id")
        .selectExpr(
            "document_id",
            "item_id",
            "IF(source_order_id IS NULL, 'unknown_item', 'wrong_order') AS problem",
            "source_order_id",
            "documents_with_item",
        )
    )


def find_drift_ranges(
    orders: DataFrame, items: DataFrame, documents: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find the key ranges, at each width, with mismatched keys or item counts."""
    source = expected.with_totals(expected.kept(orders), items)
    return find_mismatched_ranges(
        source.select(*named(key="order_id", size="item_count")),
        documents.select(*named(key="document_id", size=list_length("items.id"))),
        widths,
    ).selectExpr(
        "width",
        "range_start",
        "source_keys AS source_orders",
        "source_size AS source_items",
        "target_keys AS target_documents",
        "target_size AS target_items",
    )


def bookmark_blind_spots(
    orders: DataFrame, items: DataFrame, documents: DataFrame, watermark: datetime
) -> DataFrame:
    """Count out-of-sync keys, grouped by which incremental load strategies would detect them.

    The strategies are a bookmark on the highest stored key, and an order or item timestamp at or
    after `watermark`. Drift that all of them miss can only be found by a full comparison.
    """
    is_recent = f"updated_at >= {timestamp_literal(watermark)}"
    order_flags = orders.selectExpr("order_id", f"{is_recent} AS recent_order")
    item_flags = (
        items.filter(is_recent).selectExpr("order_id", "true AS recent_item").distinct()
    )
    detection_flags = named(
        seen_by_key="recent_order IS NOT NULL AND nvl(order_id > bookmark, true)",
        seen_by_order_time="recent_order IS TRUE",
        seen_by_item_time="recent_item IS TRUE",
    )
    return (
        load_plan(orders, items, documents)
        .filter("action != 'unchanged'")
        .join(order_flags, "order_id", "left")
        .join(item_flags, "order_id", "left")
        .withColumn("bookmark", documents.selectExpr("max(document_id)").scalar())
        .groupBy("action", *detection_flags)
        .agg(*named(key_count="count(*)", first_order_id="min(order_id)"))
    )
