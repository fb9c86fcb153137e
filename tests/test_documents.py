"""Tests for building, validating and exporting order documents, with explicit expected results."""

import hashlib
import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowfold import schemas
from rowfold.errors import GuardError, SourceRuleError
from rowfold.jobs import exports
from rowfold.plans import comparison, validation
from rowfold.plans.orders import ORDER_LINES, SOURCE_RULES, build_order_documents
from rowfold.queries.documents import document_sizes, export_documents
from rowfold.queries.loads_sql import BUILD_DOCUMENTS
from rowfold.sources.collection import as_stored
from tests.results import assert_same_rows, collect_by_key, collect_rows, run_sql, table
from tests.rows import (
    START_TEXT,
    RawBody,
    as_json_document,
    make_staged_rows,
    document,
    embedded_item,
    make_extract,
    make_df,
    item,
    order,
    source,
)

ORDERS = [order(1), order(2), order(3, is_deleted=True)]
ITEMS = [
    item(11, 1, 2, 3, "0.10"),
    item(12, 1, 1, 2, "14.25"),
    item(13, 1, 3, is_deleted=True),
    item(21, 2, 1, 2**31 - 1, "9999999999.99"),
    item(31, 3, 1),
]


def test_builds_normalized_document_with_exact_totals(spark):
    docs_by_id = collect_by_key(
        build_order_documents(*source(spark, ORDERS, ITEMS)), "_id"
    )
    assert docs_by_id.keys() == {1, 2}
    assert json.loads(json.dumps(docs_by_id[1], default=str)) == {
        "_id": 1,
        "customer": {"id": 7, "name": "Ilka Morrow", "email": "ilka@shop.example"},
        "orderedAt": START_TEXT,
        "updatedAt": START_TEXT,
        "status": "PACKED",
        "items": as_json_document(
            [embedded_item(12, 1, 2, "14.25"), embedded_item(11, 2, 3, "0.10")]
        ),
        "orderTotal": "28.80",
        "migration": {"source": "postgresql", "mode": "snapshot"},
    }
    assert docs_by_id[2]["orderTotal"] == (2**31 - 1) * Decimal("9999999999.99")


def test_each_rule_violation_has_its_own_error_message(spark):
    required_columns = set(schemas.ORDERS.names) - {"order_id", "is_deleted"}
    cases = [
        (None, [order(1, is_deleted=True)], [item(11, 1, 1, 0, is_deleted=True)]),
        (None, [], [item(90, 1, 900, price="0.00", sku="")]),
        ("null order deletion flag", [order(9, is_deleted=None)], []),
        ("null item deletion flag", [], [item(90, 1, 9, is_deleted=None)]),
        ("null order key", [order(None)], []),
        ("duplicate order key", [order(1)], []),
        ("null item key", [], [item(None, 1, 9)]),
        ("duplicate item key", [], [ITEMS[0]]),
        ("null item business key", [], [item(90, None, 9)]),
        ("null item business key", [], [item(90, 1, None)]),
        ("duplicate item business key", [], [item(90, 1, 1)]),
        ("orphan item", [], [item(90, 9, 1)]),
        *(
            (
                "invalid quantity: null or nonpositive quantity",
                [],
                [item(90, order_id, 9, quantity)],
            )
            for order_id, quantity in ((1, 0), (1, None), (3, -1))
        ),
        *(
            ("invalid price: null or negative price", [], [item(90, 1, 9, price=price)])
            for price in ("-0.01", None)
        ),
        *(
            ("null required order value", [order(9, **{c: None})], [])
            for c in sorted(required_columns)
        ),
        ("null required item value", [], [item(90, 1, 9, sku=None)]),
        ("null required item value", [], [item(90, 1, 9, updated_at=None)]),
        (
            "active order without active items",
            [order(9)],
            [item(90, 9, 1, is_deleted=True)],
        ),
    ]
    orders = make_df(
        spark,
        schemas.STAGED_ORDERS,
        make_staged_rows(*(ORDERS + o for _, o, _ in cases)),
    )
    items = make_df(
        spark,
        schemas.STAGED_ORDER_ITEMS,
        make_staged_rows(*(ITEMS + i for _, _, i in cases)),
    )
    results = sorted(validation.validate_batches(orders, items).collect())
    assert [result.message for result in results] == [case[0] for case in cases]


def test_overflow_is_reported_instead_of_aborting_the_job(spark):
    orders, items = source(spark, ORDERS, ITEMS)
    overflow_items = items.withColumn("quantity", items.quantity.cast("bigint") * 100)
    with pytest.raises(SourceRuleError, match="^null or overflow line total$"):
        validation.build_validated_documents(orders, overflow_items)
    low_precision_rules = replace(
        SOURCE_RULES, relation=replace(ORDER_LINES, total_type="decimal(10,2)")
    )
    assert (
        low_precision_rules.verdicts(orders, items).first().message
        == "null or overflow order total"
    )


def test_large_order_is_built_without_truncation(spark):
    orders, items = source(spark, [order(1)], [item(1, 1, 1)])
    exploded_df = items.selectExpr("*", "explode(sequence(1, 200000)) AS n")
    generated_items = exploded_df.withColumns(
        {"order_item_id": exploded_df.n, "line_number": exploded_df.n}
    )
    documents, count = validation.build_validated_documents(orders, generated_items)
    sizes = documents.selectExpr("size(items)", "orderTotal").collect()
    assert (count, sizes) == (1, [(200_000, 2_000_000)])


def test_audit_error_lists_mismatched_metrics(spark):
    tables = source(spark, ORDERS, ITEMS)
    validation.require_audit(
        *tables, {"active_orders": 2, "active_items_for_active_orders": 3}
    )
    with pytest.raises(GuardError, match="expected items_total$"):
        validation.require_audit(*tables, {"orphan_items": 0, "items_total": 4})


_TEXT = st.text(" \t\u00a0aZßİ@", max_size=5)
_LINES = st.dictionaries(
    st.integers(-9, 9),
    st.tuples(st.integers(1, 2**31 - 1), st.decimals(0, 10**9, places=2), _TEXT),
    min_size=1,
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_TEXT, _LINES), min_size=10, max_size=20), st.integers(1, 5))
def test_built_documents_match_independently_computed_documents(
    spark, order_specs, num_partitions
):
    orders, items = source(
        spark,
        [
            order(key, customer_first_name=text, customer_email=text, order_status=text)
            for key, (text, _) in enumerate(order_specs)
        ],
        [
            item(key * 100 - line, key, line, quantity, price, sku=sku)
            for key, (_, lines) in enumerate(order_specs)
            for line, (quantity, price, sku) in lines.items()
        ],
    )
    documents = as_stored(
        build_order_documents(orders, items.repartition(num_partitions))
    )
    actions = [
        row.action for row in comparison.load_plan(orders, items, documents).collect()
    ]
    assert actions == ["unchanged"] * len(order_specs)


def encode_placeholder_bson(value) -> bytes:
    """Encode a value in the BSON layout, with all numbers, lengths and type tags zeroed."""
    if isinstance(value, list):
        value = {str(index): element for index, element in enumerate(value)}
    if isinstance(value, str):
        return bytes(4) + value.encode() + b"\0"
    widths = {"_id": 8, "id": 8, "lineNumber": 4, "quantity": 4}
    widths |= dict.fromkeys(["unitPrice", "lineTotal", "orderTotal"], 16)
    encoded_fields = (
        b"\0%s\0%s"
        % (
            name.encode(),
            bytes(widths[name]) if name in widths else encode_placeholder_bson(child),
        )
        for name, child in value.items()
    )
    return bytes(4) + b"".join(encoded_fields) + b"\0"


def test_document_sizes_match_bson_encoded_length(spark, data_folder):
    assert len(encode_placeholder_bson({"hello": "world"})) == 22
    expected = [
        {
            "_id": d["_id"],
            "item_count": len(d["items"]),
            "bson_bytes": size,
            "fits": size <= 1000,
        }
        for d in run_sql(data_folder, BUILD_DOCUMENTS).to_pylist()
        for size in [len(encode_placeholder_bson(d))]
    ]
    assert_same_rows(
        collect_rows(document_sizes(spark, data_folder, limit=1000)), expected
    )


def test_exported_lines_are_canonical_json(spark, data_folder):
    expected = []
    for doc in table(data_folder, "stored_documents"):
        items = [
            line or dict.fromkeys(embedded_item(0, 0)) for line in doc["items"] or []
        ]
        content = as_json_document(doc | {"items": items})
        body = json.dumps(content, sort_keys=True, separators=(",", ":"))
        expected.append(
            {
                "document_id": doc["document_id"],
                "body": body,
                "byte_length": len(body),
                "content_sha256": hashlib.sha256(body.encode()).hexdigest(),
            }
        )
    assert_same_rows(collect_rows(export_documents(spark, data_folder)), expected)


def test_export_is_sorted_by_key_across_part_files(spark, tmp_path, settings_of):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [(n * 37) % 101 - 50 for n in range(101)]
    documents = make_df(
        spark, schemas.STORED_DOCUMENTS, [document(key, [], "0") for key in keys]
    )
    exports.export_json_lines(documents, f"{tmp_path}/export")
    files = sorted(Path(tmp_path, "export").glob("part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert len(files) > 1
    assert [json.loads(line)["_id"] for line in lines] == sorted(keys)


def test_unnesting_keeps_orders_without_items(spark, tmp_path):
    documents = [document(1, None, "1E1"), document(2, [embedded_item(5, 1)], "0.001")]
    orders, items = exports.unnest(
        make_df(spark, schemas.STORED_DOCUMENTS, documents), str(tmp_path)
    )
    assert {row.order_id: row.order_total for row in orders.collect()} == {
        1: 10,
        2: None,
    }
    assert [(row.order_id, row.order_item_id) for row in items.collect()] == [(2, 5)]


def test_malformed_json_lines_are_quarantined(spark, tmp_path):
    lines, _ = make_extract(1, documents=[{"_id": 1}, [1], RawBody("{cut")])
    exports.import_json_lines(
        make_df(spark, schemas.EXTRACT_LINES, lines), f"{tmp_path}/read"
    )
    malformed_df = spark.read.parquet(f"{tmp_path}/read/malformed=true")
    assert sorted(row.body for row in malformed_df.collect()) == ["[1]", "{cut"]
