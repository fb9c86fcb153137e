"""Test queries against hand-calculated results for a small synthetic shop dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from rowfold import schemas
from rowfold.cli import get_queries
from tests.results import collect_rows
from tests.rows import (
    START,
    START_TEXT,
    at,
    change,
    make_staged_rows,
    document,
    embedded_item,
    item,
    order,
    edit_request,
    write_data_folder,
)

NAME = "Ilka Morrow"
EMAIL = "ilka@shop.example"
OTHER_EMAIL = "other@shop.example\t"
SOURCE_METADATA = ("postgresql", "snapshot")
# The cutover falls between these two timestamps.
DAY = datetime(2026, 1, 2, tzinfo=UTC)
LATE = datetime(2026, 1, 9, tzinfo=UTC)
HOUR_ON = DAY + timedelta(hours=1)
WEEK_MICROS = 604_800_000_000


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_catalog_entries(catalog, table, **type_overrides):
    return [
        {
            "catalog_name": catalog,
            "table_name": table,
            "ordinal": n,
            "column_name": field.name,
        }
        | {"data_type": type_overrides.get(field.name, field.dataType.simpleString())}
        for n, field in enumerate(schemas.SOURCE_TABLES.get(table, schemas.ORDERS), 1)
    ]


TABLES = {
    "source_orders": [
        order(1),
        order(2, customer_email=OTHER_EMAIL, ordered_at=at(days=1)),
        order(3, is_deleted=True),
        order(9, customer_id=8),
    ],
    "source_order_items": [
        item(10, 1, 1, 2, "14.00"),
        item(11, 1, 2, 1, "3.75"),
        item(12, 1, 3, is_deleted=True),
        item(20, 2, 1, 3, "5000.00", updated_at=at(days=250)),
        item(30, 3, 1),
        item(90, 9, 1, sku="Mug"),
    ],
    # Four documents: correct, outdated, for a deleted order, and for a nonexistent order.
    "stored_documents": [
        document(
            1,
            [embedded_item(10, 1, 2, "14.00"), embedded_item(11, 2, 1, "3.75")],
            "31.750",
        ),
        document(
            2, [embedded_item(20, 1, 2, "5000.00"), embedded_item(12, 3)], "10010.00"
        ),
        document(3, [embedded_item(30, 1)], "10.00"),
        document(5, [embedded_item(77, 1)], "junk"),
    ],
    "edit_requests": [
        edit_request(1, "update", 1, 10, "sent", 5),
        edit_request(2, "soft_delete", 9),
        edit_request(3, "soft_delete", 9),
        edit_request(4, "update", 9, 90, "sent", 2),
        edit_request(5, "restore", 3),
        edit_request(6, "delete_document", 5),
        edit_request(7, "delete_document", 5),
        edit_request(8, "inspect", 1),
        edit_request(9, "inspect", 404),
        edit_request(10, "soft_delete", None),
    ],
    "staged_orders": make_staged_rows(
        [order(40), order(41)], [order(40, order_status="sent")]
    ),
    "staged_order_items": make_staged_rows(
        [item(400, 40, 1), item(410, 41, 1, is_deleted=True), item(13, 1, 4)],
        [item(400, 40, 1), item(411, 41, 2), item(500, 50, 1, sku=" ")],
    ),
    "order_changes": [
        change(1, "update", order(1, order_status="held"), DAY, LATE),
        *[change(2, "update", order(1, order_status="sent"), HOUR_ON)] * 2,
        change(3, "delete", {"order_id": 2}, DAY, LATE),
        change(4, "update", order(9, is_deleted=True), LATE),
        change(5, "update", order(3, order_status=None), DAY),
    ],
    "order_item_changes": [
        *[change(1, "update", item(11, 9, 2, 1, "3.75"), DAY, LATE)] * 2,
        change(2, "update", item(10, 1, 1, None, sku=None), DAY),
        change(3, "delete", {"order_item_id": 30}, DAY),
    ],
    "catalog_columns": [
        *make_catalog_entries("good", "orders"),
        *make_catalog_entries("good", "order_items"),
        *make_catalog_entries("bad", "orders", customer_id="int"),
        *make_catalog_entries("bad", "notes"),
    ],
    "customer": records("c_custkey c_name", (1, " Ann "), (2, "Bo")),
    "orders": records(
        "o_orderkey o_custkey o_orderstatus o_orderdate",
        (10, 1, " o", DAY),
        (11, 1, "F", DAY),
        (12, None, "F", DAY),
    ),
    "lineitem": records(
        "l_orderkey l_linenumber l_partkey l_quantity l_extendedprice l_shipdate",
        (10, 2, 5, 1.0, 0.125, DAY),
        (10, 1, 6, 0.0, 2.5, DAY),
        (10, 1, None, 1.0, float("nan"), DAY),
        (99, None, 5, 1.0, 1.0, DAY),
    ),
}

TEA = (10, 1, "Tea-1", 2, 14, 28)
MOVED = (11, 2, "Tea-1", 1, 3.75, 3.75)
MUG_ITEM = (90, 1, "Mug", 1, 10, 10)
SENT = (1, (7, NAME, EMAIL), START_TEXT, START_TEXT, "SENT", [TEA], 28, SOURCE_METADATA)
LINES = [(1, None, None), (1, 6, 2.5), (2, 5, Decimal("0.13"))]
LINES_TOTAL = Decimal("2.63")
NOT_TEXT = (None, None, None)

QUERY_OPTIONS = {
    "split_large_orders": {"page_size": 1},
    "bounded_sample": {"most_orders": 2, "most_items": 3},
    "balanced_key_ranges": {"ranges": 2},
}
EXPECTED_RESULTS = {
    "verify_rerun": [
        ("baseline", 3, 4, 15041.75, 0, True, True),
        ("unchanged_second_run", 3, 4, 15041.75, 0, True, True),
        ("controlled_replacement", 3, 4, 15093.75, 0, True, False),
        ("stale_target_detection", 3, 4, 15041.75, 1, False, True),
        ("targeted_stale_resolution", 2, 3, 15031.75, 0, True, False),
        ("reset", 3, 4, 15041.75, 0, True, True),
    ],
    "edit_and_reload": [
        (1, "sent", at(minutes=1), False, 1, 73.75, "SENT", "73.75", False),
        (2, " packed ", START, False, 0, 15000, "PACKED", "15000.00", False),
        (3, " packed ", at(minutes=5), False, 1, 10, "PACKED", "10.00", False),
        (9, " packed ", at(minutes=2), True, 1, 10, None, None, False),
    ],
    "seed_source": [
        ("before", 4, 3, 6, 4, 0, 0, 0, 0, 15051.75),
        ("first_load", 6, 5, 10, 7, 0, 0, 0, 0, 15081.75),
        ("second_load", 6, 5, 10, 7, 0, 0, 0, 0, 15081.75),
    ],
    "soft_delete": [
        (1, False, START, None),
        (2, False, START, None),
        (3, True, START, None),
        (9, True, at(minutes=2), 2),
    ],
    "restore_rows": [
        (1, False, START, None, False, 2),
        (2, False, START, None, False, 1),
        (3, False, at(minutes=5), 5, True, 1),
        (9, False, START, None, False, 1),
    ],
    "delete_stale": [(6, 5, 1, True, 1), (7, 5, 0, False, 0)],
    "item_mismatches": [(2, 1, 1, 0, 1, 1, 0)],
    "item_differences": [
        (2, 20, "changed", "quantity,line_total", 1),
        (2, 12, "extra", None, 1),
    ],
    "header_mismatches": [
        (2, "customer.email", OTHER_EMAIL, EMAIL),
        (2, "ordered_at", "2025-03-10T07:05:00Z", START_TEXT),
    ],
    "total_mismatches": [(2, "10010.00", 15000, "equal", "different")],
    "deleted_items_present": [(12, 1, 1, 1, 2)],
    "misplaced_items": [(2, 12, "wrong_order", 1, 1), (5, 77, "unknown_item", None, 1)],
    "bookmark_blind_spots": [
        ("insert", True, False, False, 1, 9),
        ("replace", False, False, True, 1, 2),
        ("stale", False, False, False, 2, 3),
    ],
    "count_invariants": [(3, 4, 1, 1, 4, 6, 6, 1, 2)],
    "control_totals": [("2025-03", "PACKED", 3, 15041.75, 4, 10051.75, 1, -4990)],
    "sku_control_totals": [
        ("Tea-1", 3, 6, 2, 4, 6, 8, False),
        ("Mug", 1, 0, 1, 0, 1, 0, False),
    ],
    "duplicate_keys": [
        ("order", 40, None, 2, 2, 2, 1),
        ("item", 400, None, 2, 2, 1, 1),
        ("line", 40, 1, 2, 2, 1, 1),
    ],
    "orphan_rows": [
        (3, 1, 13, 1, "source"),
        (5, 2, 411, 41, "other_batch"),
        (6, 2, 500, 50, "nowhere"),
    ],
    "childless_parents": [(2, 1, 41, 1)],
    "money_overflow": [(2, 1, 1, True, 15000, 15000)],
    "deleted_keys": [
        ("deleted_order", 3, 3, START),
        ("deleted_item", 12, 1, START),
        ("hidden_item", 30, 3, START),
    ],
    "schema_contract": [
        ("good", "orders", "ok", None, True),
        ("good", "order_items", "ok", None, True),
        ("bad", "orders", "mismatch", 2, False),
        ("bad", "order_items", "missing", None, False),
        ("bad", "notes", "unexpected", None, False),
    ],
    "validate_shared_orders": [
        ("null item business key", 1, False),
        ("duplicate item business key", 1, False),
        ("orphan item", 1, False),
        ("invalid quantity", 1, False),
        ("invalid price", 1, False),
        ("null required order value", 1, False),
        ("null required item value", 1, False),
        ("active order without active items", 2, False),
    ],
    "column_profile": [
        ("staged_orders", "row_id", 3, 0, 3, *NOT_TEXT),
        ("staged_orders", "batch_id", 3, 0, 2, *NOT_TEXT),
        ("staged_orders", "order_id", 3, 0, 2, *NOT_TEXT),
        ("staged_orders", "customer_id", 3, 0, 1, *NOT_TEXT),
        ("staged_orders", "customer_first_name", 3, 0, 1, 0, 3, 6),
        ("staged_orders", "customer_last_name", 3, 0, 1, 0, 3, 7),
        ("staged_orders", "customer_email", 3, 0, 1, 0, 3, 19),
        ("staged_orders", "order_status", 3, 0, 2, 0, 2, 8),
        ("staged_orders", "ordered_at", 3, 0, 1, *NOT_TEXT),
        ("staged_orders", "updated_at", 3, 0, 1, *NOT_TEXT),
        ("staged_orders", "is_deleted", 3, 0, 1, *NOT_TEXT),
        ("staged_order_items", "row_id", 6, 0, 6, *NOT_TEXT),
        ("staged_order_items", "batch_id", 6, 0, 2, *NOT_TEXT),
        ("staged_order_items", "order_item_id", 6, 0, 5, *NOT_TEXT),
        ("staged_order_items", "order_id", 6, 0, 4, *NOT_TEXT),
        ("staged_order_items", "line_number", 6, 0, 3, *NOT_TEXT),
        ("staged_order_items", "sku", 6, 0, 2, 1, 6, 7),
        ("staged_order_items", "quantity", 6, 0, 1, *NOT_TEXT),
        ("staged_order_items", "unit_price", 6, 0, 1, *NOT_TEXT),
        ("staged_order_items", "updated_at", 6, 0, 1, *NOT_TEXT),
        ("staged_order_items", "is_deleted", 6, 0, 2, *NOT_TEXT),
    ],
    "normalization_impact": [
        ("customer_first_name", 3, 3, 1, 1, 0, 0),
        ("customer_last_name", 3, 3, 1, 1, 0, 0),
        ("customer_email", 3, 2, 2, 2, 0, 1),
        ("order_status", 3, 3, 1, 1, 0, 0),
        ("sku", 4, 3, 2, 2, 0, 0),
    ],
    "customer_conflicts": [(7, 2, 1, 2, NAME, OTHER_EMAIL, 1)],
    "nest_shared_orders": [
        (10, (1, "Ann"), "O", LINES, LINES_TOTAL),
        (11, (1, "Ann"), "F", [], 0),
        (12, (None, None), "F", [], 0),
    ],
    "nest_three_levels": [
        (1, " Ann ", [(10, LINES, LINES_TOTAL), (11, [], 0)], LINES_TOTAL),
        (2, "Bo", [], 0),
    ],
    "customer_documents": [
        (
            7,
            NAME,
            OTHER_EMAIL,
            2,
            15031.75,
            [(2, "PACKED", 1, 15000), (1, "PACKED", 2, 31.75)],
        ),
        (8, NAME, EMAIL, 1, 10, [(9, "PACKED", 1, 10)]),
    ],
    "split_large_orders": [
        (1, 1, 2, [TEA], 28, 31.75),
        (1, 2, 2, [MOVED], 3.75, 31.75),
        (2, 1, 1, [(20, 1, "Tea-1", 3, 5000, 15000)], 15000, 15000),
        (9, 1, 1, [MUG_ITEM], 10, 10),
    ],
    "inspect_documents": [
        (
            1,
            True,
            "PACKED",
            EMAIL,
            [1, 2],
            ["28.00", "3.75"],
            "31.750",
            SOURCE_METADATA,
        ),
        (404, False, None, None, None, None, None, None),
    ],
    "bounded_sample": [
        *[("orders", 1, 1), ("orders", 2, 2), ("documents", 1, 1), ("documents", 2, 2)],
        *[("order_items", 1, 10), ("order_items", 2, 11), ("order_items", 3, 20)],
        *[("deleted_order_ids", 1, 3), ("deleted_item_ids", 1, 12)],
    ],
    "balanced_key_ranges": [(0, 1, 1, 1, 3), (1, 2, 9, 3, 3)],
    "apply_order_changes": [
        (*order(1, order_status="sent").values(), 2),
        (*order(3, is_deleted=True).values(), None),
        (*order(9, is_deleted=True).values(), 4),
    ],
    "documents_as_of": [
        SENT,
        (
            9,
            (8, NAME, EMAIL),
            START_TEXT,
            START_TEXT,
            "PACKED",
            [MUG_ITEM, MOVED],
            13.75,
            SOURCE_METADATA,
        ),
    ],
    "changes_in_flight": [
        (1, "outdated", "SENT", "SENT", 1, 2, 28, 31.75, 1, LATE),
        (2, "stale", None, "PACKED", None, 1, None, 15000, 1, LATE),
        (9, "outdated", "PACKED", "PACKED", 2, 1, 13.75, 10, 1, LATE),
    ],
    "order_history": [
        (1, 1, "live", "PACKED", START, DAY),
        (1, 2, "live", "HELD", DAY, HOUR_ON),
        (1, 3, "live", "SENT", HOUR_ON, None),
        (2, 1, "live", "PACKED", START, DAY),
        (2, 2, "removed", None, DAY, None),
        (3, 1, "soft_deleted", "PACKED", START, None),
        (9, 1, "live", "PACKED", START, LATE),
        (9, 2, "soft_deleted", "PACKED", LATE, None),
    ],
    "change_feed_health": [
        ("orders", DAY.date(), 5, 4, 1, 2, WEEK_MICROS, 1),
        ("orders", LATE.date(), 1, 1, 0, 0, 0, 0),
        ("order_items", DAY.date(), 4, 3, 1, 1, WEEK_MICROS, 0),
    ],
    "stream_rebuild_documents": [SENT],
    "stream_tombstones": [
        (2, "hard_delete", 3, DAY, True),
        (9, "soft_delete", 4, LATE, False),
    ],
    "stream_reconcile": [
        ("ok", 1, 2, 1),
        ("item_count", 1, 2, 2),
        ("deleted_order", 1, 1, 3),
        ("unknown_order", 1, 1, 5),
    ],
    "stream_dedup_changes": [
        (1, "update", 11, DAY, "", "accepted"),
        (2, "update", 10, DAY, "sku,quantity", "quarantined"),
        (3, "delete", 30, DAY, "", "accepted"),
    ],
}


def plain(value):
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return list(map(plain, value)) if isinstance(value, list) else value


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Yield a future per selected query. Queries mostly wait on Spark, so four run concurrently."""
    folder = write_data_folder(tmp_path_factory.mktemp("shop"), **TABLES)

    def run_query(name):
        return plain(
            collect_rows(
                get_queries()[name](spark, folder, **QUERY_OPTIONS.get(name, {}))
            )
        )

    selected_cases = (
        case for case in request.session.items if case.function is test_answer
    )
    with ThreadPoolExecutor(4) as pool:
        query_names = [case.callspec.params["name"] for case in selected_cases]
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_answer(results, name):
    actual_rows = results[name].result()
    assert len(actual_rows) == len(EXPECTED_RESULTS[name])
    assert [
        row for row in EXPECTED_RESULTS[name] if row not in actual_rows
    ] == [], actual_rows
