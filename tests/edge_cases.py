"""A small dataset in which nearly every row covers an edge case.

All rows are synthetic, and the malformed amounts and JSON strings are intentional.
"""

import math
from datetime import UTC, datetime, timedelta

from rowfold.schemas import SOURCE_TABLES
from tests.rows import (
    RawBody,
    as_json_document,
    as_summary,
    at,
    change,
    make_staged_rows,
    document,
    embedded_item,
    make_extract,
    item,
    order,
    edit_request,
)

BIG_KEY = 2**62 + 1
MOST, DEAREST = 2**31 - 1, "9999999999.99"
ONE_MICROSECOND = timedelta(microseconds=1)
LAST_LOAD = datetime(2025, 10, 1, tzinfo=UTC)
CUT_OVER = datetime(2026, 1, 8, tzinfo=UTC)


def _make_item_pair(order_id: int, **overrides) -> list[dict]:
    """Build the two embedded items of a default order, applying `overrides` to the first."""
    return [
        embedded_item(order_id * 10, 1) | overrides,
        embedded_item(order_id * 10 + 1, 2, 3, "0.10"),
    ]


_PLAIN_ORDER_IDS = range(10, 36)

SOURCE_ORDERS = [
    order(-9, customer_first_name="", customer_email="  ", customer_id=1),
    order(
        1,
        customer_last_name="\tØdegård ",
        order_status="en dépôt",
        updated_at=LAST_LOAD,
    ),
    order(
        2,
        ordered_at=datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        customer_id=2,
    ),
    order(3, is_deleted=True, updated_at=LAST_LOAD),
    order(4, is_deleted=True, updated_at=LAST_LOAD + ONE_MICROSECOND),
    order(
        5,
        customer_id=2,
        customer_email="b@x.example",
        updated_at=LAST_LOAD - ONE_MICROSECOND,
    ),
    order(6, customer_id=3, customer_email="B@X.example", ordered_at=LAST_LOAD),
    order(BIG_KEY, customer_id=4, customer_email=""),
    *(order(key) for key in _PLAIN_ORDER_IDS),
]
SOURCE_ORDER_ITEMS = [
    item(-90, -9, -5, price="0.00", sku=""),
    item(2, 1, 1, MOST, DEAREST),
    item(1, 1, 7, MOST, DEAREST),
    item(3, 1, 3, is_deleted=True),
    item(4, 2, 1, price="9999.99"),
    item(5, 2, 2, price="0.01"),
    item(6, 3, 1),
    item(7, 4, 1, is_deleted=True),
    item(8, 5, 1, price="9999.99"),
    item(9, 5, 2, is_deleted=True, updated_at=LAST_LOAD),
    *(item(2000 - line, 6, line * 3) for line in range(101)),
    item(BIG_KEY, BIG_KEY, MOST, price="10000.00"),
    *(item(key * 10, key, 1) for key in _PLAIN_ORDER_IDS),
    *(item(key * 10 + 1, key, 2, 3, "0.10") for key in _PLAIN_ORDER_IDS),
]
STORED_DOCUMENTS = [
    document(-9, [embedded_item(-90, -5, price="-0e5", line_total="0.", sku="")], ".0"),
    document(
        3, [embedded_item(6, 1), embedded_item(3, 2), embedded_item(3, 3)], "30.00"
    ),
    document(
        8, None, None, customer=None, status=None, ordered_at=None, migration=None
    ),
    document(9, [embedded_item(None, 1)], "1e30", ordered_at="2025-02-30T00:00:00Z"),
    document(10, _make_item_pair(10), "10.30"),
    document(
        11, _make_item_pair(11, unit_price=" +010.000 ", line_total="1E1"), "1030e-2"
    ),
    document(12, _make_item_pair(12), "10.3000000000000000000000000000000000000001"),
    document(
        13,
        _make_item_pair(13, line_total="10.0000000000000000000007"),
        "10.3000000000000000000007",
    ),
    document(14, _make_item_pair(14)[::-1], "10.30"),
    document(15, _make_item_pair(15)[:1], "10.30"),
    document(16, [*_make_item_pair(16), *_make_item_pair(16)], "20.60"),
    document(17, [], "0"),
    document(18, None, "10.30"),
    document(19, [None, _make_item_pair(19)[1]], "10.30"),
    document(20, _make_item_pair(20, unit_price="NaN", line_total=None), "10,30"),
    document(
        21,
        _make_item_pair(21, id=None, line_number=None, sku=None, quantity=None),
        "10.30",
    ),
    document(22, _make_item_pair(22, line_number=2), "10.30"),
    document(23, _make_item_pair(23, id=100), "10.30"),
    document(
        24,
        _make_item_pair(24, id=3),
        "10.30",
        status="packed",
        ordered_at="2025-03-09T07:05:00+00:00",
    ),
    document(
        25,
        _make_item_pair(25, id=999),
        "10.30",
        customer={"id": None, "name": None, "email": None},
    ),
    document(
        26,
        _make_item_pair(26),
        "10.30",
        migration={"source": "postgresql", "mode": None},
    ),
    document(27, _make_item_pair(27), None, ordered_at="2025-03-09T07:05:00Z\n"),
    document(
        28, _make_item_pair(28, unit_price="10.001", line_total="\t10.00"), "10.30\n"
    ),
    document(
        29,
        _make_item_pair(29, unit_price="10000000000.00", line_total="-10.00"),
        "-9.7",
    ),
    document(30, _make_item_pair(30, sku='"\\u00E9\\é\x7f\x1f\b😀'), "10.30"),
    document(31, [_make_item_pair(31)[0]] * 2, "20.00"),
    document(
        32,
        _make_item_pair(32, unit_price="10.00,10.00", line_total="１０.００"),
        "10.305",
    ),
]

_VALID_BATCH = ([order(50)], [item(500, 50, 1)])
_BATCHES = [
    _VALID_BATCH,
    (
        [order(50, order_status="resent"), order(51, is_deleted=True)],
        [item(500, 50, 2)],
    ),
    ([order(50, is_deleted=True)], []),
    ([order(52, is_deleted=None)], [item(520, 52, 1)]),
    ([order(53)], [item(530, 53, 1, is_deleted=None)]),
    ([order(None), order(None)], [item(540, None, 1), item(541, None, 1)]),
    ([order(55), order(55), order(55, order_status="other")], [item(550, 55, 1)]),
    ([order(56)], [item(None, 56, 1), item(None, 56, 2)]),
    ([order(57)], [item(570, 57, 1), item(570, 57, 2)]),
    ([order(58)], [item(580, 58, None), item(581, 58, None)]),
    ([order(59)], [item(590, 59, 1), item(591, 59, 1)]),
    ([], [item(600, 60, 1), item(601, 50, 9), item(602, 10, 1), item(101, 10, 9)]),
    ([order(61)], [item(610, 61, 1, 0), item(611, 61, 2, None)]),
    ([order(62)], [item(620, 62, 1, price="-0.01")]),
    ([order(63)], [item(630, 63, 1, price=None), item(631, 63, 2, is_deleted=True)]),
    ([order(64, customer_email=None)], [item(640, 64, 1)]),
    ([order(65)], [item(650, 65, 1, sku=None)]),
    ([order(66)], [item(660, 66, 1, is_deleted=True)]),
    (
        [order(67), order(67, is_deleted=True), order(10, order_status=" ")],
        [
            item(670, 67, 1, price="0"),
            item(670, 67, 1, -1, is_deleted=True),
            item(100, 10, 1, 4),
        ],
    ),
    ([order(68)], [item(680, 68, 1), item(681, 11, 3)]),
]

ORDER_CHANGES = [
    change(
        1,
        "update",
        order(10, order_status="PACKED"),
        at(minutes=0),
        at(days=400),
        txn=1,
    ),
    change(
        2,
        "update",
        order(10, order_status="sent"),
        at(minutes=10),
        at(minutes=70),
        txn=1,
    ),
    change(
        3,
        "update",
        order(10, order_status=None),
        at(minutes=20) + ONE_MICROSECOND,
        at(minutes=81),
    ),
    change(4, "delete", {"order_id": 11}, at(hours=1), at(days=500)),
    change(5, "insert", order(11), CUT_OVER),
    change(6, "update", order(12, is_deleted=True), CUT_OVER - ONE_MICROSECOND),
    change(7, "update", order(13), at(hours=3), at(days=600)),
    change(8, "delete", {"order_id": 13}, at(hours=2)),
    change(8, "delete", {"order_id": 13}, at(hours=2)),
    change(9, "delete", {"order_id": 77}, at(hours=4)),
    change(10, "insert", order(70), at(hours=5), at(days=700), txn=2),
    change(11, "update", order(3), at(hours=6)),
]
ORDER_ITEM_CHANGES = [
    change(1, "insert", item(700, 70, 1), at(hours=5), txn=2),
    change(1, "insert", item(700, 70, 1), at(hours=5), txn=2),
    change(2, "update", item(140, 15, 1), at(hours=7), txn=1),
    change(3, "update", item(140, 16, 1), at(hours=8), at(days=300), txn=1),
    change(4, "update", item(8, 5, 1, 2), at(hours=9), at(days=800)),
    change(5, "delete", {"order_item_id": 8}, at(hours=10)),
    change(6, "update", item(170, None, 1, price=None), at(hours=11)),
    change(7, "update", item(100, 10, 1, 5), at(minutes=40)),
    change(
        8, "update", item(100, 10, 1, is_deleted=True), at(minutes=30), at(days=900)
    ),
]

EDIT_REQUESTS = [
    edit_request(1, "update", 10, 100, " first ", 2),
    edit_request(2, "update", 10, 101, " second ", 4),
    edit_request(2, "update", 10, 101, " second ", 4),
    edit_request(3, "update", 10, 110, "wrong order", 1),
    edit_request(4, "update", 3, 6, "deleted order", 1),
    edit_request(5, "update", 1, 3, "deleted item", 1),
    edit_request(6, "update", 10, 100, None, 1),
    edit_request(7, "update", 10, 100, "no units", 0),
    edit_request(8, "update", None, None, "no keys", 1),
    *(
        edit_request(10 + n, "soft_delete", key)
        for n, key in enumerate([11, 11, 3, None, 999])
    ),
    *(
        edit_request(20 + n, "restore", key)
        for n, key in enumerate([3, 4, 4, 12, None, 999])
    ),
    *(
        edit_request(30 + n, "delete_document", key)
        for n, key in enumerate([3, 3, 8, None, None, 999])
    ),
    *(
        edit_request(40 + n, "inspect", key)
        for n, key in enumerate([8, 17, 19, 19, None, 999])
    ),
]

_SHIP_DATE = datetime(2024, 1, 1)
_PRICES = [
    1.005,
    2.675,
    -0.125,
    0.0,
    9999999999.995,
    1e300,
    math.nan,
    math.inf,
    None,
    2.675,
]
WAREHOUSE = {
    "customer": [
        {"c_custkey": 1, "c_name": " Brandt "},
        {"c_custkey": 2, "c_name": None},
    ],
    "orders": [
        {
            "o_orderkey": 1,
            "o_custkey": 1,
            "o_orderstatus": " o ",
            "o_orderdate": _SHIP_DATE,
        },
        {"o_orderkey": 0, "o_custkey": 1},
        {
            "o_orderkey": 2,
            "o_custkey": None,
            "o_orderstatus": "F",
            "o_orderdate": _SHIP_DATE,
        },
        {
            "o_orderkey": 3,
            "o_custkey": 9,
            "o_orderstatus": "F",
            "o_orderdate": _SHIP_DATE,
        },
    ],
    "lineitem": [
        *(
            {
                "l_orderkey": 1,
                "l_linenumber": 1,
                "l_partkey": 1,
                "l_shipdate": _SHIP_DATE,
            }
            | {"l_quantity": price, "l_extendedprice": price}
            for price in _PRICES
        ),
        *({"l_orderkey": key} for key in (1, 2, 2, 9)),
    ],
}

_VALID_DOCUMENT = document(1, _make_item_pair(1), "10.30")
_HUGE_INT = 10**45 + 7
_EDGE_CASE_VALUES = [
    None,
    True,
    4.0,
    "1",
    2**63 - 1,
    2**63,
    -_HUGE_INT,
    [],
    [1],
    {},
    "",
    "1E+2",
    "0.00",
]
_INVALID_JSON_LINES = [
    "",
    " ",
    "1 2",
    '{"_id":1} x',
    '{"_id":1',
    "NaN",
    "[1,]",
    "1,2",
    "{'_id':1}",
    "01",
]


def _make_record_variants(record: dict) -> list:
    """Build variants that drop or corrupt each field of the record and of its first item."""

    def mutate_fields(fields: dict) -> list[dict]:
        missing_field_variants = [
            {k: v for k, v in fields.items() if k != name} for name in fields
        ]
        return missing_field_variants + [
            fields | {name: value} for name in fields for value in _EDGE_CASE_VALUES
        ]

    first, second = record["items"]
    item_lists = [[variant, second] for variant in mutate_fields(first)] + [
        [first, value] for value in _EDGE_CASE_VALUES
    ]
    return [
        *mutate_fields(record),
        *(record | {"items": items} for items in item_lists),
        *_EDGE_CASE_VALUES,
    ]


def _make_extracts() -> list:
    source = as_summary(_VALID_DOCUMENT)
    target = as_json_document(_VALID_DOCUMENT)
    overflow_doc = document(
        1,
        [embedded_item(1, 1, _HUGE_INT, "0.3", line_total=f"{3 * _HUGE_INT}e-1")],
        3 * _HUGE_INT,
    )
    contents = [
        {"orders": [source], "documents": [target]},
        {
            "orders": [as_summary(overflow_doc)],
            "documents": [as_json_document(overflow_doc)],
        },
        {
            "orders": [source, source | {"status": "X"}],
            "documents": [target, {"_id": 1}] * 2,
        },
        {"documents": [target], "deleted_orders": [1, 1, *_EDGE_CASE_VALUES]},
        {"documents": [target], "deleted_items": [10, "11"]},
        {
            "documents": [{"_id": 2**53}, {"_id": 2**53 + 1}],
            "deleted_orders": [2**53 + 1],
        },
        {
            "documents": list(map(RawBody, _INVALID_JSON_LINES)),
            "deleted_orders": [RawBody("1 2"), RawBody(" 5\n")],
        },
        {
            "documents": [
                RawBody(
                    '{"_id":1,"_ID":3,"\\u005fid":2,"orderTotal":-0,"a":{"b":[[1e2]]}}'
                )
            ]
        },
        {
            "documents": [
                target | {"status": f'x" {_HUGE_INT}, \\', "orderTotal": _HUGE_INT}
            ]
        },
        {},
        *(
            {"orders": [variant], "documents": [target]}
            for variant in _make_record_variants(source)
        ),
        *(
            {"orders": [source], "documents": [variant]}
            for variant in _make_record_variants(target)
        ),
        *(
            {
                "orders": [as_summary(document(key, _make_item_pair(key), "10.30"))],
                "documents": [as_json_document(stored_doc)],
            }
            for stored_doc in STORED_DOCUMENTS
            if (key := stored_doc["document_id"]) in _PLAIN_ORDER_IDS
        ),
    ]
    return [
        make_extract(extract_id, **content)
        for extract_id, content in enumerate(contents, 1)
    ]


def tables() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    lines, manifests = zip(*_make_extracts(), strict=True)
    orphan_lines, _ = make_extract(9001, deleted_items=[1])
    count_mismatch_lines, manifest = make_extract(9002, deleted_items=[1])
    null_body_line = {"line_id": 0, "extract_id": 9003, "list_name": "documents"}
    orders, items = zip(*_BATCHES, strict=True)
    return {
        "source_orders": SOURCE_ORDERS,
        "source_order_items": SOURCE_ORDER_ITEMS,
        "stored_documents": STORED_DOCUMENTS,
        "staged_orders": make_staged_rows(*orders),
        "staged_order_items": make_staged_rows(*items),
        "order_changes": ORDER_CHANGES,
        "order_item_changes": ORDER_ITEM_CHANGES,
        "edit_requests": EDIT_REQUESTS,
        "extract_lines": [
            *sum(lines, []),
            *orphan_lines,
            *count_mismatch_lines,
            null_body_line,
        ][::-1],
        "extract_manifests": [*manifests, manifest | {"target_item_count": None}],
        "catalog_columns": _make_catalog_entries(),
        **WAREHOUSE,
    }


def _make_catalog_entries() -> list[dict]:
    valid_entries = [
        (table, ordinal, column.name, column.dataType.simpleString())
        for table, schema in SOURCE_TABLES.items()
        for ordinal, column in enumerate(schema, 1)
    ]
    catalogs = {
        "sound": valid_entries,
        "repeated": [*valid_entries, valid_entries[2]],
        "retyped": [("orders", 1, "order_id", "string"), *valid_entries[1:]],
        "short": valid_entries[:-1],
        "other": [("Orders", 1, "id", "int")] * 2,
    }
    names = ("catalog_name", "table_name", "ordinal", "column_name", "data_type")
    rows = [
        (catalog, *entry) for catalog, entries in catalogs.items() for entry in entries
    ]
    return [
        {"entry_id": n, **dict(zip(names, row, strict=True))}
        for n, row in enumerate(rows)
    ]
