"""Tests comparing the raw JSON extract queries with a pure-Python reference implementation."""

import json
from collections import Counter, defaultdict

import pytest

from rowfold.plans.categories import CATEGORIES, COUNTS
from rowfold.queries import extracts
from rowfold.queries.reconciliation_sql import EXPECTED_DOCUMENTS
from tests import by_hand
from tests.by_hand import amount, decode, elements, integer, get_field
from tests.results import assert_same_rows, collect_rows, run_sql, table


@pytest.fixture
def lines(data_folder):
    return [
        line | {"value": decode(line["body"])}
        for line in table(data_folder, "extract_lines")
    ]


@pytest.fixture
def manifests(data_folder):
    return {row["extract_id"]: row for row in table(data_folder, "extract_manifests")}


def filter_object_lines(lines, list_name):
    return [
        x for x in lines if x["list_name"] == list_name and type(x["value"]) is dict
    ]


def ids(line):
    return {"line_id": line["line_id"], "extract_id": line["extract_id"]}


def test_reconcile_extracts(spark, data_folder, lines, manifests):
    lists_by_extract = by_hand.group_by_extract(lines)
    expected = []
    for key in lists_by_extract.keys() | manifests.keys():
        if by_hand.check_extract_counts(lists_by_extract[key], manifests.get(key, {}))[
            "boundary_error"
        ]:
            counts = dict.fromkeys(COUNTS, 0)
            mismatches = {"boundary_error": 1}
            exit_code = 2
        else:
            counts, mismatches = by_hand.reconciled(lists_by_extract[key])
            exit_code = 1 if mismatches else 0
        outcome = {"passed": not mismatches, "mismatch_count": sum(mismatches.values())}
        report = {
            "counts": counts,
            "mismatch_categories": mismatches,
            "schema_version": 1,
            **outcome,
        }
        expected.append(
            {"extract_id": key, "exit_status": exit_code, **outcome, **counts}
            | dict.fromkeys(CATEGORIES, 0)
            | mismatches
            | {"report": json.dumps(report, sort_keys=True, separators=(",", ":"))}
        )
    assert_same_rows(
        collect_rows(extracts.reconcile_extracts(spark, data_folder)), expected
    )


def test_exported_summaries_match_input_tables(spark, data_folder):
    lists = by_hand.group_by_extract(
        collect_rows(extracts.export_summaries(spark, data_folder))
    )[1]
    expected = run_sql(
        data_folder, f"{EXPECTED_DOCUMENTS} ORDER BY order_id"
    ).to_pylist()
    assert lists["orders"] == expected
    stored_ids = sorted(
        d["document_id"] for d in table(data_folder, "stored_documents")
    )
    assert [record["_id"] for record in lists["documents"]] == stored_ids
    for name, source_table, key in (
        ("deleted_order_ids", "source_orders", "order_id"),
        ("deleted_item_ids", "source_order_items", "order_item_id"),
    ):
        assert lists[name] == sorted(
            r[key] for r in table(data_folder, source_table) if r["is_deleted"]
        )


def test_boundary_check(spark, data_folder, lines, manifests):
    lists_by_extract = by_hand.group_by_extract(lines)
    expected = [
        {
            "extract_id": key,
            **by_hand.check_extract_counts(
                lists_by_extract[key], manifests.get(key, {})
            ),
        }
        for key in lists_by_extract.keys() | manifests.keys()
    ]
    assert_same_rows(
        collect_rows(extracts.extract_boundary_check(spark, data_folder)), expected
    )


def test_scan_documents(spark, data_folder, lines):
    def parse_string(value):
        return value if type(value) is str else None

    def parse_money(value):
        return str(value) if type(value) in (str, int) else None

    def parse_int32(value):
        return integer(value, 32)

    def make_struct_parser(**parsers):
        return lambda v: (
            {n: f(v.get(n)) for n, f in parsers.items()} if type(v) is dict else None
        )

    parse_item = make_struct_parser(
        id=integer,
        lineNumber=parse_int32,
        sku=parse_string,
        quantity=parse_int32,
        unitPrice=parse_money,
        lineTotal=parse_money,
    )
    parse_document = make_struct_parser(
        _id=integer,
        customer=make_struct_parser(id=integer, name=parse_string, email=parse_string),
        orderedAt=parse_string,
        updatedAt=parse_string,
        status=parse_string,
        orderTotal=parse_money,
        migration=make_struct_parser(source=parse_string, mode=parse_string),
    )
    expected = [
        ids(line)
        | parse_document(line["value"])
        | {"items": list(filter(None, map(parse_item, elements(line["value"]))))}
        for line in filter_object_lines(lines, "documents")
    ]
    assert_same_rows(
        collect_rows(extracts.scan_documents(spark, data_folder)), expected
    )


def test_index_keeps_first_record_per_key(spark, data_folder, lines):
    duplicate_categories = {
        "orders": "duplicate_source_key",
        "documents": "duplicate_target_key",
    }
    first_line_ids, expected = {}, []
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if (name := line["list_name"]) in duplicate_categories:
            key = integer(get_field(line["value"], by_hand.KEY_FIELDS[name]))
            kept_line_id = first_line_ids.setdefault(
                (line["extract_id"], name, key), line["line_id"]
            )
            outcome = (
                "kept"
                if kept_line_id == line["line_id"]
                else duplicate_categories[name]
            )
            if key is None:
                kept_line_id, outcome = None, "invalid_summary"
            entry = {
                "list_name": name,
                "record_key": key,
                "verdict": outcome,
                "kept_line_id": kept_line_id,
            }
            expected.append(ids(line) | entry)
    assert_same_rows(
        collect_rows(extracts.index_first_wins(spark, data_folder)), expected
    )


def test_source_totals(spark, data_folder, lines):
    zero_counts = {
        "source_line_total": 0,
        "source_order_total": 0,
        "invalid_summary": 0,
    }
    expected = [
        ids(line)
        | zero_counts
        | dict(Counter(by_hand.find_arithmetic_errors(line["value"])))
        for line in filter_object_lines(lines, "orders")
    ]
    assert_same_rows(
        collect_rows(extracts.extract_source_totals(spark, data_folder)), expected
    )


def test_assert_stale(spark, data_folder, lines):
    expected = []
    for key, lists in by_hand.group_by_extract(lines).items():
        source_keys, target_keys = (
            by_hand.first_records_by_key(lists, name).keys()
            for name in ("orders", "documents")
        )
        deleted_keys_in_target = target_keys & set(
            map(integer, lists["deleted_order_ids"])
        )
        expected.append(
            {
                "extract_id": key,
                "active_source_orders": len(source_keys),
                "target_documents": len(target_keys),
                "missing_target_key": len(source_keys - target_keys),
                "stale_target": len(target_keys - source_keys),
                "deleted_order_present": len(deleted_keys_in_target),
                "stale_confirmed": bool(
                    target_keys - source_keys and deleted_keys_in_target
                ),
            }
        )
    assert_same_rows(collect_rows(extracts.assert_stale(spark, data_folder)), expected)


def test_parse_money(spark, data_folder, lines):
    expected = []
    for line in filter_object_lines(lines, "documents"):
        money_fields = [(0, line["value"], "orderTotal")] + [
            (position, element, field)
            for position, element in enumerate(elements(line["value"]), 1)
            for field in ("unitPrice", "lineTotal")
            if type(element) is dict
        ]
        for position, record, field in money_fields:
            value = amount(record.get(field))
            expected.append(
                {
                    "line_id": line["line_id"],
                    "position": position,
                    "field": field,
                    "valid": value is not None,
                    "canonical": (
                        None if value is None else by_hand.format_amount(value)
                    ),
                }
            )
    assert_same_rows(collect_rows(extracts.parse_money(spark, data_folder)), expected)


def test_profiles_document_field_paths_and_types(spark, data_folder, lines):
    type_by_first_char = {"{": "object", "[": "array", '"': "string", "n": "null"}
    type_by_first_char |= dict.fromkeys("tf", "boolean")
    line_ids_by_path_and_type = defaultdict(list)

    def visit(value, path, line_id):
        numeric_type = "integer" if type(value) is int else "float"
        line_ids_by_path_and_type[
            path, type_by_first_char.get(json.dumps(value)[0], numeric_type)
        ].append(line_id)
        for name, child in value.items() if type(value) is dict else ():
            visit(child, f"{path}.{name}", line_id)
        for child in value if type(value) is list else ():
            visit(child, f"{path}[]", line_id)

    for line in lines:
        if (
            line["list_name"] == "documents"
            and line["value"] is not by_hand.INVALID_JSON
        ):
            visit(line["value"], "$", line["line_id"])
    expected = [
        {
            "path": path,
            "json_type": json_type,
            "occurrences": len(line_ids),
            "line_count": len(set(line_ids)),
            "first_line_id": min(line_ids),
        }
        for (path, json_type), line_ids in line_ids_by_path_and_type.items()
    ]
    assert_same_rows(
        collect_rows(extracts.document_field_census(spark, data_folder)), expected
    )
